-- Each damaged period with the alerts that began between the report before it and its own first.
-- with: complete_reports, status_periods, damage_episodes
WITH damages AS (
    SELECT turbine_id, valid_from AS found_at,
           (SELECT max(reported_at) FROM complete_reports r
            WHERE r.turbine_id = p.turbine_id AND reported_at < valid_from) AS previous_report_at
    FROM status_periods p WHERE status = 'damaged'
)
SELECT d.turbine_id, found_at, previous_report_at, count(episode_start) AS warning_count,
       min(episode_start) AS first_warning_at,
       (epoch_us(found_at) - epoch_us(min(episode_start))) / 1e6 AS lead_seconds
FROM damages d
LEFT JOIN damage_episodes e ON e.turbine_id = d.turbine_id AND episode_start <= found_at
    AND episode_start > coalesce(previous_report_at, '-infinity')
GROUP BY d.turbine_id, found_at, previous_report_at
