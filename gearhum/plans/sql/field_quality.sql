-- How often each declared field is absent, null, NaN, unreadable or fine, per arrival date.
-- with: payloads, payload_fields
WITH expected AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS objects,
           unnest(['AN3', 'AN4', 'AN5', 'AN6', 'AN7', 'AN8', 'AN9', 'AN10',
                   'SPEED', 'TORQUE', 'ID', 'TIMESTAMP']) AS field_name
    FROM payloads WHERE body IS NOT NULL GROUP BY 1
), found AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, field_name, verdict
    FROM payload_fields
)
SELECT arrival_date, field_name, objects - count(verdict) AS absent_count,
       count(*) FILTER (verdict = 'null') AS null_count,
       count(*) FILTER (verdict = 'nan') AS nan_count,
       count(*) FILTER (verdict = 'bad') AS bad_count,
       count(*) FILTER (verdict = 'ok') AS ok_count
FROM expected LEFT JOIN found USING (arrival_date, field_name)
GROUP BY arrival_date, field_name, objects
