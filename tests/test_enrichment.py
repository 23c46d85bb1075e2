import random

from gearhum.operators.enrichment import label_as_of, label_readings, get_latest_reports
from gearhum.schemas import STATUS_SCHEMA, STATUS_UPDATE_SCHEMA
from tests.building import at, make_df
from tests.comparing import assert_same_rows


def test_status_join_keeps_all_readings_and_fans_out_on_duplicate_keys(spark):
    readings_df = make_df(spark, "turbine_id double", [(1.0,), (1.5,), (2.0,), (3.0,)])
    status_df = make_df(
        spark, STATUS_SCHEMA, [(1, "healthy "), (2, "a"), (2, "b"), (None, "c")]
    )
    assert_same_rows(
        label_readings(readings_df, status_df),
        [(1.0, "healthy "), (1.5, None), (2.0, "a"), (2.0, "b"), (3.0, None)],
    )


def test_latest_report_is_selected_by_timestamp_then_update_id(spark):
    updates = [
        (1, 1, "tied, first", at(5), None),
        (2, 1, "tied, last", at(5), None),
        (3, 1, "late", at(1), None),
        (4, 1, None, at(9), None),
        (5, 2, "untimed", None, None),
    ]
    latest_df = get_latest_reports(make_df(spark, STATUS_UPDATE_SCHEMA, updates))
    assert_same_rows(latest_df.drop("update_id"), [(1, "tied, last", at(5))])


def test_as_of_join_matches_brute_force_with_skewed_keys(spark, as_if_large):
    rng = random.Random(1)
    turbine_ids = [1, 2, 2, 2, 2, 3]
    timestamps = [None, *map(at, range(60))]
    readings = [
        (float(rng.choice([*turbine_ids, 4])), rng.choice(timestamps))
        for _ in range(400)
    ]
    readings += [(2.0, at(30))] * 200
    updates = [
        (
            n,
            rng.choice(turbine_ids),
            rng.choice([None, f"s{n}"]),
            rng.choice(timestamps),
            None,
        )
        for n in range(40)
    ]

    def find_latest_report(turbine_id, reading_ts):
        candidates = [
            (reported_at, update_id, status)
            for update_id, report_turbine_id, status, reported_at, _ in updates
            if report_turbine_id == turbine_id
            and status
            and reported_at
            and reading_ts
            and reported_at <= reading_ts
        ]
        reported_at, _, status = max(candidates, default=(None, None, None))
        return status, reported_at

    labelled_df = label_as_of(
        make_df(spark, "turbine_id double, reading_ts timestamp", readings),
        make_df(spark, STATUS_UPDATE_SCHEMA, updates + updates[:5]),
    )
    assert_same_rows(
        labelled_df, [(*reading, *find_latest_report(*reading)) for reading in readings]
    )
