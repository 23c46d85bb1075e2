import json
from collections import Counter

from gearhum.functions.payload import DECLARED_KEYS
from gearhum.operators.payload_audits import (
    count_field_quality,
    rescue_fields,
    profile_payload_fields,
)
from tests.building import NAN, make_malformed_payloads, make_payload, records
from tests.by_hand import parse_json_object
from tests.comparing import assert_same_rows, to_sorted_rows

# Synthetic test data, including deliberately malformed payloads.
LOG = 'a "quoted" \\ [line]\nÖl ' * 5000 + "z" * 60_000
DIAGNOSIS = {"ID": "NaN", "levels": [1.5, NAN, None, "s"], "": {}}
PAYLOADS = [
    make_payload(),
    make_payload(),
    make_payload(TIMESTAMP="2024-13-45T00:00:00Z"),
    make_payload(
        AN3="1.5", AN4=None, AN5=NAN, AN6="NaN", TORQUE=False, TIMESTAMP=1709510400
    ),
    make_payload(LOG=LOG, DIAG=DIAGNOSIS, id=4, EMPTY=None),
    '{"AN3": "first", "AN3": 2}',
    "{}",
    "[]",
    '{"AN3":1',
    None,
]
JSON_TYPES = {
    **{float: "number", int: "number", str: "string", bool: "boolean"},
    **{type(None): "null", dict: "object", list: "array"},
}


def test_field_profile_counts_each_top_level_key_and_type(spark):
    payloads = PAYLOADS + make_malformed_payloads(20_000)
    fields = (
        field
        for payload in payloads
        for field in (parse_json_object(payload) or {}).items()
    )
    counts = Counter((key, JSON_TYPES[type(value)]) for key, value in fields)
    profile_df = profile_payload_fields(records(spark, payloads)).drop(
        "first_seen", "last_seen"
    )
    expected = (
        (key, json_type, count, key in DECLARED_KEYS)
        for (key, json_type), count in counts.items()
    )
    assert_same_rows(profile_df, expected)


def test_rescued_values_round_trip_losslessly(spark):
    rescued_rows = to_sorted_rows(rescue_fields(records(spark, PAYLOADS)))
    assert [row[:3] for row in rescued_rows] == [
        (2, "TIMESTAMP", "bad_value"),
        *((3, key, "bad_value") for key in ("AN3", "AN6", "TORQUE")),
        *((4, key, "unknown_field") for key in ("DIAG", "EMPTY", "LOG", "id")),
    ]
    for payload_index, key, _, text_value, json_value in rescued_rows:
        value = parse_json_object(PAYLOADS[payload_index])[key]
        assert text_value == (value if isinstance(value, str) else None)
        assert json.dumps(json.loads(json_value)) == json.dumps(value)


def test_field_quality_counts_each_json_object_once_per_declared_field(spark):
    quality_df = count_field_quality(records(spark, PAYLOADS)).drop("arrival_date")
    counts = {
        name: tuple(field_counts) for name, *field_counts in to_sorted_rows(quality_df)
    }
    assert {
        name: sum(field_counts) for name, field_counts in counts.items()
    } == dict.fromkeys(DECLARED_KEYS, 7)
    assert counts["AN3"] == (1, 0, 0, 1, 5)
    assert counts["AN4"] == (2, 1, 0, 0, 4)
    assert counts["AN5"] == (2, 0, 1, 0, 4)
    assert counts["AN6"] == counts["TORQUE"] == counts["TIMESTAMP"] == (2, 0, 0, 1, 4)
