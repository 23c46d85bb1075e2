import pytest

from gearhum.operators.cleansing import (
    parse_readings,
    recover_readings,
    to_bronze,
    validate_records,
)
from gearhum.schemas import RECORD_ORIGIN, RECORD_SCHEMA
from tests.building import (
    NAN,
    START,
    at,
    make_df,
    make_malformed_payloads,
    make_payload,
    make_record,
    records,
)
from tests.by_hand import parse_json_object
from tests.comparing import assert_same_rows, to_sorted_rows

EPOCH_SECONDS = int(START.timestamp())


def triage_records(raw_df):
    return validate_records(to_bronze(raw_df, RECORD_ORIGIN))


# All payloads in this file, including the corrupted ones, are synthetic test data.
REJECTION_CASES = {
    '{"ID":2}],"bodies":[{"ID":9}': "malformed",
    '{"ID":1}],"x":[{"a":1}': "malformed",
    '{"ID":1},{"end":0}]}': "malformed",
    '{"ID":1}]}': "malformed",
    '{"ID (no number)":"4"}': "missing_id",
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    "sensor offline": "malformed",
    '{"ID":1,"AN3":': "malformed",
    '{"ID":1': "malformed",
    '[{"ID":1}]': "malformed",
    '{"ID":1} trailing': "malformed",
    '{"ID":1}{"ID":2}': "malformed",
    '{"ID":1},{"ID":2}': "malformed",
    '{"ID":1}}': "malformed",
    '{"ID":1},"AN3":2': "malformed",
    "{'ID':1}": "malformed",
    "null": "malformed",
    "7": "malformed",
    '""': "malformed",
    "{}": "missing_id",
    '{"ID":null}': "missing_id",
    '{"id":1}': "missing_id",
    '{"DIAG":{"ID":1}}': "missing_id",
    '{"ID":1,"ID":null}': "missing_id",
    '{"ID":"1"}': "bad_id",
    '{"ID":""}': "bad_id",
    '{"ID":"NaN"}': "bad_id",
    '{"ID":true}': "bad_id",
    '{"ID":[1]}': "bad_id",
    '{"ID":1,"ID":"one"}': "bad_id",
}
VALUE_PARSING_CASES = {
    "2.5": 2.5,
    "-3": -3.0,
    "1e2": 100.0,
    "NaN": NAN,
    "null": None,
    '"2.5"': None,
    '"NaN"': None,
    '"Infinity"': None,
    '""': None,
    "false": None,
    "[1,2]": None,
    '{"AN3":4,"AN4":"x"}': None,
    '1,"AN3":2': 2.0,
    '1,"AN3":"two"': None,
    '"one","AN3":2': 2.0,
}
TIMESTAMP_PARSING_CASES = {
    '"2024-03-04T00:00:01.5Z"': at(1.5),
    '"2024-03-04T00:00:01.000002Z"': at(1.000002),
    '"2024-03-04T02:00:00+02:00"': at(0),
    '"2024-03-03T18:30:00-0530"': at(0),
    '"2024-03-04T00:00:07"': at(7),
    '"2024-03-04 00:00:07.250"': at(7.25),
    '"2024-03-04T00:01"': at(60),
    f"{EPOCH_SECONDS + 9}": at(9),
    f'"{EPOCH_SECONDS}"': None,
    f"{EPOCH_SECONDS}.5": None,
    "99999999999999999999": None,
    '"2024"': None,
    '"2024-03-04"': None,
    '"2024-02-30T00:00:00Z"': None,
    '"today"': None,
    "null": None,
    '{"at":"12:00"}': None,
}


def test_bronze_preserves_payload_and_parses_keys_as_decimal_numbers(spark):
    keys = {
        "417": 417.0,
        "417.0": 417.0,
        " 417 ": 417.0,
        "gw-07": None,
        "NaN": None,
        "1f": None,
    }
    payloads = ["", None, " Größé \n", "x" * 100_000, "{", "{}"]
    rows = (
        make_record(0, payload, key=key)
        for key, payload in zip(keys, payloads, strict=True)
    )
    bronze_df = to_bronze(make_df(spark, RECORD_SCHEMA, rows))
    assert_same_rows(bronze_df, zip(keys.values(), payloads, strict=True))


def test_invalid_records_have_rejection_reason_and_produce_no_readings(spark):
    raw_df = records(spark, REJECTION_CASES)
    assert (
        dict(to_sorted_rows(triage_records(raw_df).select("record_value", "reason")))
        == REJECTION_CASES
    )
    assert parse_readings(raw_df).isEmpty()


def test_non_numeric_json_values_become_null_without_affecting_other_fields(spark):
    raw_df = records(
        spark, (f'{{"AN4":7, "AN3" : {text}, "ID":1}}' for text in VALUE_PARSING_CASES)
    )
    readings_df = parse_readings(raw_df, keep=["sequence_no"])
    expected = (
        (sequence_no, value, 7.0)
        for sequence_no, value in enumerate(VALUE_PARSING_CASES.values())
    )
    assert_same_rows(readings_df.select("sequence_no", "an3", "an4"), expected)


def test_parses_timestamps_as_iso_8601_or_epoch_seconds(spark):
    raw_df = records(
        spark, (f'{{"TIMESTAMP":{text},"ID":1}}' for text in TIMESTAMP_PARSING_CASES)
    )
    actual = to_sorted_rows(
        parse_readings(raw_df, keep=["sequence_no"]).select("sequence_no", "reading_ts")
    )
    assert (
        dict(zip(TIMESTAMP_PARSING_CASES, (ts for _, ts in actual), strict=True))
        == TIMESTAMP_PARSING_CASES
    )


@pytest.mark.parametrize("spoiled", [{}, {"AN4": "off"}])
def test_ignores_field_names_inside_strings_and_nested_objects(spark, spoiled):
    payload = make_payload(
        3, AN3=2.0, LOG='{"ID":"9","AN3":false} \\', DIAG={"ID": "x"}, **spoiled
    )
    assert to_sorted_rows(
        parse_readings(records(spark, [payload])).select("turbine_id", "an3")
    ) == [(3, 2)]


def test_decodes_escaped_keys_and_ignores_unknown_keys(spark):
    payloads = [
        r'{"ID":5,"\u0041N3":"x","AN4":2}',
        r'{"\u0049D":6,"AN3":1,"AN4":true,"WAVEFORM":[1]}',
        '{"ID":7,"AN3":"x","TIMESTAMP (no number)":"2024-03-04T00:00:00Z"}',
    ]
    readings_df = parse_readings(records(spark, payloads))
    actual = to_sorted_rows(
        readings_df.select("turbine_id", "reading_ts", "an3", "an4")
    )
    assert actual == [(5, None, None, 2), (6, None, 1, None), (7, None, None, None)]


def test_parsing_matches_strict_json_parser_on_malformed_payloads(spark):
    def parse_numeric_fields(payload):
        values = (
            (parse_json_object(payload) or {}).get(key)
            for key in ("ID", "AN3", "AN10", "SPEED")
        )
        return [
            float(value) if type(value) in (int, float) else None for value in values
        ]

    payloads = make_malformed_payloads(20_000)
    expected = [
        (sequence_no, *parse_numeric_fields(payload))
        for sequence_no, payload in enumerate(payloads)
    ]
    readings_df = parse_readings(records(spark, payloads), keep=["sequence_no"])
    assert_same_rows(
        readings_df.select("sequence_no", "turbine_id", "an3", "an10", "speed"),
        [row for row in expected if row[1] is not None],
    )


def test_recovers_rejected_records_when_key_matches_payload_id(spark):
    rejected = [
        ("7", make_payload("7", 1, AN3=0.5)),
        ("7.0", f"[{make_payload(7, 2, AN3=NAN)}]"),
        (" 7", make_payload(7, 3, AN3="high").replace('"ID"', '"id"')),
        ("8", make_payload("7", 4)),
        ("gw-07", make_payload("7", 5)),
        ("gw-07", make_payload(None, 6)),
        ("7", make_payload(None, 7)),
        ("7", f"[{make_payload(7, 8)},{make_payload(7, 9)}]"),
        ("7", make_payload(7, 10)[:-5]),
        ("7", None),
    ]
    rows = (
        make_record(sequence_no, payload, key=key)
        for sequence_no, (key, payload) in enumerate(rejected)
    )
    recovered_df = recover_readings(triage_records(make_df(spark, RECORD_SCHEMA, rows)))
    assert_same_rows(
        recovered_df.select("sequence_no", "reason", "turbine_id", "reading_ts", "an3"),
        [
            (0, "bad_id", 7.0, at(1), 0.5),
            (1, "malformed", 7.0, at(2), NAN),
            (2, "missing_id", 7.0, at(3), None),
        ],
    )
