"""Builders for small test inputs. All data is synthetic."""

import json
import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gearhum.learning.model import Node, Tree, TreeEnsemble
from gearhum.schemas import (
    DAMAGED,
    FEATURES,
    GOLD_SCHEMA,
    HEALTHY,
    LABELLED_SCHEMA,
    RECORD_SCHEMA,
)
from gearhum.sources.literals import as_struct, create_dataframe
from gearhum.storage.paths import SharedPath

NAN, INFINITY = float("nan"), float("inf")
START = datetime(2024, 3, 4, tzinfo=UTC)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = as_struct(schema).names
    return create_dataframe(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def make_payload(
    turbine: object = 1, seconds: float | None = 0, **overrides: object
) -> str:
    """Build a valid JSON payload, then replace or add the fields in ``overrides``."""
    timestamp = (
        None if seconds is None else at(seconds).isoformat().replace("+00:00", "Z")
    )
    defaults = dict.fromkeys((*map(str.upper, FEATURES), "SPEED", "TORQUE"), 1.0)
    return json.dumps(
        {**defaults, "ID": turbine, "TIMESTAMP": timestamp, **overrides},
        separators=(",", ":"),
    )


def make_malformed_payloads(count: int, seed: int = 0) -> list[str]:
    """Build payloads with edge-case values; about half are also randomly edited or truncated."""
    rng = random.Random(seed)
    edge_values = [
        None,
        True,
        NAN,
        -3,
        2.5e-7,
        "4",
        "",
        'a"b',
        [],
        [1, {"ID": "x"}],
        {"AN3": None},
    ]
    keys = ["ID", "AN3", "AN10", "SPEED", "TIMESTAMP", "id", "DIAG"]

    def fuzz_payload() -> str:
        override_keys = rng.sample(keys, rng.randrange(4))
        overrides = {key: rng.choice(edge_values) for key in override_keys}
        payload = make_payload(rng.randrange(100), rng.randrange(1000), **overrides)
        start = rng.randrange(len(payload) + 1)
        end = start + rng.choice([0, 1, 1, 7, len(payload)])
        corrupted = payload[:start] + rng.choice(["", "", *'{}[]",: 1']) + payload[end:]
        return rng.choice([payload, corrupted])

    return [fuzz_payload() for _ in range(count)]


def make_record(
    sequence_no: int, payload: str | None, arrived: float = 100_000, key: str = "1"
) -> tuple:
    return (
        sequence_no,
        "shard-0",
        key,
        None if payload is None else payload.encode(),
        at(arrived),
    )


def records(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        RECORD_SCHEMA,
        (make_record(*indexed_payload) for indexed_payload in enumerate(payloads)),
    )


def make_gold_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a gold DataFrame from (turbine, seconds, speed, status) tuples."""
    return create_dataframe(
        spark,
        (
            {
                "turbine_id": turbine,
                "reading_ts": at(seconds),
                "speed": speed,
                "status": status,
            }
            for turbine, seconds, speed, status in rows
        ),
        GOLD_SCHEMA,
    )


def to_compact_gold(gold_df: DataFrame) -> DataFrame:
    """Project a gold DataFrame back to the tuple layout that :func:`make_gold_df` accepts."""
    seconds = f"unix_seconds(reading_ts) - {int(START.timestamp())}"
    return gold_df.selectExpr("turbine_id", seconds, "speed", "status")


def make_correction(
    change_id: int, change_type: str | None, turbine, seconds, speed=None, batch_no=1
) -> tuple:
    """Build a correction row that sets only the speed."""
    return (
        change_id,
        batch_no,
        change_type,
        turbine,
        at(seconds),
        *[None] * len(FEATURES),
        speed,
        None,
    )


def write_inbox_file(
    inbox: SharedPath, schema: str, rows: Iterable[tuple], file_name: str | None = None
) -> None:
    """Write one Parquet file to ``inbox`` with a later modification time than the existing files."""
    struct = as_struct(schema)
    inbox_dir = Path(str(inbox))
    file_index = len(list(inbox_dir.iterdir()))
    path = inbox_dir / (file_name or f"file-{file_index}.parquet")
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    # Write to a hidden file and rename it, so a running stream never sees a partial file.
    temp_path = inbox_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), temp_path)
    os.utime(temp_path, (START.timestamp() + file_index,) * 2)
    temp_path.rename(path)


def make_labelled_tuples(count: int, seed: int = 0) -> list[tuple]:
    """Build labelled rows where damage shifts an3 and an5, followed by duplicate and invalid rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        is_damaged = rng.random() < 0.3
        shifts = (2.0 * (is_damaged and name in ("an3", "an5")) for name in FEATURES)
        features = [round(rng.gauss(shift, 1), 3) for shift in shifts]
        rows.append((i % 40, at(i), *features, 5.0, DAMAGED if is_damaged else HEALTHY))
    return [
        *rows,
        *rows[:3],
        *(
            (1, at(0), invalid, *[0.5] * 7, None, HEALTHY)
            for invalid in (None, NAN, INFINITY)
        ),
        *((None, None, *[0.5] * 8, NAN, status) for status in (None, "Damaged", "")),
    ]


def labelled(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    return make_df(spark, LABELLED_SCHEMA, make_labelled_tuples(count, seed))


def make_usable_examples(
    count: int, seed: int = 0
) -> list[tuple[tuple[float, ...], str]]:
    """Return (features, status) for each valid row of :func:`make_labelled_tuples`."""
    return [(row[2:10], row[-1]) for row in make_labelled_tuples(count, seed)[:-6]]


def make_stump_model(threshold: float = 1.0, scale: float = 1.0) -> TreeEnsemble:
    """Build a decision stump that predicts damage exactly when scaled an3 exceeds the threshold."""
    nodes = (Node(0, threshold, 1, 2), Node(leaf_value=-1.0), Node(leaf_value=1.0))
    return TreeEnsemble(
        (HEALTHY, DAMAGED), (scale,) * len(FEATURES), (Tree(1.0, nodes),)
    )


def make_random_model(
    seed: int, label_names: tuple[str, str] = (HEALTHY, DAMAGED)
) -> TreeEnsemble:
    """Build a random ensemble of three full trees of depth 3, none of which splits on an10."""
    rng = random.Random(seed)

    def make_tree(weight: float) -> Tree:
        splits = [
            Node(rng.randrange(7), rng.gauss(0, 0.5), 2 * n + 1, 2 * n + 2)
            for n in range(7)
        ]
        leaves = [Node(leaf_value=round(rng.uniform(-1, 1), 2)) for _ in range(8)]
        return Tree(weight, (*splits, *leaves))

    scales = tuple(rng.uniform(0.5, 3) for _ in FEATURES)
    return TreeEnsemble(
        label_names, scales, (make_tree(1.0), make_tree(0.1), make_tree(0.1))
    )
