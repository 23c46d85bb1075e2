"""Time travel and diff operations for versioned tables."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.operators.matching import aliased_join, semi_join, null_safe_join_condition
from gearhum.storage.scratch import materialized
from gearhum.storage.versioned import VersionedTable


def find_version_before(table: VersionedTable, operation: str) -> int:
    """Return the version number immediately before the latest ``operation``.

    Every micro-batch commits a version, so the number must be looked up in the table history.
    """
    commits = table.history().filter(F.col("operation") == operation)
    version_no = commits.agg(F.max("version_no")).first()[0]
    if version_no is None:
        raise LookupError(f"there is no {operation} in the history of {table.folder}")
    return version_no - 1


def read_versions(
    table: VersionedTable, version_nos: Iterable[int] | None = None
) -> DataFrame:
    """Read the given versions (all by default), tagging each row with its ``version_no``.

    Parts shared by multiple versions are read only once.
    """
    if version_nos is None:
        version_nos = range(table.version().version_no + 1)
    versions = {number: table.version(number) for number in version_nos}
    versions_by_part = defaultdict(list)
    for number, version in versions.items():
        for part_id in version.parts:
            versions_by_part[part_id].append(number)
    parts_by_versions = defaultdict(
        list, {(number,): [] for number in sorted(versions)[-1:]}
    )
    for part_id, numbers in versions_by_part.items():
        parts_by_versions[tuple(numbers)].append(part_id)
    scans = (
        table.read_parts(versions[max(numbers)], part_ids).withColumn(
            "version_no",
            F.expr(f"explode(array({', '.join(f'{n}L' for n in numbers)}))"),
        )
        for numbers, part_ids in parts_by_versions.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )


def register_version_views(
    table: VersionedTable, name: str, version_nos: Collection[int] = ()
) -> None:
    """Register the temporary views ``{name}_history`` and ``{name}_vN`` (e.g. ``gold_v3``).

    ``{name}_versions`` is the union of the given versions, with a ``version_no`` column.
    """
    table.history().createOrReplaceTempView(f"{name}_history")
    for number in version_nos:
        table.read(number).createOrReplaceTempView(f"{name}_v{number}")
    if version_nos:
        read_versions(table, version_nos).createOrReplaceTempView(f"{name}_versions")


def find_changed_keys(
    table: VersionedTable, old_no: int, new_no: int, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys whose rows differ between two versions.

    Parts shared by both versions are skipped because they cannot contain changes.
    """
    old_version = table.version(old_no)
    new_version = table.version(new_no)
    row_counts = _count_copies(
        table.read_parts(old_version, old_version.parts.keys() - new_version.parts),
        table.read_parts(new_version, new_version.parts.keys() - old_version.parts),
    )
    return row_counts.filter("copies_before != copies_after").select(*keys).distinct()


def diff_versions(
    table: VersionedTable, old_no: int, new_no: int, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct row whose occurrence count differs between two versions.

    ``change_type`` is 'insert' if the key is absent from the old version, 'delete' if it is absent
    from the new one, and 'update' otherwise. An update appears as a removed row and an added row.
    """
    changed_keys = materialized(find_changed_keys(table, old_no, new_no, keys))
    old_df = table.read(old_no)
    new_df = table.read(new_no)
    columns = list(dict.fromkeys(old_df.columns + new_df.columns))
    row_counts = materialized(
        _count_copies(
            *(
                semi_join(df, changed_keys, null_safe_join_condition(keys))
                for df in (old_df, new_df)
            )
        )
    )
    change_type = (
        F.when(F.sum("copies_before") == 0, "insert")
        .when(F.sum("copies_after") == 0, "delete")
        .otherwise("update")
    )
    change_types = materialized(
        row_counts.groupBy(*keys).agg(change_type.alias("change_type"))
    )
    differences = row_counts.filter("copies_before != copies_after")
    return aliased_join(
        differences, change_types, null_safe_join_condition(keys)
    ).select(
        *(f"target.{name}" for name in columns),
        "copies_before",
        "copies_after",
        "change_type",
    )


def _count_copies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    return combined_df.groupBy(
        *(name for name in combined_df.columns if name != "_is_new")
    ).agg(
        F.expr("count_if(NOT _is_new) AS copies_before"),
        F.expr("count_if(_is_new) AS copies_after"),
    )
