"""Plans for correcting the gold and status tables and querying their version history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.jobs.ingestion import GoldRepairs
from gearhum.operators import corrections
from gearhum.operators.cleansing import parse_readings
from gearhum.operators.enrichment import label_readings
from gearhum.operators.layer_audits import summarize_by_status
from gearhum.operators.versions import (
    diff_versions,
    register_version_views,
    read_versions,
)
from gearhum.plans.common import (
    CUTOVER,
    DAMAGED_TURBINE,
    SUSPECT_TURBINE,
    derive_gold,
    read_status,
    read_record_batch,
    store_gold,
)
from gearhum.schemas import DAMAGED, READING_KEY
from gearhum.sources.inputs import read_input, stream_input
from gearhum.storage.scratch import scratch_folder
from gearhum.streaming.control import drain
from gearhum.streaming.corrections import start_correcting
from gearhum.workspace import Workspace

# Each version's counts appear twice: as its own "after", and as the next version's "before".
TOUCHED_TURBINES_SQL = """
    WITH counts AS (
        SELECT version_no, turbine_id, count(*) AS total, count_if(status = 'damaged') AS damaged
        FROM gold_versions
        GROUP BY ALL
    ), steps AS (
        SELECT version_no + is_before AS version_no, turbine_id,
               sum(total * is_before) AS rows_before,
               sum(total * (1 - is_before)) AS rows_after,
               sum(damaged * is_before) AS damaged_before,
               sum(damaged * (1 - is_before)) AS damaged_after
        FROM counts LATERAL VIEW explode(array(0, 1)) AS is_before
        GROUP BY ALL
    )
    SELECT version_no, turbine_id, operation, rows_before, rows_after, damaged_before, damaged_after
    FROM steps JOIN gold_history USING (version_no)
    WHERE version_no > 0 AND (rows_before != rows_after OR damaged_before != damaged_after)
"""


def lookup_turbine_readings(
    spark: SparkSession, data_dir: str, turbine_id: float = DAMAGED_TURBINE
) -> DataFrame:
    """Write gold to a dedicated database and query one turbine's rows by table name."""
    folder = scratch_folder(spark)
    gold = Workspace.set_up(folder, user=folder.name).gold
    gold.overwrite(derive_gold(spark, data_dir))
    return spark.table(gold.name).filter(corrections.turbine_predicate(turbine_id))


def delete_turbine(
    spark: SparkSession, data_dir: str, turbine_id: float = SUSPECT_TURBINE
) -> DataFrame:
    """Delete one turbine from gold, and return the new version."""
    gold = store_gold(spark, data_dir)
    corrections.remove_turbine(gold, turbine_id)
    return gold.read()


def update_turbine_status(
    spark: SparkSession,
    data_dir: str,
    turbine_id: float = DAMAGED_TURBINE,
    status: str = DAMAGED,
) -> DataFrame:
    """Set one turbine's status in gold, and return the new version."""
    gold = store_gold(spark, data_dir)
    corrections.set_turbine_status(gold, turbine_id, status)
    return gold.read()


def delete_and_restore_turbine(
    spark: SparkSession, data_dir: str, turbine_id: float = SUSPECT_TURBINE
) -> DataFrame:
    """Delete and restore a turbine, and return per-turbine row counts for the three versions."""
    gold = store_gold(spark, data_dir)
    versions = {
        "rows_before": gold.version(),
        "rows_after_delete": corrections.remove_turbine(gold, turbine_id),
        "rows_after_restore": corrections.restore_deleted_readings(gold),
    }
    count_exprs = (
        F.count_if(F.col("version_no") == version.version_no).alias(name)
        for name, version in versions.items()
    )
    return read_versions(gold).groupBy("turbine_id").agg(*count_exprs)


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table history after a delete, a restoring merge and an update."""
    gold = store_gold(spark, data_dir)
    GoldRepairs(SUSPECT_TURBINE, merge_back=True, mark_damaged=DAMAGED_TURBINE).apply(
        gold
    )
    return gold.history()


def audit_gold_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use SQL to list the turbines in gold affected by a delete, a restoring merge and an update.

    The views ``gold_history``, ``gold_versions`` and ``gold_v0`` to ``gold_v3`` stay registered.
    """
    gold = store_gold(spark, data_dir)
    GoldRepairs(SUSPECT_TURBINE, merge_back=True, mark_damaged=DAMAGED_TURBINE).apply(
        gold
    )
    register_version_views(gold, "gold", range(gold.version().version_no + 1))
    return spark.sql(TOUCHED_TURBINES_SQL)


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates, inserts and deletes into gold in one commit, and return gold."""
    gold = store_gold(spark, data_dir)
    corrections.apply_corrections(
        gold, read_input(spark, data_dir, "reading_corrections")
    )
    return gold.read()


def merge_corrections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections to gold as a stream, and return gold."""
    gold = store_gold(spark, data_dir)
    drain(start_correcting(stream_input(spark, data_dir, "reading_corrections"), gold))
    return gold.read()


def merge_replayed_records(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Load gold up to the cutover, then replay all records, inserting only new readings."""
    gold = Workspace.scratch(spark).gold
    pre_cutover_df = read_record_batch(spark, data_dir).filter(
        F.col("arrived_at") < cutover
    )
    gold.overwrite(
        label_readings(parse_readings(pre_cutover_df), read_status(spark, data_dir))
    )
    corrections.insert_new_readings(gold, derive_gold(spark, data_dir))
    return gold.read()


def time_travel_report(
    spark: SparkSession, data_dir: str, version_nos: Sequence[int] | None = None
) -> DataFrame:
    """Merge each correction batch, then summarize the given versions (all by default) by status."""
    gold = store_gold(spark, data_dir)
    corrections.apply_correction_batches(
        gold, read_input(spark, data_dir, "reading_corrections")
    )
    report = summarize_by_status(read_versions(gold, version_nos), by=["version_no"])
    return report.select(
        "version_no", "status", "row_count", "turbine_count", "mean_speed"
    )


def gold_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows inserted, deleted or updated by merging the corrections."""
    gold = store_gold(spark, data_dir)
    base_version = gold.version()
    merge_result = corrections.apply_corrections(
        gold, read_input(spark, data_dir, "reading_corrections")
    )
    return diff_versions(
        gold, base_version.version_no, merge_result.version.version_no, READING_KEY
    )


def rollback_gold_version(
    spark: SparkSession, data_dir: str, batches_kept: int = 1
) -> DataFrame:
    """Merge correction batches, roll back all but the first ``batches_kept``, and return gold."""
    gold = store_gold(spark, data_dir)
    corrections.apply_correction_batches(
        gold, read_input(spark, data_dir, "reading_corrections")
    )
    gold.restore(min(batches_kept, gold.version().version_no))
    return gold.read()


def upsert_turbine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inspection reports into the status table and return it."""
    status_table = Workspace.scratch(spark).status
    status_table.overwrite(read_status(spark, data_dir))
    corrections.apply_status_reports(
        status_table, read_input(spark, data_dir, "status_updates")
    )
    return status_table.read().drop("update_id")


def relabel_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each inspected turbine's gold rows to its latest reported status, and return gold."""
    gold = store_gold(spark, data_dir)
    corrections.relabel(gold, read_input(spark, data_dir, "status_updates"))
    return gold.read()


def purge_faulty_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete turbines with frequent missing sensor values, and return gold."""
    gold = store_gold(spark, data_dir)
    corrections.purge_faulty(gold)
    return gold.read()
