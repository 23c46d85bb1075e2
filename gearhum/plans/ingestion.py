"""Plans for streaming into bronze, silver and gold, including restarts and mid-stream changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.functions.payload import MEASURE_KEYS
from gearhum.jobs.ingestion import (
    GoldRepairs,
    MaintenanceOptions,
    build_ingestion_report,
    run_ingestion,
)
from gearhum.operators.cleansing import parse_readings
from gearhum.operators.corrections import apply_status_reports
from gearhum.plans.common import (
    CUTOVER,
    DAMAGED_TURBINE,
    SUSPECT_TURBINE,
    create_empty_inbox,
    read_status,
    read_record_batch,
    read_record_stream,
    split_records_at_cutover,
)
from gearhum.sources.inputs import input_path, read_input, stream_input
from gearhum.sources.records import replay, stream_records
from gearhum.storage.paths import SharedPath
from gearhum.streaming.control import (
    IMMEDIATE_INTERVAL,
    process_all_available,
    drain,
    stopped_at_exit,
)
from gearhum.streaming.handover import BackfillCutover
from gearhum.streaming.layers import LayerStreams, start_labelling
from gearhum.workspace import Workspace


def ingest_and_correct_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job with a delete, a restoring merge and an update, and return gold."""
    workspace = Workspace.scratch(spark)
    run_ingestion(
        workspace,
        read_record_stream(spark, data_dir),
        input_path(spark, data_dir, "turbine_status"),
        GoldRepairs(
            delete_turbine=SUSPECT_TURBINE,
            merge_back=True,
            mark_damaged=DAMAGED_TURBINE,
        ),
        MaintenanceOptions(keep_rejected=False),
    )
    return workspace.gold.read()


def ingest_with_upkeep(
    spark: SparkSession, data_dir: str, batches: int = 4, max_small_files: int = 2
) -> DataFrame:
    """Ingest with compaction, quarantine, status updates and corrections; return table row counts.

    The records are streamed in at least ``batches`` micro-batches.
    """
    workspace = Workspace.scratch(spark)
    maintenance = MaintenanceOptions(
        reports=stream_input(spark, data_dir, "status_updates"),
        corrections=stream_input(spark, data_dir, "reading_corrections"),
        max_small_files=max_small_files,
        commits_per_batch=1,
    )
    records = _replay_in_batches(
        read_record_batch(spark, data_dir), create_empty_inbox(workspace), batches
    )
    run_ingestion(
        workspace,
        records,
        input_path(spark, data_dir, "turbine_status"),
        upkeep=maintenance,
    )
    return build_ingestion_report(workspace)


def ingest_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every record into bronze as a numeric key and a string value, and return bronze."""
    workspace = Workspace.scratch(spark)
    drain(_build_layer_streams(workspace, data_dir).start_bronze())
    return workspace.bronze.read().select("record_key", "record_value")


def cleanse_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records through bronze into typed readings, and return silver."""
    workspace = Workspace.scratch(spark)
    _build_layer_streams(workspace, data_dir).drain_to_silver()
    return workspace.silver.read()


def enrich_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records through all three layers, and return the labelled gold readings."""
    workspace = Workspace.scratch(spark)
    _build_layer_streams(workspace, data_dir).drain()
    return workspace.gold.read()


def restart_layer_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest half the records, restart the three streams twice, and return selected gold columns.

    The first restart processes the remaining half; the second has no new data.
    """
    workspace = Workspace.scratch(spark)
    inbox = create_empty_inbox(workspace)
    streams = LayerStreams(
        workspace, stream_records(inbox), read_status(spark, data_dir)
    )
    for records in _split_records_in_half(spark, data_dir):
        replay(records, inbox)
        streams.drain()
    streams.drain()
    return workspace.gold.read().select(
        "turbine_id", "reading_ts", "an3", "speed", "status"
    )


def correct_gold_while_streaming(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Delete one turbine and mark another as damaged at the cutover, while the gold stream runs."""
    workspace = Workspace.scratch(spark)
    inbox = create_empty_inbox(workspace)
    streams = LayerStreams(
        workspace, stream_records(inbox), read_status(spark, data_dir)
    )
    pre_cutover_df, post_cutover_df = split_records_at_cutover(spark, data_dir, cutover)

    replay(pre_cutover_df, inbox)
    streams.drain_to_silver()
    with stopped_at_exit(streams.start_gold(follow=True)) as gold_query:
        process_all_available(gold_query)
        repairs = GoldRepairs(
            delete_turbine=SUSPECT_TURBINE, mark_damaged=DAMAGED_TURBINE
        )
        repairs.apply(workspace.gold)
        replay(post_cutover_df, inbox)
        streams.drain_to_silver()
        process_all_available(gold_query)
    return workspace.gold.read()


def refresh_status_stream(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Merge inspection reports into the status table at the cutover, while the gold stream runs."""
    workspace = Workspace.scratch(spark)
    inbox = create_empty_inbox(workspace)
    workspace.status.overwrite(read_status(spark, data_dir))
    reports = read_input(spark, data_dir, "status_updates").filter(
        F.col("reported_at") < cutover
    )
    pre_cutover_df, post_cutover_df = split_records_at_cutover(spark, data_dir, cutover)

    replay(pre_cutover_df, inbox)
    readings = parse_readings(stream_records(inbox))
    gold_query = start_labelling(
        readings, workspace.status, workspace.gold, follow=True
    )
    with stopped_at_exit(gold_query):
        process_all_available(gold_query)
        apply_status_reports(workspace.status, reports)
        replay(post_cutover_df, inbox)
        process_all_available(gold_query)
    return workspace.gold.read()


def evolve_gold_schema(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Add torque and oil temperature to gold at the cutover, without rewriting existing rows."""
    gold = Workspace.scratch(spark).gold
    records = read_record_stream(spark, data_dir)
    status = read_status(spark, data_dir)
    is_before_cutover = F.col("arrived_at") < cutover

    drain(
        start_labelling(parse_readings(records.filter(is_before_cutover)), status, gold)
    )
    evolved_readings = parse_readings(
        records.filter(~is_before_cutover), keys=(*MEASURE_KEYS, "TORQUE", "OIL_TEMP")
    )
    drain(start_labelling(evolved_readings, status, gold, name="gold_wide"))
    return gold.read()


def auto_compact_stream(
    spark: SparkSession, data_dir: str, max_small_files: int = 2
) -> DataFrame:
    """Stream bronze into silver, auto-compacting bronze between batches, and return silver.

    The records are replayed in two halves of at least two micro-batches each.
    """
    workspace = Workspace.scratch(spark)
    inbox = create_empty_inbox(workspace)

    def build_replay_streams(records: DataFrame) -> LayerStreams:
        record_stream = _replay_in_batches(records, inbox, 2)
        return LayerStreams(workspace, record_stream, max_small_files=max_small_files)

    first_half, second_half = _split_records_in_half(spark, data_dir)
    streams = build_replay_streams(first_half)
    drain(streams.start_bronze())
    with stopped_at_exit(
        streams.start_silver(follow=True, interval=IMMEDIATE_INTERVAL)
    ) as silver_query:
        process_all_available(silver_query)
        drain(build_replay_streams(second_half).start_bronze())
        process_all_available(silver_query)
    return workspace.silver.read()


def backfill_then_stream(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Backfill gold up to the cutover, stream the rest, then rerun the idempotent backfill."""
    gold = Workspace.scratch(spark).gold
    backfill_cutover = BackfillCutover(gold, read_status(spark, data_dir), cutover)
    backfill_cutover.backfill(read_record_batch(spark, data_dir))
    drain(backfill_cutover.start_stream(read_record_stream(spark, data_dir)))
    backfill_cutover.backfill(read_record_batch(spark, data_dir))
    return gold.read()


def _build_layer_streams(workspace: Workspace, data_dir: str) -> LayerStreams:
    spark = workspace.spark
    return LayerStreams(
        workspace, read_record_stream(spark, data_dir), read_status(spark, data_dir)
    )


def _replay_in_batches(
    records: DataFrame, inbox: SharedPath, batches: int
) -> DataFrame:
    """Replay the records as a stream of at least ``batches`` micro-batches, given enough rows."""
    initial_file_count = inbox.count_files("part-*")
    replay(records, inbox, rows_per_file=max(records.count() // batches, 1))
    return stream_records(
        inbox, max((inbox.count_files("part-*") - initial_file_count) // batches, 1)
    )


def _split_records_in_half(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the records at the approximate median sequence number."""
    raw_df = read_input(spark, data_dir, "stream_records")
    median_seq_no, max_seq_no = raw_df.agg(
        F.percentile_approx("sequence_no", 0.5, 100), F.max("sequence_no")
    ).first()
    is_first_half = (F.col("sequence_no") <= median_seq_no) & (
        F.col("sequence_no") != max_seq_no
    )
    records = read_record_batch(spark, data_dir)
    return records.filter(is_first_half), records.filter(~is_first_half)
