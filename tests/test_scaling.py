"""Scalability tests covering physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from gearhum.operators import corrections
from gearhum.operators.enrichment import label_as_of, label_readings
from gearhum.operators.ordering import running
from gearhum.plans import audits, exploration, monitoring, scoring
from gearhum.schemas import LABELLED_COLUMNS, RECORD_SCHEMA, STATUS_UPDATE_SCHEMA
from gearhum.sources.spreading import repartition_for_parallelism
from gearhum.sources.streams import stream_rows
from gearhum.storage.compaction import file_report
from gearhum.storage.paths import SharedPath
from gearhum.storage.scratch import materialized, scratch_root, staged
from gearhum.streaming.control import drain
from gearhum.streaming.layers import LayerStreams, start_labelling
from gearhum.workspace import Workspace
from tests.building import (
    at,
    write_inbox_file,
    make_df,
    make_gold_df,
    make_payload,
    make_record,
)

ROW_COUNT = 90_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return readings with a third from one turbine, and scale Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.files.maxPartitionBytes": "128k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    return spark.range(0, ROW_COUNT, numPartitions=12).selectExpr(
        "double(IF(id % 3 = 0, 500, id % 2000)) AS turbine_id",
        "double(hash(id)) AS speed",
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_max_file_rows(table):
    return file_report(table).agg(F.max("row_count")).first()[0]


def test_labelling_and_merge_split_skewed_key(spark, folder, skewed):
    gold = Workspace(folder).gold
    status_df = spark.range(2000).selectExpr("id AS turbine_id", "'healthy' AS status")
    gold.overwrite(label_readings(skewed, status_df))
    assert get_max_file_rows(gold) < ROW_COUNT / 6

    status_updates = [(n, n, "damaged", at(0), None) for n in range(0, 2000, 10)]
    corrections.relabel(gold, make_df(spark, STATUS_UPDATE_SCHEMA, status_updates))
    assert get_max_file_rows(gold) < ROW_COUNT / 6 and gold.read().count() == ROW_COUNT


def test_single_turbine_update_rewrites_small_fraction_of_gold(folder, skewed):
    gold = Workspace(folder).gold
    gold.overwrite(skewed.withColumn("status", F.lit("healthy")))
    assert gold.version().file_count > 10 and get_max_file_rows(gold) < ROW_COUNT / 6
    update = corrections.set_turbine_status(gold, 301, "damaged")
    assert (
        0
        < update.rows_updated
        < gold.read_parts(update, update.new_parts).count()
        < ROW_COUNT / 10
    )


def test_as_of_join_splits_skewed_key_within_one_day(spark, skewed):
    readings_df = skewed.withColumn("reading_ts", F.lit(at(10)))
    status_updates = [
        (1, 500, "old", at(-(10**6)), None),
        (2, 500, "new", at(10), None),
    ]
    labelled_df = label_as_of(
        readings_df, make_df(spark, STATUS_UPDATE_SCHEMA, status_updates), 2000
    )
    assert get_max_partition_rows(labelled_df.filter("status = 'new'")) < ROW_COUNT / 6
    assert (
        labelled_df.filter("status = 'new'").count()
        == readings_df.filter("turbine_id = 500").count()
    )


def test_train_test_split_does_not_shuffle(spark, small_data, plan_of):
    assert "Exchange" not in plan_of(exploration.train_test_split(spark, small_data))


def test_profile_scans_each_column_once(spark, monkeypatch, small_data, plan_of):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialized(df)

    monkeypatch.setattr(
        "gearhum.operators.profiling.materialized", capture_plan_and_materialize
    )
    profile_df = exploration.profile_labelled_table(spark, small_data)
    scans = re.findall(
        r"labelled_readings.*\nReadSchema: (.*)", "".join(plans) + plan_of(profile_df)
    )
    assert sorted(re.findall(r"(\w+):", "".join(scans))) == sorted(LABELLED_COLUMNS)


def test_gold_stream_splits_skewed_key(spark, folder, skewed):
    gold = Workspace(folder / "workspace").gold
    skewed.write.parquet(str(folder / "silver"))
    readings_df = stream_rows(folder / "silver", skewed.schema.toDDL())
    status_df = spark.range(2000).selectExpr("id AS turbine_id", "'healthy' AS status")
    drain(start_labelling(readings_df, status_df, gold))
    assert get_max_file_rows(gold) < ROW_COUNT / 6 and gold.read().count() == ROW_COUNT


def test_running_totals_split_skewed_key(skewed):
    totals_df = running(skewed, ["speed"], ["turbine_id"], sums={"position": F.lit(1)})
    assert get_max_partition_rows(totals_df.filter("position > 0")) < ROW_COUNT / 6
    assert totals_df.agg(F.max("position")).first()[0] > ROW_COUNT / 3


def test_scoring_uses_no_shuffle_or_python_udf(spark, small_data, plan_of):
    for plan in (scoring.score_labelled_table, scoring.score_by_sql):
        plan_text = plan_of(plan(spark, small_data))
        assert "Exchange" not in plan_text and "Python" not in plan_text


def test_scans_prune_unused_columns(spark, small_data, plan_of):
    plan_text = plan_of(audits.gold_status_summary(spark, small_data))
    assert "ReadSchema: struct<payload:binary>" in plan_text
    assert "ReadSchema: struct<turbine_id:bigint,status:string>" in plan_text


def test_json_parsing_is_not_duplicated_in_filters(spark, small_data, plan_of):
    plan_lines = plan_of(monitoring.reporting_gaps(spark, small_data)).splitlines()
    conditions = [line for line in plan_lines if line.startswith("Condition")]
    assert conditions and not any("from_json" in line for line in conditions)


def test_unused_sketches_are_not_computed(spark, small_data, plan_of):
    plan_text = plan_of(monitoring.arrival_lag_approx(spark, small_data))
    assert "kll_sketch_agg" in plan_text and "hll_sketch_agg" not in plan_text
    assert (
        "ReadSchema: struct<shard:string,payload:binary,arrived_at:timestamp>"
        in plan_text
    )


def test_sampling_avoids_global_sort(spark, small_data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        exploration.training_sample(spark, small_data)
    )


def test_lookup_by_table_name_pushes_down_predicate_after_delete(
    spark, folder, plan_of
):
    gold = Workspace.set_up(folder, "lookup").gold
    gold.overwrite(
        make_gold_df(spark, [(n, 0, 1, None) for n in range(8)]).repartition(2)
    )
    corrections.remove_turbine(gold, 1)
    lookup_df = spark.table(gold.name).filter(corrections.turbine_predicate(3))
    assert "EqualTo(turbine_id,3.0)" in plan_of(lookup_df)


def test_repartitions_only_single_file_with_too_few_row_groups(spark, inbox):
    write_inbox_file(
        inbox, RECORD_SCHEMA, [make_record(0, make_payload())], "one.parquet"
    )
    df = spark.read.parquet(str(inbox))
    assert repartition_for_parallelism(df, inbox, min_task_bytes=1) is df
    assert (
        repartition_for_parallelism(df, inbox / "one.parquet", min_task_bytes=10**6)
        is df
    )
    is_repartitioned = (
        repartition_for_parallelism(df, inbox / "one.parquet", min_task_bytes=1)
        is not df
    )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 2)


def test_staged_data_is_written_to_scratch_root_and_cleaned_up(spark):
    with staged(spark.range(1).coalesce(1)) as staged_df:
        file = SharedPath(spark, staged_df.inputFiles()[0]).qualified()
        assert str(file).startswith(str(scratch_root(spark))) and file.exists()
    assert not file.exists() and scratch_root(spark).exists()


def test_single_file_batch_is_parsed_by_multiple_tasks(spark, folder, inbox, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    # Use hash digests as synthetic logs because they don't compress.
    log_col = F.concat(*(F.sha2(F.concat("id", F.lit(f"/{n}")), 512) for n in range(8)))
    records_df = spark.range(8000, numPartitions=1).select(
        F.col("id").alias("sequence_no"),
        F.to_json(F.struct(F.col("id").alias("ID"), log_col.alias("LOG"))).alias(
            "payload"
        ),
    )
    records_df.withColumn("payload", F.encode("payload", "UTF-8")).write.parquet(
        str(inbox), "append"
    )
    workspace = Workspace(folder / "workspace")
    LayerStreams(
        workspace, stream_rows(inbox, RECORD_SCHEMA), keep_rejected=True
    ).drain_to_silver()
    assert workspace.bronze.version().file_count == 1
    for table in (workspace.silver, workspace.rescued):
        rows_per_task = [file.row_count for file in file_report(table).collect()]
        assert sum(rows_per_task) == 8000 and max(rows_per_task) < 5000
