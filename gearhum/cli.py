"""Ingest, correct and train models on wind turbine gearbox vibration data."""

import getpass
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.jobs.ingestion import MaintenanceOptions, follow_ingestion, run_ingestion
from gearhum.jobs.learning import build_evaluating_loader, run_training_pipeline
from gearhum.jobs.monitoring import ROLLUPS, run_alerts, run_status_periods, run_rollup
from gearhum.learning.registry import DEFAULT_MODEL, STAGES
from gearhum.learning.tracking import describe_versions
from gearhum.learning.training import CANDIDATE_DEPTHS, MAX_FIT_ROWS
from gearhum.operators import corrections, table_changes
from gearhum.plans.catalog import all_plans
from gearhum.schemas import CORRECTION_SCHEMA, STATUS_UPDATE_SCHEMA
from gearhum.session import build_session
from gearhum.sources.records import stream_records
from gearhum.sources.streams import stream_rows
from gearhum.storage.compaction import (
    MAX_SMALL_FILES,
    TARGET_FILE_BYTES,
    compact,
    file_report,
)
from gearhum.storage.history import Version
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import VersionedTable
from gearhum.streaming.control import drain
from gearhum.streaming.file_loads import LABELLED_INTERVAL
from gearhum.workspace import Workspace

_VERSIONED_TABLES = (
    "bronze",
    "silver",
    "gold",
    "labelled",
    "status",
    "quarantine",
    "rescued",
)
_MEGABYTE = 1024**2


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (AnalysisException, LookupError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gearhum", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    workspace_args = ArgumentParser(add_help=False)
    workspace_args.add_argument(
        "--root", required=True, help="the folder that holds all workspaces"
    )
    workspace_args.add_argument(
        "--user", help="whose workspace to use; by default your own"
    )
    table_args = ArgumentParser(add_help=False, parents=[workspace_args])
    table_args.add_argument("table", choices=_VERSIONED_TABLES)
    filter_args = ArgumentParser(add_help=False)
    filter_args.add_argument(
        "--where", default=table_changes.ALL_ROWS, help="a SQL condition"
    )
    follow_args = ArgumentParser(add_help=False, parents=[workspace_args])
    follow_args.add_argument(
        "--follow", action="store_true", help="keep watching for new files"
    )
    stream_args = ArgumentParser(add_help=False, parents=[follow_args])
    stream_args.add_argument(
        "records", help="a Parquet file of raw records, or a folder of them"
    )
    stream_args.add_argument(
        "--files-per-batch", type=int, help="by default, batches go by size"
    )
    model_args = ArgumentParser(add_help=False)
    model_args.add_argument(
        "--model", default=DEFAULT_MODEL, help="the name in the model registry"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_args.add_argument(
        "--output", help="write all rows to this new folder instead, as Parquet"
    )

    add_command("reset", _reset_layers, workspace_args)
    ingest_parser = add_command("ingest", _ingest, stream_args)
    ingest_parser.add_argument(
        "status_files", help="a Parquet file of statuses, or a folder of them"
    )
    ingest_parser.add_argument(
        "--reports", help="inspection reports to merge into the status table"
    )
    ingest_parser.add_argument("--corrections", help="corrections to merge into gold")
    ingest_parser.add_argument("--max-small-files", type=int, default=MAX_SMALL_FILES)
    load_parser = add_command("load", _load, follow_args, model_args, output_args)
    load_parser.add_argument(
        "labelled_files", help="a folder of labelled Parquet files"
    )
    load_parser.add_argument(
        "--interval", default=LABELLED_INTERVAL, help="how often --follow looks"
    )
    learn_parser = add_command("learn", _train_model, workspace_args, model_args)
    learn_parser.add_argument(
        "labelled_files", help="a folder of labelled Parquet files"
    )
    learn_parser.add_argument("--depths", type=int, nargs="+", default=CANDIDATE_DEPTHS)
    learn_parser.add_argument(
        "--trial-rows", type=int, help="learn from a sample of this size"
    )
    learn_parser.add_argument(
        "--max-fit-rows", type=int, default=MAX_FIT_ROWS, help="0 fits all rows"
    )
    add_command("runs", _list_runs, workspace_args, output_args)
    add_command("models", _list_models, workspace_args, model_args, output_args)
    stage_parser = add_command("stage", _set_model_stage, workspace_args, model_args)
    stage_parser.add_argument("version", type=int)
    stage_parser.add_argument("stage", choices=STAGES)
    add_command("rollup", _refresh_rollup, stream_args, output_args).add_argument(
        "name", choices=ROLLUPS
    )
    add_command("alerts", _refresh_alerts, stream_args, output_args)
    add_command(
        "periods", _refresh_status_periods, follow_args, output_args
    ).add_argument("reports")

    add_command("sql", _run_sql, workspace_args, model_args, output_args).add_argument(
        "statement"
    )
    add_command("show", _show_table, table_args, filter_args, output_args).add_argument(
        "--version", type=int
    )
    add_command("history", _history, table_args, output_args)
    add_command("files", _list_files, table_args, output_args)
    add_command("delete", _delete, table_args, filter_args)
    add_command("update", _update, table_args, filter_args).add_argument(
        "--set",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "SQL_VALUE"),
    )
    add_command("merge", _merge, workspace_args).add_argument(
        "changes", help="corrections, as Parquet"
    )
    add_command("undelete", _undelete, workspace_args)
    add_command("restore", _restore, table_args).add_argument("version", type=int)
    add_command("compact", _compact, table_args).add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES // _MEGABYTE
    )

    add_command("plans", _list_plans)
    plan_parser = add_command("plan", _run_plan, output_args)
    plan_parser.add_argument("name", choices=all_plans(), metavar="name")
    plan_parser.add_argument("data_dir", help="the folder that holds the input tables")
    return parser


def _reset_layers(options: Namespace) -> None:
    """Reset the four layers so that the next load starts from scratch."""
    workspace = _set_up_workspace(options, reset=True)
    print(f"the layers of {workspace.database} are empty")
    for folder, size in workspace.discarded().items():
        print(f"no longer used, and safe to delete: {size} bytes in {folder}")


def _ingest(options: Namespace) -> None:
    """Load new records and status files into the bronze, silver, gold and quarantine tables."""
    workspace = _set_up_workspace(options)
    job = follow_ingestion if options.follow else run_ingestion
    maintenance = MaintenanceOptions(
        reports=_read_optional_stream(options.reports, STATUS_UPDATE_SCHEMA),
        corrections=_read_optional_stream(options.corrections, CORRECTION_SCHEMA),
        max_small_files=options.max_small_files,
    )
    status_files = SharedPath(workspace.spark, options.status_files)
    job(workspace, _read_record_stream(options), status_files, upkeep=maintenance)
    gold_version = workspace.gold.version()
    print(
        f"gold has {gold_version.row_count} rows at version {gold_version.version_no}"
    )


def _load(options: Namespace) -> None:
    """Load new labelled files and show the production model's metrics for each file."""
    workspace = _set_up_workspace(options)
    files = SharedPath(workspace.spark, options.labelled_files)
    loader = build_evaluating_loader(workspace, files, options.model)
    drain(loader.start(follow=options.follow, interval=options.interval))
    _write_or_show(loader.checks.read().orderBy(F.desc("source_file")), options)


def _train_model(options: Namespace) -> None:
    """Load new labelled files, train a model, promote the best one and score with it."""
    workspace = _set_up_workspace(options)
    files = SharedPath(workspace.spark, options.labelled_files)
    run_training_pipeline(
        workspace,
        files,
        options.depths,
        options.trial_rows,
        options.max_fit_rows,
        options.model,
    )
    production = workspace.registry.catalog(options.model).in_stage()
    print(
        f"model version {production.version}, of run {production.run_id}, is in production"
    )


def _list_runs(options: Namespace) -> None:
    """List training runs with their holdout metrics, newest first."""
    _write_or_show(
        _set_up_workspace(options).runs.read().orderBy(F.desc("started_at")), options
    )


def _list_models(options: Namespace) -> None:
    """List the registered model versions and their stages."""
    workspace = _set_up_workspace(options)
    catalog = workspace.registry.catalog(options.model)
    versions_df = describe_versions(catalog.versions, workspace.runs.read())
    _write_or_show(versions_df.orderBy(F.desc("model_version")), options)


def _set_model_stage(options: Namespace) -> None:
    """Transition a model version to another stage. Scoring uses the highest Production version."""
    _set_up_workspace(options).registry.move(
        options.version, options.stage, options.model
    )
    print(f"model version {options.version} is in stage {options.stage}")


def _refresh_rollup(options: Namespace) -> None:
    """Update a rollup of the readings with new records and show it."""
    rollup_df = run_rollup(
        _set_up_workspace(options),
        options.name,
        _read_record_stream(options),
        options.follow,
    )
    _write_or_show(rollup_df, options)


def _refresh_alerts(options: Namespace) -> None:
    """Score new records with the production model and show periods of predicted damage."""
    _write_or_show(
        run_alerts(
            _set_up_workspace(options), _read_record_stream(options), options.follow
        ),
        options,
    )


def _refresh_status_periods(options: Namespace) -> None:
    """Merge new inspection reports into each turbine's status periods and show the result."""
    reports = _read_optional_stream(options.reports, STATUS_UPDATE_SCHEMA)
    _write_or_show(
        run_status_periods(_set_up_workspace(options), reports, options.follow), options
    )


def _run_sql(options: Namespace) -> None:
    """Query tables, versions (e.g. gold_v1) and history (e.g. gold_history); score with predict()."""
    _write_or_show(
        _set_up_workspace(options).sql(options.statement, options.model), options
    )


def _show_table(options: Namespace) -> None:
    """Show a table at its latest version or as of a given version."""
    _write_or_show(_table(options).read(options.version).filter(options.where), options)


def _history(options: Namespace) -> None:
    """List a table's commits, newest first."""
    _write_or_show(_table(options).history().orderBy(F.desc("version_no")), options)


def _list_files(options: Namespace) -> None:
    """List a table's data files with their sizes and row counts."""
    _write_or_show(file_report(_table(options)), options)


def _delete(options: Namespace) -> None:
    """Delete rows that match a condition (all rows by default)."""
    _print_version_summary(table_changes.delete(_table(options), options.where))


def _update(options: Namespace) -> None:
    """Update columns in rows that match a condition (all rows by default)."""
    assignments = {name: F.expr(value) for name, value in options.set}
    _print_version_summary(
        table_changes.update(_table(options), assignments, options.where)
    )


def _merge(options: Namespace) -> None:
    """Merge updates, inserts and deletes into gold."""
    gold = _set_up_workspace(options).gold
    changes_df = gold.spark.read.schema(CORRECTION_SCHEMA).parquet(options.changes)
    _print_version_summary(corrections.apply_corrections(gold, changes_df).version)


def _undelete(options: Namespace) -> None:
    """Restore the readings missing from gold since its last delete."""
    _print_version_summary(
        corrections.restore_deleted_readings(_set_up_workspace(options).gold)
    )


def _restore(options: Namespace) -> None:
    """Restore a table to its exact state at an earlier version."""
    _print_version_summary(_table(options).restore(options.version))


def _compact(options: Namespace) -> None:
    """Compact a table's small files into larger ones."""
    files_before, files_after = compact(_table(options), options.target_mb * _MEGABYTE)
    print(f"{files_before} files before, {files_after} after")


def _list_plans(options: Namespace) -> None:
    """List the built-in plans."""
    for name, plan in all_plans().items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")


def _run_plan(options: Namespace) -> None:
    """Run a built-in plan on a directory of input tables."""
    _write_or_show(
        all_plans()[options.name](build_session(), options.data_dir), options
    )


def _set_up_workspace(options: Namespace, reset: bool = False) -> Workspace:
    root = SharedPath(build_session(), options.root)
    return Workspace.set_up(root, options.user or getpass.getuser(), reset)


def _read_record_stream(options: Namespace) -> DataFrame:
    return stream_records(
        SharedPath(build_session(), options.records), options.files_per_batch
    )


def _read_optional_stream(path: str | None, schema: str) -> DataFrame | None:
    return stream_rows(SharedPath(build_session(), path), schema) if path else None


def _table(options: Namespace) -> VersionedTable:
    return getattr(_set_up_workspace(options), options.table)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _print_version_summary(version: Version) -> None:
    print(
        f"version {version.version_no}: {version.rows_inserted} inserted, "
        f"{version.rows_updated} updated, {version.rows_deleted} deleted, {version.row_count} rows"
    )
