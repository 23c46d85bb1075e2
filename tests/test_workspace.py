import re

import pytest

from gearhum.cli import main
from gearhum.jobs.ingestion import build_ingestion_report
from gearhum.jobs.rebuild import verify_rebuild
from gearhum.schemas import (
    CORRECTION_SCHEMA,
    LABELLED_SCHEMA,
    RECORD_SCHEMA,
    STATUS_SCHEMA,
    STATUS_UPDATE_SCHEMA,
)
from gearhum.sources.records import stream_records
from gearhum.storage.paths import SharedPath
from gearhum.workspace import Workspace, database_name
from tests.building import (
    at,
    make_correction,
    write_inbox_file,
    make_labelled_tuples,
    make_payload,
    make_record,
)
from tests.comparing import to_sorted_rows

# A fictitious user.
USER = "ada.tester+1@plant.example"


@pytest.fixture
def inputs(spark, tmp_path):
    turbine_ids = (1, 1, 2, None)
    tables = {
        "records": (
            RECORD_SCHEMA,
            [make_record(n, make_payload(id_, n)) for n, id_ in enumerate(turbine_ids)],
        ),
        "status": (STATUS_SCHEMA, [(1, "healthy"), (2, "healthy"), (2, "damaged")]),
        "labelled": (LABELLED_SCHEMA, make_labelled_tuples(191)),
        "changes": (CORRECTION_SCHEMA, [make_correction(1, "delete", 1, 0)]),
        "reports": (STATUS_UPDATE_SCHEMA, [(1, 2, "inspected", at(0), None)]),
    }
    folders = {name: SharedPath(spark, tmp_path / name) for name in tables}
    for name, (schema, rows) in tables.items():
        folders[name].make_folder()
        write_inbox_file(folders[name], schema, rows)
    return folders


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Yield a function that runs a CLI command in an isolated workspace and returns its stdout."""
    monkeypatch.setattr("gearhum.cli.build_session", lambda: spark)

    def run_command(*args):
        main(
            [
                *map(str, args),
                "--root",
                str(tmp_path / "my root"),
                "--user",
                tmp_path.name,
            ]
        )
        return capsys.readouterr().out.strip()

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_database_name_contains_only_letters_digits_and_underscores():
    assert database_name(USER) == "ada_tester_1_plant_example"
    assert database_name("../a`; b") == "_a_b"
    with pytest.raises(ValueError):
        database_name("")


def test_reset_reinitializes_tables_and_checkpoints(spark, folder, inputs):
    records_stream = stream_records(inputs["records"])
    report_df = verify_rebuild(
        folder, USER, records_stream, inputs["status"], inputs["labelled"]
    )
    expected_counts = {"bronze": 4, "silver": 3, "gold": 4, "labelled": 200}
    assert {
        (phase, layer): count for phase, layer, _, count in to_sorted_rows(report_df)
    } == {
        (phase, layer): 0 if phase == "reset" else expected_count
        for phase in ("loaded", "kept", "reset", "rebuilt")
        for layer, expected_count in expected_counts.items()
    }

    database = database_name(USER)
    assert {
        layer: spark.table(f"{database}.{layer}").count() for layer in expected_counts
    } == expected_counts
    Workspace.set_up(folder, USER, reset=True)
    persistent_tables = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    assert persistent_tables == ["status", "status__parts"]


def test_reset_does_not_drop_table_not_owned_by_workspace(spark, folder):
    Workspace.set_up(folder, "owner")
    spark.range(3).write.saveAsTable("owner.bronze")
    with pytest.raises(ValueError, match="taken"):
        Workspace.set_up(folder, "owner", reset=True)
    assert spark.table("owner.bronze").count() == 3


def test_cli_ingests_and_corrects_data(run, inputs):
    assert (
        run("ingest", inputs["records"], inputs["status"])
        == "gold has 4 rows at version 1"
    )
    assert run("delete", "gold", "--where", "turbine_id = 1").endswith(
        "2 deleted, 2 rows"
    )
    assert run("undelete") == "version 3: 2 inserted, 0 updated, 0 deleted, 4 rows"
    assert "2 updated" in run(
        "update", "gold", "--set", "status", "'x'", "--where", "turbine_id=2"
    )
    assert run("merge", inputs["changes"]).endswith("1 deleted, 3 rows")
    assert "|2 " in run("sql", "SELECT count(*) FROM Gold WHERE STATUS = 'x'")
    assert "damaged" in run("show", "gold", "--version", 1)
    assert run("compact", "gold").endswith("1 after")
    assert run("restore", "gold", 1).endswith("4 rows")
    assert "RESTORE" in run("history", "gold", "--rows", 1)
    assert "|day " in run("rollup", inputs["records"], "active_turbines")
    time_travel_select = "SELECT (SELECT count(*) FROM Gold_V2), (SELECT max(version_no) FROM gold_versions), *"
    output = run(
        "sql", f"{time_travel_select} FROM gold_history WHERE operation = 'DELETE'"
    )
    assert re.search(r"\|2\|[67]\|2\|DELETE\|", output.replace(" ", ""))
    assert re.search(
        r"safe to delete: [1-9]\d+ bytes in .*generation-000000$", run("reset")
    )
    assert (
        run("ingest", inputs["records"], inputs["status"])
        == "gold has 4 rows at version 1"
    )


def test_multi_batch_ingest_limits_file_count_and_populates_side_tables(
    spark, run, inputs, tmp_path
):
    for n in range(10, 15):
        batch = [
            make_record(n, make_payload(3, n, OIL_TEMP=60)),
            make_record(n + 10, "cut off"),
        ]
        write_inbox_file(inputs["records"], RECORD_SCHEMA, batch)
    update_args = ["--reports", inputs["reports"], "--corrections", inputs["changes"]]
    limit_args = ["--files-per-batch", 1, "--max-small-files", 2]
    outputs = [
        run("ingest", inputs["records"], inputs["status"], *update_args, *limit_args)
        for _ in range(2)
    ]
    assert outputs[0] == outputs[1]

    workspace = Workspace.set_up(SharedPath(spark, tmp_path / "my root"), tmp_path.name)
    assert all(table.version().file_count <= 2 for table in workspace.tables.values())
    assert to_sorted_rows(build_ingestion_report(workspace).drop("mean_speed")) == [
        ("bronze", None, 14),
        ("gold", None, 5),
        ("gold", "healthy", 1),
        ("gold", "inspected", 1),
        ("quarantine", "malformed", 5),
        ("quarantine", "missing_id", 1),
        ("rescued", "unknown_field", 5),
        ("silver", None, 8),
        ("status", "healthy", 1),
        ("status", "inspected", 1),
    ]


def test_cli_trains_applies_and_manages_models(spark, run, inputs, tmp_path):
    training_output = run(
        "learn", inputs["labelled"], "--depths", 1, "--trial-rows", 150
    )
    assert training_output.startswith("model version 1,")
    query = """
        SELECT DISTINCT status_forecast, predict(struct(an3, an4, an5, an6, an7, an8, an9, an10)) p
        FROM labelled_forecasts"""
    run("sql", query, "--output", tmp_path / "result")
    predictions = to_sorted_rows(spark.read.parquet(str(tmp_path / "result")))
    assert predictions == [(None, None), ("damaged", 1), ("healthy", 0)]
    assert "|12 " in run("sql", "SELECT count(*) FROM labelled_profile")
    assert "episode_start" in run("alerts", inputs["records"])
    assert "|200 " in run("files", "labelled")
    assert "FINISHED" in run("runs")
    write_inbox_file(
        inputs["labelled"],
        LABELLED_SCHEMA,
        make_labelled_tuples(20, seed=1),
        "later.parquet",
    )
    assert "|later.parquet|29|23|0." in run("load", inputs["labelled"]).replace(" ", "")
    assert "Production" not in run("models", "--model", "other")
    run("stage", 1, "Archived")
    assert "Archived" in run("models")


def test_cli_error_prints_message_and_exits_nonzero(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("show", "gold", "--version", 99)
    assert "there is no version 99" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="1"):
        run("stage", 7, "Production")
    assert "there is no model version 7" in capsys.readouterr().err


def test_plans_can_be_listed_and_run_by_name(run, small_data, capsys):
    main(["plans"])
    assert "index_status_labels: The status texts" in capsys.readouterr().out
    main(["plan", "index_status_labels", small_data])
    assert "healthy" in capsys.readouterr().out
