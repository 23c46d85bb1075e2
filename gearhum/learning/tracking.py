"""Training run tracking and best-run selection."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.learning.model import TreeEnsemble
from gearhum.learning.registry import DEFAULT_MODEL, PRODUCTION, ModelRegistry
from gearhum.operators.ordering import deduplicate_by_rank
from gearhum.schemas import RUN_SCHEMA
from gearhum.sources.literals import create_dataframe
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import VersionedTable

MODEL_TAG = "turbine_gbt"
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

LOG_SCHEMA = (
    f"{RUN_SCHEMA}, usable_rows bigint, test_rows bigint, "
    "tp bigint, fp bigint, fn bigint, tn bigint, "
    "confusion_matrix array<struct<true_status: string, status_forecast: string, "
    "row_count: bigint>>, table_version bigint, parent_run_id string"
)


@dataclass
class Run:
    """An active run. The caller sets ``model`` and adds run log column values to ``facts``."""

    run_id: str
    facts: dict[str, object] = field(default_factory=dict)
    model: TreeEnsemble | None = None


class RunLog:
    """Append-only run log in ``folder``, with one row when a run starts and one when it ends."""

    def __init__(self, folder: SharedPath, registry: ModelRegistry):
        self.registry = registry
        self._entries = VersionedTable(folder)

    @contextmanager
    def track(self, model_tag: str = MODEL_TAG, **metadata: object) -> Iterator[Run]:
        """Track the ``with`` block as a run, marking it FINISHED only after its model is saved."""
        metadata = {"model_tag": model_tag, "started_at": datetime.now(UTC), **metadata}
        run = Run(uuid.uuid4().hex, metadata)
        self._note(run, RUNNING)
        status = FAILED
        try:
            yield run
            if run.model is None:
                raise ValueError(f"run {run.run_id} ended without a model")
            self.registry.save(run.run_id, run.model)
            status = FINISHED
        finally:
            self._note(run, status)

    def read(self) -> DataFrame:
        """Return the latest log entry for each run."""
        entries = self._entries.read_if_exists(LOG_SCHEMA)
        return deduplicate_by_rank(entries, ["run_id"], f"run_status != '{RUNNING}'")

    def _note(self, run: Run, status: str) -> None:
        entry = {**run.facts, "run_id": run.run_id, "run_status": status}
        self._entries.append(create_dataframe(self._entries.spark, [entry], LOG_SCHEMA))


def get_best_run(runs: DataFrame, model_tag: str = MODEL_TAG) -> DataFrame:
    """Return the tag's finished run with the highest AUROC, if any. Ties go to the latest run."""
    candidates = runs.filter(
        (F.col("model_tag") == model_tag) & (F.col("run_status") == FINISHED)
    )
    sort_order = (_auroc_or_null().desc_nulls_last(), F.desc("started_at"), "run_id")
    return candidates.orderBy(*sort_order).limit(1)


def promote_best_run(
    registry: ModelRegistry,
    runs: DataFrame,
    model_tag: str = MODEL_TAG,
    name: str = DEFAULT_MODEL,
) -> int | None:
    """Register the best run's model in the Production stage and return its version."""
    best_run = get_best_run(runs, model_tag).first()
    return (
        None
        if best_run is None
        else registry.register(best_run.run_id, PRODUCTION, name)
    )


def describe_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each registered model version with the AUROC logged by its run."""
    run_metrics = runs.select("run_id", _auroc_or_null().alias("auroc"))
    joined = versions.join(run_metrics, "run_id", "left")
    return joined.select("model_version", "run_id", "model_stage", "auroc")


def _auroc_or_null() -> Column:
    """Return the AUROC with NaN replaced by null, since Spark sorts NaN above every number."""
    return F.expr("IF(isnan(auroc), NULL, auroc)")
