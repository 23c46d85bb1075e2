"""Training job that turns labelled files into a production model and its predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.learning.experiments import train_with_depth_search
from gearhum.learning.registry import DEFAULT_MODEL, NoModelError
from gearhum.learning.scoring import score
from gearhum.learning.tracking import promote_best_run
from gearhum.learning.training import CANDIDATE_DEPTHS, MAX_FIT_ROWS
from gearhum.operators.profiling import profile_table
from gearhum.operators.sampling import repeatable_sample
from gearhum.session import run_steps_concurrently
from gearhum.storage.compaction import compact
from gearhum.storage.paths import SharedPath
from gearhum.streaming.control import drain
from gearhum.streaming.file_loads import LabelledLoader
from gearhum.workspace import Workspace


def build_evaluating_loader(
    workspace: Workspace, labelled_files: SharedPath, model_name: str = DEFAULT_MODEL
) -> LabelledLoader:
    """Build a loader that evaluates the current production model, if any, on each labelled file."""
    try:
        model = workspace.registry.catalog(model_name).in_stage().model
    except NoModelError:
        model = None
    return LabelledLoader(labelled_files, workspace.labelled, model=model)


def run_training_pipeline(
    workspace: Workspace,
    labelled_files: SharedPath,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    sample_size: int | None = None,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Load, compact and profile the labelled table, train on it, and promote the best run so far.

    Writes and returns the table scored by the resulting production model. These predictions
    include training rows, so use the holdout metrics in the run log to assess the model.
    Set ``sample_size`` to train on a deterministic sample for a quick experiment. Trees are
    fitted on at most ``max_fit_rows`` rows, and the best run is registered under ``model_name``.
    """
    drain(LabelledLoader(labelled_files, workspace.labelled).start())
    compact(workspace.labelled)
    labelled_df = workspace.labelled.read()
    examples_df = (
        labelled_df
        if sample_size is None
        else repeatable_sample(labelled_df, sample_size)
    )

    run_steps_concurrently(
        workspace.spark,
        lambda: workspace.labelled_profile.overwrite(profile_table(labelled_df)),
        lambda: train_with_depth_search(
            examples_df, workspace.runs, depths, max_fit_rows
        ),
    )
    promote_best_run(workspace.registry, workspace.runs.read(), name=model_name)

    production = workspace.registry.catalog(model_name).in_stage()
    predictions_df = score(labelled_df, production.model).select(
        *labelled_df.columns,
        F.lit(production.version).cast("bigint").alias("model_version"),
        F.isnotnull("margin").alias("is_scored"),
        "status_forecast",
    )
    workspace.labelled_forecasts.overwrite(predictions_df)
    return workspace.labelled_forecasts.read()
