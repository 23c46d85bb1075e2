"""Model registry: saved models and their registered names, versions and stages."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gearhum.functions.names import string_sql
from gearhum.learning.model import TreeEnsemble
from gearhum.operators.table_changes import retried_on_conflict, update
from gearhum.schemas import MODEL_VERSION_SCHEMA, SAVED_MODEL_SCHEMA
from gearhum.session import run_steps_concurrently
from gearhum.sources.literals import create_dataframe
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import Change, VersionedTable

DEFAULT_MODEL = "iot-model"
PRODUCTION = "Production"
STAGING = "Staging"
STAGES = (STAGING, PRODUCTION, "Archived")

_VERSION_SCHEMA = f"{MODEL_VERSION_SCHEMA}, model_name string"


class NoModelError(LookupError):
    """Raised when no saved model in the registry matches the request."""


class RegisteredModel(NamedTuple):
    version: int
    stage: str | None
    run_id: str
    model: TreeEnsemble

    @classmethod
    def from_row(cls, row: Row) -> "RegisteredModel":
        return cls(
            row.model_version, row.model_stage, row.run_id, TreeEnsemble.from_row(row)
        )


class ModelCatalog(NamedTuple):
    """Read-only view of one model name's versions. Versions without a saved model are skipped."""

    versions: DataFrame
    saved_models: DataFrame

    def in_stage(self, stage: str = PRODUCTION) -> RegisteredModel:
        """Return the latest version in the given stage."""
        stage_df = self._loadable().filter(F.col("model_stage") == stage)
        row = stage_df.orderBy(F.desc("model_version")).first()
        if row is None:
            raise NoModelError(f"there is no saved model in stage {stage}")
        return RegisteredModel.from_row(row)

    def all_versions(self) -> list[RegisteredModel]:
        rows = sorted(self._loadable().collect(), key=lambda row: row.model_version)
        return [RegisteredModel.from_row(row) for row in rows]

    def _loadable(self) -> DataFrame:
        return self.versions.join(self.saved_models, "run_id")


class ModelRegistry:
    """Model registry stored under ``base_path``. Its history records who changed a stage and when.

    Each model name has its own stages and its own version numbers, starting at 1.
    """

    def __init__(self, base_path: SharedPath):
        self.spark = base_path.spark
        self.versions = VersionedTable(base_path / "model_versions")
        self.saved_models = VersionedTable(base_path / "saved_models")

    def catalog(self, name: str = DEFAULT_MODEL) -> ModelCatalog:
        """Return a snapshot of the versions currently registered under ``name``."""
        return ModelCatalog(
            self.versions.read_if_exists(_VERSION_SCHEMA)
            .filter(_model_name_predicate(name))
            .drop("model_name"),
            self.saved_models.read_if_exists(SAVED_MODEL_SCHEMA),
        )

    def copy_from(self, catalog: ModelCatalog, name: str = DEFAULT_MODEL) -> None:
        """Overwrite the whole registry with ``catalog`` under ``name``. The source is unchanged."""
        run_steps_concurrently(
            self.spark,
            lambda: self.versions.overwrite(
                catalog.versions.withColumn("model_name", F.lit(name))
            ),
            lambda: self.saved_models.overwrite(catalog.saved_models),
        )

    def save(self, run_id: str, model: TreeEnsemble) -> None:
        model_df = create_dataframe(
            self.spark, [model.to_row(run_id)], SAVED_MODEL_SCHEMA
        )
        self.saved_models.append(model_df)

    def load(self, run_id: str) -> TreeEnsemble:
        row = self.catalog().saved_models.filter(F.col("run_id") == run_id).first()
        if row is None:
            raise NoModelError(f"run {run_id} has no saved model")
        return TreeEnsemble.from_row(row)

    @retried_on_conflict
    def register(
        self, run_id: str, stage: str | None = None, name: str = DEFAULT_MODEL
    ) -> int:
        """Register a run's model as the next version. Older versions keep their stages."""
        self.versions.create_if_missing(_VERSION_SCHEMA)
        base_version = self.versions.version()
        versions_df = self.versions.read(base_version).filter(
            _model_name_predicate(name)
        )
        latest_version = versions_df.agg(F.max("model_version")).first()[0]
        version = 1 if latest_version is None else latest_version + 1
        entry = {
            "model_version": version,
            "run_id": run_id,
            "model_stage": stage,
            "registered_at": datetime.now(UTC),
            "model_name": name,
        }
        entry_df = create_dataframe(self.spark, [entry], _VERSION_SCHEMA)
        # Unlike a plain append, this commit stops concurrent writers from taking the same number.
        self.versions.commit(
            base_version,
            Change("INSERT", f"{name} version {version}", inserted=entry_df),
        )
        return version

    def move(self, version: int, stage: str | None, name: str = DEFAULT_MODEL) -> None:
        """Transition a model version to the given stage."""
        version_predicate = f"model_version = {int(version)}"
        if self.catalog(name).versions.filter(version_predicate).isEmpty():
            raise NoModelError(f"there is no model version {version} of {name}")
        update(
            self.versions,
            {"model_stage": stage},
            f"{_model_name_predicate(name)} AND {version_predicate}",
        )

    def release_staged(self, name: str = DEFAULT_MODEL) -> int | None:
        """Promote the latest Staging version, if any, to Production."""
        staging_df = self.catalog(name).versions.filter(F.col("model_stage") == STAGING)
        version = staging_df.agg(F.max("model_version")).first()[0]
        if version is not None:
            self.move(version, PRODUCTION, name)
        return version


def _model_name_predicate(name: str) -> str:
    return f"model_name = {string_sql(name)}"
