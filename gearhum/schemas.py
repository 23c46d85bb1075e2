"""Column names and schemas shared by all jobs."""

FEATURES = ("an3", "an4", "an5", "an6", "an7", "an8", "an9", "an10")
MEASURES = (*FEATURES, "speed")

READING_KEY = ("turbine_id", "reading_ts")
READING_COLUMNS = (*READING_KEY, *MEASURES)
# Columns of the gold and labelled training tables. Only the type of turbine_id differs.
LABELLED_COLUMNS = (*READING_COLUMNS, "status")

HEALTHY = "healthy"
DAMAGED = "damaged"
STATUSES = (HEALTHY, DAMAGED)

_MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)

RECORD_SCHEMA = "sequence_no bigint, shard string, partition_key string, payload binary, arrived_at timestamp"
# Lineage columns kept in the bronze table so that rejected records can be traced to their source.
RECORD_ORIGIN = ("sequence_no", "partition_key", "arrived_at")
_ORIGIN_FIELDS = "sequence_no bigint, partition_key string, arrived_at timestamp"
BRONZE_SCHEMA = f"record_key double, record_value string, {_ORIGIN_FIELDS}"
QUARANTINE_SCHEMA = f"{_ORIGIN_FIELDS}, record_value string, reason string"
SILVER_SCHEMA = f"turbine_id double, reading_ts timestamp, {_MEASURE_FIELDS}"
GOLD_SCHEMA = f"{SILVER_SCHEMA}, status string"
STATUS_SCHEMA = "turbine_id bigint, status string"
STATUS_UPDATE_SCHEMA = (
    f"update_id bigint, {STATUS_SCHEMA}, reported_at timestamp, note string"
)
LABELLED_SCHEMA = (
    f"turbine_id bigint, reading_ts timestamp, {_MEASURE_FIELDS}, status string"
)
CORRECTION_SCHEMA = (
    f"change_id bigint, batch_no int, change_kind string, {LABELLED_SCHEMA}"
)

RUN_SCHEMA = (
    "run_id string, model_tag string, run_status string, started_at timestamp, max_depth int, "
    "f1_score double, recall_score double, precision_score double, auroc double"
)
MODEL_VERSION_SCHEMA = (
    "model_version bigint, run_id string, model_stage string, registered_at timestamp"
)
SAVED_MODEL_SCHEMA = (
    "run_id string, label_names array<string>, scales array<double>, "
    "trees array<struct<weight: double, nodes: array<struct<"
    "feature: int, threshold: double, left_node: int, right_node: int, leaf_value: double>>>>"
)
