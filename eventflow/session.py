"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for windows and day boundaries,
# adaptive execution for skewed joins and partition coalescing, JSON objects
# that repeat a field (the last value counts, as in most parsers), and batches for
# Python that are bounded by their size, as whole texts are long.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Those that change results; the others only change how fast a job runs.
RESULT_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys")


def build_session(app_name: str = "eventflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in REQUIRED_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for k, v in REQUIRED_SETTINGS.items():
        spark.conf.set(k, v)


def check_settings(spark: SparkSession) -> None:
    """Fail fast when a setting that the jobs' results depend on is missing or different."""
    bad = {k: spark.conf.get(k, None) for k in RESULT_SETTINGS
           if (spark.conf.get(k, None) or "").lower() != REQUIRED_SETTINGS[k].lower()}
    if bad:
        raise RuntimeError(f"session settings differ from what eventflow needs: {bad}; "
                           "call eventflow.session.apply_settings(spark)")
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs keep state and outputs there")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/eventflow/{name}-{uuid.uuid4().hex[:12]}"
