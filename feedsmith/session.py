"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from
# measured sizes (broadcasting a side only once its real size is known to be
# small) and splits skewed shuffle partitions, which matters because a single
# device or article can carry a large share of all events.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "feedsmith",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               # Remove a reliable checkpoint once its DataFrame is gone, so
               # repeated jobs in one session do not pile up checkpoint files.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    getter = spark.sparkContext._jsc.sc().getCheckpointDir()
    return getter.get() if getter.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make sure the context checkpoints into the configured shared folder.

    The folder comes from ``spark.checkpoint.dir``. ``fallback`` is used only
    when nothing is configured (as in local tests).
    """
    configured = checkpoint_dir(spark)
    target = configured or fallback
    if not target:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(target)
    return target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder beside the checkpoints, for what a query writes and reads back."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"
