"""Session settings the operators run best with.

The date rules do not depend on the session time zone (a timestamp text
without a zone is read as UTC either way); the session is set to UTC so that
timestamps show as landed. ANSI mode is on: bad casts go through ``try_*``
functions, never silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.ui.enabled": "false",
    # Plans here are built from many small Column calls; recording the Python
    # call site of each one costs several JVM round trips per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "gyre", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable settings on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, SESSION_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Shared folder the cluster names for checkpoints, when set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared(df: DataFrame) -> DataFrame:
    """A frame that several branches of one plan read, computed once when possible.

    When the session names a shared checkpoint folder, the frame is reliably
    checkpointed there: the branches then read it instead of each repeating
    its reduction, and its lineage is cut (a lost executor costs a re-read,
    not a recompute). Without such a folder the frame is returned as it is,
    since an in-memory cache held past the caller's use would leak.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
