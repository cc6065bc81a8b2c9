"""Session helpers shared by jobs, command-line runs and tests."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "punchcard",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the analyses.

    Adaptive execution stays on so that joins against small dimensions turn
    into broadcasts only after their real size is known, skewed join
    partitions are split, and small shuffle partitions are coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state that outlives a session: stores, stream progress, reports.

    It is the one that ``spark.checkpoint.dir`` names, or else a folder beside the
    warehouse.  Both are the same in every session with the same settings, so a
    later session finds what an earlier one has loaded.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}-state"
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the session's checkpoint folder and continue from the written copy.

    The copy no longer depends on what ``df`` was read from, so those tables may change.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
