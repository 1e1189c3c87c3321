"""A SparkSession configured the way the refinery's jobs expect."""

from pyspark.sql import SparkSession

# Settings the jobs rely on; anything already set on the builder or cluster wins.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def build_session(app_name: str = "nimbus", master: str = None, shuffle_partitions: int = None,
                  extra: dict = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew handling on
    (upserts choose dynamic partition overwrite per write). ``shuffle_partitions`` should be sized
    so one shuffle partition fits an executor core's memory at the target
    volume (for example total shuffle bytes / 200 MB)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
