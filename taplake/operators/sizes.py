"""Size estimation helpers for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame, SparkSession

# Spark's default bounds on the split size of a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20

_MAX_COALESCE_BYTES = 4 * _MAX_SPLIT_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")`: that of the input files, ignoring filters and aggregation."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_unfiltered_scan(df: DataFrame) -> bool:
    """Return whether `df` is an unfiltered file scan, in which case its size estimate is realistic."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count for a large stage: the number of shuffle partitions, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def coalesce_small_splits(
    scan: DataFrame, max_bytes: int = _MAX_COALESCE_BYTES
) -> DataFrame:
    """Coalesce a scan of up to `max_bytes` to about one partition per core, without a shuffle.

    Larger scans are left unchanged. Spark sorts splits by file size and coalesces adjacent ones
    by count, so one task could get all the large files.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(scan)
    return (
        scan.coalesce(max(num_cores, size_bytes // _MAX_SPLIT_BYTES))
        if size_bytes <= max_bytes
        else scan
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan is too small to use all cores. Intended for expensive per-row work."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, key)
        if estimate_size_bytes(scan) < num_cores * _MIN_SPLIT_BYTES
        else scan
    )
