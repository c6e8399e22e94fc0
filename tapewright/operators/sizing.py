"""Size-based repartitioning and broadcast decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length, zeroifnull

# Spark's minimum file split size. For compressed JSON, even this takes seconds to parse.
LEAST_SPLIT_BYTES = 4 * 2**20
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 2**10
# Broadcast size limit, and the per-row memory overhead of a broadcast table.
BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64


def get_scan_bytes(df: DataFrame) -> int:
    """Return the size of a scan's input files, using Spark's existing file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small, CPU-intensive scan to use otherwise idle cores. Large scans are never shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_scan_bytes(df)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    should_repartition = (
        num_partitions > 1 and 2 * size_bytes < cores * LEAST_SPLIT_BYTES
    )
    return df.repartition(num_partitions) if should_repartition else df


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table fits in ``BROADCAST_BYTES``. Scans the rows, as compressed file size is misleading."""
    row_bytes = octet_length(concat_ws("", *table.columns)) + ROW_OVERHEAD_BYTES
    (size_bytes,) = table.agg(zeroifnull(F.sum(row_bytes))).first()
    return size_bytes <= BROADCAST_BYTES
