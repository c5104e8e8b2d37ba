"""Even shards: one key for every partition of a later ``repartition(n, key)``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def partition_keys(spark: SparkSession, partitions: int) -> np.ndarray:
    """``partitions`` whole numbers, each of which Spark hashes to a partition of its own."""
    keys = (
        spark.range(40 * partitions + 200)
        .groupBy(F.pmod(F.hash("id"), F.lit(partitions)).alias("partition"))
        .agg(F.min("id").alias("key"))
    )
    found = np.array([r["key"] for r in keys.collect()], np.int64)
    found.sort()
    return found
