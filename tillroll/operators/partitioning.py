"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when it arrives in fewer
    partitions, so CPU-heavy per-row work (text parsing, typing) uses every core.

    Large inputs already have more splits than cores and pass through unchanged, so this
    never adds a shuffle to a big job.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
