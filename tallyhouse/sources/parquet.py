"""Repartition scans that have too few input splits to use all cores."""

from pyspark.sql import DataFrame


def has_too_few_splits(df: DataFrame, splits_per_core: int = 1) -> bool:
    """Return whether a scan has too few splits to parallelize expensive per-row work. Large inputs have enough."""
    return df.rdd.getNumPartitions() < splits_per_core * get_parallelism(df)


def repartition_if_needed(
    df: DataFrame, key: str, splits_per_core: int = 1
) -> DataFrame:
    """Repartition a scan by a unique key if :func:`has_too_few_splits` is true; otherwise skip the shuffle."""
    return (
        df.repartition(get_parallelism(df), key)
        if has_too_few_splits(df, splits_per_core)
        else df
    )


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism, i.e. the number of tasks it runs concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism
