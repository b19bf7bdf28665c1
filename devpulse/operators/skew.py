"""Hot key detection, so that only skewed keys incur the cost of skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hash buckets per shuffle partition used to count keys.
_BUCKETS_PER_PARTITION = 16

# A bucket is hot if it exceeds this fraction of the average shuffle partition's row count.
_HOT_SHARE = 0.25


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be too frequent for one task, and all other rows.

    Rows with the same key, including null, stay together. Keys are counted eagerly by hash bucket,
    so only a few counts per partition are collected, regardless of key cardinality.
    Keys that share a bucket with a hot key are also treated as hot.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(key), _BUCKETS_PER_PARTITION * num_partitions)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = _HOT_SHARE * sum(bucket_sizes.values()) / num_partitions
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return df.where(is_hot), df.where(~is_hot)
