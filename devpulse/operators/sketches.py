"""Sketches that can be built in parallel and merged: HyperLogLog, heavy hitters, Bloom filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName, coalesce_zero
from devpulse.session import materialize_with_metrics

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14

# Bloom filter with 16 bits per key, for a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 6
_WORDS_PER_SHARD = 4096

# Maximum Bloom filter size to broadcast, enough for 134 million keys.
MAX_FILTER_BYTES = 256 * 2**20


def build_hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be merged with ``hll_union_agg``."""
    return F.hll_sketch_agg(value, HLL_PRECISION)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on update order. Merging it with itself leaves only its
    registers, which makes the estimate independent of row order and duplicates.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def find_heavy_hitters(rows: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return ``key`` values whose fraction of rows exceeds ``min_support``, with their ``count``.

    The first pass finds candidates using 1 / ``min_support`` counters (Misra and Gries, 1982), with
    no false negatives. The second pass computes exact counts for only those candidates.
    """
    hashed = rows.withColumn("digest", F.xxhash64(key))
    candidates = hashed.freqItems(["digest"], min_support).first()[0]
    is_candidate = F.expr(f"digest IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts, metrics = materialize_with_metrics(
        hashed.groupBy(F.when(is_candidate, F.col(key)).alias(key)).count(),
        rows=coalesce_zero(F.sum("count")),
    )
    return counts.where(
        F.isnotnull(key) & (F.col("count") > min_support * metrics["rows"])
    )


def bloom_filter_new_rows(
    rows: DataFrame, existing: DataFrame, key: str
) -> DataFrame | None:
    """Return rows whose ``key`` is not in a Bloom filter of ``existing``, without shuffling them.

    Uses a blocked filter with each key's bits in one 64-bit word (Putze, Sanders and Singler, 2007).
    The words are packed into a few arrays and broadcast. Returns None if too large to broadcast.
    """
    num_shards = existing.count() // (_KEYS_PER_WORD * _WORDS_PER_SHARD) + 1
    num_words = num_shards * _WORDS_PER_SHARD
    if 8 * num_words > MAX_FILTER_BYTES:
        return None
    word_index = F.pmod(F.xxhash64(key), num_words).alias("word")
    bit_hash = F.xxhash64(key, F.lit(1))
    bit_offsets = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_SET_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    shard = (F.col("word") % num_shards).alias("shard")
    zero_words = existing.sparkSession.range(num_words).withColumn("bits", F.lit(0))
    bloom_filter = (
        existing.select(word_index, mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(shard)
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")
        )
    )
    probed = (
        rows.select("*", word_index)
        .select("*", shard)
        .join(F.broadcast(bloom_filter), "shard")
    )
    filter_word = F.get("bits", (F.col("word") / num_shards).cast("int"))
    return probed.where(filter_word.bitwiseAND(mask) != mask).select(*rows.columns)
