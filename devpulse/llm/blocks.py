"""Partition documents into evenly sized blocks and count keys across all blocks.

Counting shingles or words with one row each would shuffle many times the corpus size, and send
every occurrence of a hot key to the same task. Instead, a block sends each distinct key once,
batched into one request per key range, and receives the totals in the same order.

With very many blocks, those requests would shrink to single keys and hot keys would cause skew
again. In that case counting becomes a tree aggregation: intermediate aggregators merge the
requests of a bounded number of blocks, then act as blocks at the next level.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.ragged import Ragged
from devpulse.llm.tables import broadcast_if_small
from devpulse.session import materialize

BLOCK_BYTES = 4 * 2**20

# For parallelism, a small corpus is split into up to this many smaller blocks.
_SPREAD_FACTOR = 16
_ROW_BYTES = 32
_BLOCKS_PER_SHARD = 3

# Maximum number of blocks that send requests to a single task.
FAN_IN = 2**14

_REQUEST_SCHEMA = "asker long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, counts binary"


class BlockKeys(NamedTuple):
    """A block's 64-bit ``keys`` and the intermediate data ``parsed`` while extracting them.

    ``counted`` optionally weights each occurrence. The default weight is 1.
    """

    keys: np.ndarray
    parsed: Any
    counted: np.ndarray | None = None


def assign_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Return ``docs`` with a ``block`` column, and the number of blocks.

    Each block holds about ``block_bytes`` of text. Assignment depends only on a row's id and text,
    so it is deterministic across task retries, and a large source or group of duplicates is spread
    over all blocks. Duplicates that have the same id, or a null id, and would overflow a block are
    distributed round-robin.
    """
    row_hash = F.xxhash64("doc_id", "text")
    hash_stats = docs.groupBy(row_hash.alias("row")).agg(
        F.count("*").alias("copies"),
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes"),
    )
    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > block_bytes)
    total_bytes, num_skewed = hash_stats.agg(
        F.coalesce(F.sum("bytes"), F.lit(1)), F.count_if(is_skewed)
    ).first()
    num_blocks = math.ceil(
        max(
            total_bytes / block_bytes,
            min(_SPREAD_FACTOR, _SPREAD_FACTOR * total_bytes / block_bytes),
        )
    )

    docs = docs.withColumn("row", row_hash)
    if num_skewed:
        skewed_keys = broadcast_if_small(
            materialize(hash_stats.where(is_skewed).select("row")), num_skewed
        )
        redistributed = _distribute_duplicates(
            docs.join(skewed_keys, "row", "left_semi"), num_blocks
        )
        docs = docs.join(skewed_keys, "row", "left_anti").unionByName(redistributed)
    return (
        docs.withColumn("block", F.pmod("row", F.lit(num_blocks))).drop("row"),
        num_blocks,
    )


def _distribute_duplicates(duplicates: DataFrame, num_blocks: int) -> DataFrame:
    """Salt ``row`` to spread each group of duplicates evenly over up to ``num_blocks`` values.

    Identical rows cannot be distinguished deterministically across task retries, so they are
    aggregated to a count before the shuffle and exploded back into rows after it.
    """
    copies, salt = F.col("copies"), F.col("turn")
    salts = F.sequence(F.lit(0), F.least(copies, F.lit(num_blocks)) - 1)
    return (
        duplicates.groupBy(*duplicates.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("turn", F.explode(salts))
        .withColumn("row", F.pmod("row", F.lit(num_blocks)) + salt)
        .repartition(min(num_blocks, FAN_IN), "row")
        .withColumn("copy", F.explode(F.sequence(salt, copies - 1, F.lit(num_blocks))))
        .select(*duplicates.columns)
    )


def with_corpus_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table], BlockKeys],
    finalize: Callable[[pa.Table, Any, np.ndarray], pa.Table],
    schema: str,
    exact: bool,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``finalize(block, parsed, counts)`` to every block and return the combined rows.

    ``counts`` holds the corpus-wide frequency of each of the block's keys. Unless ``exact`` is
    set, only 32 bits of each key are shuffled. About one count in 2,000 is then overestimated,
    but none is underestimated, and a key has the same count in all blocks.
    """
    docs, num_blocks = assign_blocks(docs, block_bytes)
    return _count_keys_at_level(
        docs, num_blocks, 1, extract_keys, finalize, schema, exact
    )


def _count_keys(block_keys: BlockKeys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their counts, and each occurrence's index into them."""
    keys, inverse = np.unique(block_keys.keys, return_inverse=True)
    return keys, np.bincount(inverse, block_keys.counted, len(keys)), inverse


def _count_keys_at_level(
    df: DataFrame,
    blocks_per_range: int,
    num_ranges: int,
    extract_keys: Callable[[pa.Table], BlockKeys],
    finalize: Callable[[pa.Table, Any, np.ndarray], pa.Table],
    schema: str,
    exact: bool,
) -> DataFrame:
    """Run one aggregation level over ``num_ranges`` key ranges of ``blocks_per_range`` blocks each.

    A ``block`` id is its index within its key range times ``num_ranges``, plus the range index.
    """
    is_last_level = blocks_per_range <= FAN_IN
    num_shards = num_ranges * (
        math.ceil(blocks_per_range / _BLOCKS_PER_SHARD) if is_last_level else FAN_IN
    )
    dtype = np.int32 if is_last_level and not exact else np.int64

    def serialize_counts(layout: Ragged, counts: np.ndarray) -> pa.Array:
        return layout.like(
            np.minimum(counts, float(np.iinfo(dtype).max)).astype(dtype)
        ).to_bytes()

    def build_requests(block: pa.Table) -> pa.Table:
        keys, counts, _ = _count_keys(extract_keys(block))
        shard_ids, shard_starts = np.unique(
            ((keys >> 32) + 2**31) * num_shards >> 32, return_index=True
        )
        shard_keys = Ragged(keys.astype(dtype), np.append(shard_starts, len(keys)))
        routing = {
            "asker": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
        }
        return pa.table(
            routing
            | {
                "keys": shard_keys.to_bytes(),
                "counts": serialize_counts(shard_keys, counts),
            }
        )

    def parse_requests(requests: pa.Table) -> BlockKeys:
        keys, counts = (
            Ragged.from_bytes(requests[name], dtype) for name in ("keys", "counts")
        )
        return BlockKeys(keys.values, keys, counts.values)

    def build_responses(
        requests: pa.Table, keys: Ragged, totals: np.ndarray
    ) -> pa.Table:
        return requests.select(["asker", "shard"]).append_column(
            "counts", serialize_counts(keys, totals)
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        block_keys = parse_requests(requests)
        _, totals, inverse = _count_keys(block_keys)
        return build_responses(requests, block_keys.parsed, totals[inverse])

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_keys = extract_keys(block)
        totals = np.frombuffer(
            b"".join(responses.sort_by("shard")["counts"].to_pylist()), dtype
        )
        return finalize(block, block_keys.parsed, totals[_count_keys(block_keys)[2]])

    by_block = df.groupBy("block")
    requests = by_block.applyInArrow(build_requests, _REQUEST_SCHEMA)
    if is_last_level:
        responses = requests.groupBy("shard").applyInArrow(
            aggregate_shard, _RESPONSE_SCHEMA
        )
    else:
        aggregator_id = F.floor(
            F.col("asker") / (num_ranges * FAN_IN)
        ) * num_shards + F.col("shard")
        routed = requests.withColumn("block", aggregator_id)
        aggregators_per_shard = math.ceil(blocks_per_range / FAN_IN)
        responses = _count_keys_at_level(
            routed,
            aggregators_per_shard,
            num_shards,
            parse_requests,
            build_responses,
            _RESPONSE_SCHEMA,
            exact,
        )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        finalize_block, schema
    )
