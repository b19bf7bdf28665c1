"""Streaming state helpers: deduplication, changelogs and merge-on-read tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import BinaryType

from devpulse.functions.columns import ColumnOrName
from devpulse.schemas import BIGINT, BOOLEAN, make_schema, select_fields
from devpulse.sources.tables import Table
from devpulse.sources.versions import LoadId

MergeFunction = Callable[[DataFrame], DataFrame]

# Number of hash buckets (state entries) used by ``latest_row_changelog``.
# Changing this breaks existing checkpoints.
BUCKETS = 2**14

# A group with more than this many rows in a single Arrow batch is flagged as a burst.
BURST_ROW_THRESHOLD = 16

# The latest row for each key in a bucket, serialized as an Arrow IPC stream.
_BUCKET_STATE = make_schema(rows=BinaryType())


def deduplicate_within_batches(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (),
    bursts_of: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Keep the latest row per key, by ``order_by``, within each Arrow batch of each task.

    Spark's stateful operators other than aggregations shuffle every row. Deduplicating map-side
    prevents a hot key or a large number of duplicates from overloading one task.

    Passing ``bursts_of`` adds an ``in_burst`` flag, set when more than ``BURST_ROW_THRESHOLD`` rows
    in the deduplicated Arrow batch share those column values. The flag depends on batch boundaries,
    so it may be used to distribute work but must not affect results.
    """
    flag_bursts = bool(bursts_of)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.sort_by([(c, "ascending") for c in order_by])
                if order_by
                else batch
            )
            keys = pa.table(ordered.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            latest = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "max")]
            )
            deduped = ordered.take(latest["row_max"].to_numpy())
            if flag_bursts:
                _, group_idx, counts = np.unique(
                    deduped["group"], return_inverse=True, return_counts=True
                )
                deduped = deduped.append_column(
                    "in_burst", pa.array(counts[group_idx] > BURST_ROW_THRESHOLD)
                )
            yield deduped

    if not flag_bursts:
        return df.mapInArrow(deduplicate, df.schema.toNullable())
    df = df.withColumn("group", F.xxhash64(*bursts_of))
    return df.mapInArrow(
        deduplicate, make_schema(df.schema.toNullable(), in_burst=BOOLEAN)
    ).drop("group")


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], bursts_of: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first row per key in a stream, dropping duplicates however late they arrive.

    Passing ``bursts_of`` adds an ``in_burst`` flag; see ``deduplicate_within_batches``.
    """
    return deduplicate_within_batches(df, key_cols, bursts_of=bursts_of).dropDuplicates(
        list(key_cols)
    )


def latest_row_changelog(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each micro-batch's changes to the latest row per key, as ordered by ``order_by``.

    The output omits the key and ordering columns and adds ``sign``: 1 for a new latest row, and -1
    to retract the row it replaces. Out-of-order and duplicate rows emit nothing. All columns must
    be numeric or string.

    Spark adds milliseconds of overhead for each state entry passed to Python, regardless of size.
    Keys are therefore hashed into buckets, so a micro-batch makes one call per affected bucket
    instead of one per key.
    """
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    value_cols = [c for c in schema.names if c not in (*key_cols, *order_by)]

    def is_latest(table: pa.Table) -> np.ndarray:
        row_indices = np.arange(len(table))
        indexed = table.select([*key_cols, *order_by]).append_column(
            "row", [row_indices]
        )
        ordered = indexed.sort_by([(c, "ascending") for c in order_by])
        latest = ordered.group_by(key_cols, use_threads=False).aggregate(
            [("row", "last")]
        )
        return np.isin(row_indices, latest["row_last"].to_numpy())

    def update_bucket(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        added = retracted = pa.Table.from_batches([], arrow_schema)
        stored = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else added
        for batch in batches:
            incoming = pa.table(
                [batch[c] for c in arrow_schema.names], schema=arrow_schema
            )
            new = pa.concat_tables([incoming, added])
            # The sort is stable, so putting stored rows last gives them precedence over duplicates.
            new_mask, stored_mask = np.split(
                is_latest(pa.concat_tables([new, stored])), [len(new)]
            )
            retracted = pa.concat_tables([retracted, stored.filter(~stored_mask)])
            added = new.filter(new_mask)
            stored = stored.filter(stored_mask)
        if not len(added):
            return
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, arrow_schema) as writer:
            writer.write_table(pa.concat_tables([stored, added]).combine_chunks())
        state.update((buffer.getvalue().to_pybytes(),))
        signs = np.repeat([1, -1], [len(added), len(retracted)])
        changes = (
            pa.concat_tables([added, retracted])
            .select(value_cols)
            .append_column("sign", [signs])
        )
        yield changes.to_pandas(use_threads=False)

    bucket = F.pmod(F.xxhash64(*key_cols), BUCKETS)
    grouped = (
        deduplicate_within_batches(df, key_cols, order_by)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )
    output_schema = make_schema(select_fields(schema, *value_cols), sign=BIGINT)
    return grouped.applyInPandasWithState(
        update_bucket, output_schema, _BUCKET_STATE, "append", "NoTimeout"
    )


class MergeOnReadTable:
    """A table that stores upserts as appends and uses ``merge`` to reduce them to one row per key.

    Each batch writes only the keys it contains. ``merge`` must give the same result regardless of
    how rows are grouped or ordered. It is applied to each incoming batch, to adjacent batches
    during compaction, and to the remaining batches on read.
    """

    def __init__(self, table: Table, merge: MergeFunction):
        self.table = table
        self.merge = merge

    def update(self, df: DataFrame, load_id: LoadId) -> None:
        """Atomically upsert ``df``, unless ``load_id`` has already been applied."""
        if not self.table.has(load_id):
            self.table.compact(self.merge)
            self.table.append(self.merge(df.select(*self.table.schema.names)), load_id)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        df = self.table.read()
        return self.merge(df) if len(self.table.version.folders) > 1 else df
