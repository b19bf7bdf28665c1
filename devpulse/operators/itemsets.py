"""Co-occurring pairs and frequent itemsets in array columns, such as question tags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import prevent_inlining
from devpulse.operators.joins import salted_lookup_join, uncompressed_bytes
from devpulse.session import materialize_with_metrics


def _items_after(items_col: str, position: Column) -> Column:
    return F.slice(items_col, position + 2, F.size(items_col))


def generate_item_pairs(
    df: DataFrame, items: Column, with_self: bool = False
) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` from each row's array of distinct, non-null ``items``.

    Pairs never span rows and are streamed rather than built as an array, so a downstream
    aggregation reduces them before the shuffle. ``with_self`` also pairs each item with itself,
    so that a single aggregation can count both items and pairs.
    """
    baskets = df.select(prevent_inlining(F.sort_array(items)).alias("basket"))
    exploded = baskets.select("basket", F.posexplode("basket").alias("position", "a"))
    remaining_items = _items_after("basket", F.col("position") - int(with_self))
    return exploded.select("a", F.explode(remaining_items).alias("b"))


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, weight_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return each ``itemset`` (a sorted array) meeting ``min_support``, with ``weight_cols`` summed.

    The first weight column is the support. Following Apriori (Agrawal and Srikant, 1994), each pass
    extends only the frequent itemsets by one item, which avoids enumerating every subset of a
    large basket.
    """
    empty_itemset = F.array().cast("array<string>")
    prefixes = baskets.select(
        empty_itemset.alias("itemset"),
        F.sort_array(items_col).alias("rest"),
        *weight_cols,
    )
    support, levels = F.col(weight_cols[0]), []
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("position", "item")
        ).select(
            F.concat("itemset", F.array("item")).alias("itemset"),
            _items_after("rest", F.col("position")).alias("rest"),
            *weight_cols,
        )
        totals = candidates.groupBy("itemset").agg(
            *(F.sum(name).alias(name) for name in weight_cols),
            F.max(F.size("rest")).alias("room"),
        )
        frequent, metrics = materialize_with_metrics(
            totals.where(support >= min_support),
            sets=F.count("*"),
            room=F.max("room"),
            size=uncompressed_bytes(),
        )
        levels.append(frequent.drop("room"))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(levels) or not metrics["room"]:
            return reduce(DataFrame.unionByName, levels)
        itemset_support = frequent.select("itemset", support.alias("support"))
        prefixes = salted_lookup_join(
            candidates, itemset_support, ["itemset"], "support", size=metrics["size"]
        )
