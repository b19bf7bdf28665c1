"""Audit the integrity of web archive replicas with Merkle trees.

Each file of each replica gets a tree. Its leaves are the records, its lowest nodes hash the records
that start in a fixed offset range, and every higher node hashes its children in order. Since ranges
are fixed, a node covers the same byte range in every replica, even a corrupted one. An audit
compares the roots and traverses only the mismatched branches, down to the records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.tables import broadcast_if_small
from devpulse.llm.warc import hash_records, read_archive
from devpulse.session import materialize_with_metrics, new_scratch_path
from devpulse.sources import files

RANGE_BYTES = 2**16
FANOUT = 32
_MAX_FILE_BYTES = 2**31


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees stored as one table per level, from the records up to the roots.

    Each row is a node for one ``file`` of a ``replica``, with its ``digest`` and ``parent`` index.
    Rows above the record level also have their own index in ``node``.
    """

    levels: Sequence[DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, folders: Sequence[str]) -> MerkleTrees:
        """Load trees of the same shape, built at other times or sites, to audit them together."""
        height = len(files.list_names(spark, folders[0]))
        paths = (
            [f"{folder}/level-{level}" for folder in folders] for level in range(height)
        )
        return cls([spark.read.parquet(*level_paths) for level_paths in paths])

    def roots(self) -> DataFrame:
        """Return the root ``digest`` for each ``file`` of each ``replica``."""
        return self.levels[-1].select("replica", "file", "digest")


def _build_parent_level(nodes: DataFrame, order_column: str, fanout: int) -> DataFrame:
    children = F.array_sort(F.collect_set(F.struct(order_column, "digest")))
    return (
        nodes.groupBy("replica", "file", "parent")
        .agg(F.sha2(F.to_json(children), 256).alias("digest"))
        .withColumns(
            {"node": F.col("parent"), "parent": F.floor(F.col("parent") / fanout)}
        )
    )


def build_merkle_trees(
    replicas: Mapping[str, DataFrame],
    out_dir: str | None = None,
    range_bytes: int = RANGE_BYTES,
    fanout: int = FANOUT,
) -> MerkleTrees:
    """Build and save Merkle trees from the ``file`` and ``content`` rows of each named replica."""
    if not replicas or range_bytes < 1 or fanout < 2:
        raise ValueError(
            "Trees need a replica, ranges of a byte or more and a fanout above one"
        )
    replica_records = (
        hash_records(df).withColumn("replica", F.lit(name))
        for name, df in replicas.items()
    )
    records = reduce(DataFrame.union, replica_records)
    spark, levels = records.sparkSession, []
    out_dir = out_dir or new_scratch_path(spark, "merkle")

    def write_level(level: DataFrame) -> None:
        path = f"{out_dir}/level-{len(levels)}"
        level.write.parquet(path)
        levels.append(spark.read.schema(level.schema).parquet(path))

    write_level(records.withColumn("parent", F.floor(F.col("offset") / range_bytes)))
    write_level(_build_parent_level(levels[0], "offset", fanout))
    while range_bytes * fanout ** (len(levels) - 2) < _MAX_FILE_BYTES:
        write_level(_build_parent_level(levels[-1], "node", fanout))
    return MerkleTrees(levels)


def find_suspect_records(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Traverse the trees top-down and return the records in ranges where ``replicas`` differ."""
    levels = [level.where(F.col("replica").isin(*replicas)) for level in trees.levels]
    nodes = levels[-1]
    for child_level in reversed(levels[:-1]):
        replicas_agree = (F.size(F.collect_set("replica")) == len(replicas)) & (
            F.min("digest") == F.max("digest")
        )
        compared = nodes.groupBy("file", "node").agg(replicas_agree.alias("agree"))
        mismatched = compared.where("NOT agree").select(
            "file", F.col("node").alias("parent")
        )
        mismatched, metrics = materialize_with_metrics(mismatched, count=F.count("*"))
        if not metrics["count"]:
            return levels[0].limit(0)
        branches = broadcast_if_small(mismatched, metrics["count"])
        nodes = child_level.join(branches, ["file", "parent"], "left_semi")
    return nodes


def _compare_to_majority(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each replica's record (``found``) with the majority's (``expected``) per offset.

    Returns only the rows where they differ or there is no majority.
    """
    record = F.struct("digest", "length", "intact", "uri")
    copies = F.array(
        *(F.max(F.when(F.col("replica") == name, record)) for name in replicas)
    )

    def has_majority(copy: Column) -> Column:
        return 2 * F.size(
            F.filter("copies", lambda other: other.eqNullSafe(copy))
        ) > len(replicas)

    return (
        records.groupBy("file", "offset")
        .agg(copies.alias("copies"))
        .withColumn("agreed", F.filter("copies", has_majority))
        .select("*", F.posexplode("copies").alias("at", "found"))
        .select(
            "file",
            F.get(F.array(*map(F.lit, replicas)), "at").alias("replica"),
            "offset",
            "found",
            F.get("agreed", 0).alias("expected"),
            (F.size("agreed") > 0).alias("decided"),
        )
        .where("NOT (decided AND found <=> expected)")
    )


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return a row for each ``file``, ``replica`` and ``offset`` that differs from the majority.

    The ``finding`` is ``altered`` if the bytes differ, ``missing`` if the record is absent,
    ``extra`` if the majority lacks it, and ``moved`` if the expected record is intact but was
    shifted to ``moved_to``. Without a majority, such as when two replicas disagree, each copy is
    ``disputed``, and ``intact`` indicates which are still readable.

    An absent, null or empty file has no records, so all are reported as missing. Duplicate rows of
    a file count once. The result is empty for identical replicas, a single replica or empty ones.
    """
    mismatches = _compare_to_majority(find_suspect_records(trees, replicas), replicas)
    # Explode each mismatch into one row for the expected digest and one for the digest found.
    digests = F.array(*(F.col(f"{side}.digest") for side in ("expected", "found")))
    exploded = mismatches.select("*", F.posexplode(digests).alias("side", "digest"))
    digest_window = Window.partitionBy("file", "replica", "digest")
    is_expected = F.col("side") == 0
    is_found = (F.col("side") == 1) & F.isnotnull("digest")
    exploded = exploded.withColumns(
        {
            "moved_to": F.when(
                is_expected,
                F.min(F.when(is_found, F.col("offset"))).over(digest_window),
            ),
            "belongs_elsewhere": F.max(is_expected).over(digest_window),
        }
    )
    is_extra = F.col("decided") & F.isnull("expected")
    finding = (
        F.when(~F.col("decided"), "disputed")
        .when(is_extra, "extra")
        .when(F.isnotnull("moved_to"), "moved")
        .when(F.isnull("found"), "missing")
        .otherwise("altered")
    )
    should_report = F.when(is_extra, is_found & ~F.col("belongs_elsewhere")).otherwise(
        is_expected
    )
    return exploded.where(should_report).select(
        "file",
        "replica",
        "offset",
        F.coalesce("expected.length", "found.length").alias("length"),
        finding.alias("finding"),
        F.coalesce("expected.uri", "found.uri").alias("uri"),
        F.col("expected.digest").alias("expected_digest"),
        F.col("found.digest").alias("found_digest"),
        "found.intact",
        "moved_to",
    )


def audit_folders(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str | None = None
) -> DataFrame:
    """Audit the WARC files under the folder of each named replica."""
    replicas = {name: read_archive(spark, folder) for name, folder in folders.items()}
    return audit_replicas(build_merkle_trees(replicas, out_dir), list(folders))


def replica_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report corruption in an archive with one folder per replica, saving trees to ``out_dir``."""
    folders = {name: f"{data_dir}/{name}" for name in files.list_names(spark, data_dir)}
    replicas = {
        name: path for name, path in folders.items() if not files.is_file(spark, path)
    }
    return audit_folders(spark, replicas, out_dir)
