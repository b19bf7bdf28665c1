"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last return the ``documents`` schema and drop any extra columns. Every stage returns an empty result
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.decontamination import find_leaks
from devpulse.llm.jaccard_join import jaccard_join
from devpulse.llm.mixing import balance_corpus
from devpulse.llm.packing import pack_sequences
from devpulse.llm.quality import filter_by_quality
from devpulse.llm.subwords import Vocabulary
from devpulse.llm.tables import broadcast_if_small, read_corpus, read_texts
from devpulse.operators.joins import lookup_join
from devpulse.session import materialize_with_metrics, new_scratch_path
from devpulse.sources.versions import VersionedFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``doc_id``, broadcasting a small id set to avoid shuffling the text."""
    ids, metrics = materialize_with_metrics(
        excluded_df.select("doc_id"), count=F.count("*")
    )
    return lookup_join(
        docs, broadcast_if_small(ids, metrics["count"]), ["doc_id"], "left_anti"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows that pass the current quality policy. Null and empty texts fail it."""
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Texts without words never match as duplicates. Rows with a null id are dropped, and rows that
    share an id are deduplicated first, keeping the one whose text sorts first.
    """
    docs = docs.select(*DOCUMENT_COLUMNS).where(F.isnotnull("doc_id"))
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = (
            docs.groupBy("doc_id")
            .agg(F.min(F.struct(*DOCUMENT_COLUMNS)).alias("row"))
            .select("row.*")
        )
    clusters = jaccard_join(docs, count_links=False)
    return _exclude_doc_ids(docs, clusters.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a ``benchmark`` item, along with all rows that share their ids."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _exclude_doc_ids(
        docs, find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half the word count, balanced by source, language and topic. Null is its own group."""
    sampled_df = balance_corpus(docs.select(*DOCUMENT_COLUMNS)).where("sampled")
    return sampled_df.select("doc.*").select(*DOCUMENT_COLUMNS)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences. Null or empty text yields only the end token."""
    return pack_sequences(docs, Vocabulary())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed sequences.

    Each stage's output is checkpointed to ``<out_dir>/<stage>`` and read back by the next stage.
    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_texts(spark, data_dir)
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{out_dir}/{name}")
        if not stage_output.version.folders:
            folder = stage_output.new_folder()
            stage(spark, docs, data_dir).write.parquet(folder)
            stage_output.publish([], [folder])
        docs = spark.read.parquet(*stage_output.version.folders)
    return docs
