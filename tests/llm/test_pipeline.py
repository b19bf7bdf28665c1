"""Tests for the corpus pipeline: per-stage output and resuming after a failure."""

from __future__ import annotations

import pytest

import corpus_pipeline
from devpulse.llm.tables import SCHEMAS
from devpulse.sources.versions import VersionedFolder
from tests.builders import SimulatedCrash, make_df
from tests.compare import collect_tuples
from tests.llm.test_packing import unpack_sequences
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)


def make_alphabetic_text(words: list[str]) -> str:
    return " ".join(words).translate(str.maketrans("0123456789", "abcdefghij"))


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    benchmark_rows = [(1, make_alphabetic_text(generate_words(999, 30)))]
    for name, table_rows in (("documents", rows), ("benchmark", benchmark_rows)):
        make_df(spark, SCHEMAS[name], table_rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_resumes_after_crash(
    spark, tmp_path, out_dir, monkeypatch, vocabulary
):
    texts = {
        doc_id: make_alphabetic_text(generate_words(doc_id, 80)) for doc_id in range(60)
    }
    texts |= {
        60: make_alphabetic_text(generate_words(60, 50_000)),
        61: texts[0],
        62: make_alphabetic_text(apply_random_edits(generate_words(1, 80), 0, 1)),
    }
    texts |= {
        63: make_alphabetic_text(generate_words(63, 50) + generate_words(999, 30))
    } | dict(enumerate(EDGE_CASE_TEXTS, 70))
    rows = [
        (doc_id, text, None, "web" if doc_id % 4 else None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*rows, rows[5], (None, texts[6], "en", "web", 1)]
    )

    def simulate_crash(*_):
        raise SimulatedCrash

    def read_stage_doc_ids(stage_name: str) -> list[int | None]:
        docs = spark.read.parquet(
            *VersionedFolder(spark, f"{out_dir}/{stage_name}").version.folders
        )
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        return [doc_id for (doc_id,) in collect_tuples(docs, "doc_id")]

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, simulate_crash) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, out_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    packed = corpus_pipeline.run(spark, data_dir, out_dir).toArrow()

    assert read_stage_doc_ids("quality_rules") == [None, *sorted([*range(64), 5])]
    assert read_stage_doc_ids("near_duplicates") == [*range(61), 63]
    assert read_stage_doc_ids("decontamination") == list(range(61))
    sampled_ids = read_stage_doc_ids("source_mixing")
    assert 10 < len(sampled_ids) < 61
    assert unpack_sequences(packed, vocabulary, 2048) == {
        doc_id: texts[doc_id] for doc_id in sampled_ids
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_with_extra_columns(spark, tmp_path, name, stage):
    docs = with_clashing_columns(make_df(spark, SCHEMAS["documents"], []))
    result = stage(spark, docs, write_corpus(spark, tmp_path, []))
    assert result.isEmpty()
    assert (
        name == "token_packing"
        or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
