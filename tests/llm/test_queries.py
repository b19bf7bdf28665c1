"""Tests for every corpus query on all-null tables, and for the CLI."""

from __future__ import annotations

import pytest

from devpulse import cli
from devpulse.llm.__main__ import QUERIES, main
from devpulse.llm.quality import RULES
from devpulse.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.compare import collect_by_key, collect_dicts


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        rows = [(None,) * len(schema.split(","))] * 2
        make_df(spark, schema, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_all_null_rows(spark, null_dir, query):
    expected_counts = {
        "replica_findings": 0,
        "packed_documents": 1,
        "quality_rule_ablations": len(RULES),
    }
    assert len(collect_dicts(query(spark, null_dir))) == expected_counts.get(
        query.__name__, 2
    )


def test_cli_saves_query_result(spark, null_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    assert (
        main(
            ["quality_rule_ablations", "--data", null_dir, "--save", f"{out_dir}/rules"]
        )
        == 0
    )
    assert (
        collect_by_key(spark.read.parquet(f"{out_dir}/rules"), "rule")["too_short"][
            "failing"
        ]
        == 2
    )
