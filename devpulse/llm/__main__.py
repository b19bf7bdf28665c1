"""Run a query on a corpus: ``python -m devpulse.llm NAME --data FOLDER``."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from devpulse import cli
from devpulse.llm.decontamination import benchmark_contamination
from devpulse.llm.fixity import replica_findings
from devpulse.llm.jaccard_join import near_duplicate_documents
from devpulse.llm.lm_scoring import document_likelihoods
from devpulse.llm.mixing import mixed_documents
from devpulse.llm.packing import packed_documents
from devpulse.llm.paragraph_dedup import deduplicated_documents
from devpulse.llm.quality import document_quality, quality_rule_ablations
from devpulse.llm.toxicity import document_toxicity
from devpulse.llm.url_filter import page_url_verdicts

QUERIES = (
    replica_findings,
    page_url_verdicts,
    document_quality,
    quality_rule_ablations,
    document_toxicity,
    document_likelihoods,
    near_duplicate_documents,
    deduplicated_documents,
    benchmark_contamination,
    mixed_documents,
    packed_documents,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the query named in ``argv``, show or save its result, and return the exit status."""
    query_parser = cli.build_query_parser({query.__name__: query for query in QUERIES})
    return cli.main(argv, ArgumentParser(prog="devpulse.llm", parents=[query_parser]))


if __name__ == "__main__":
    sys.exit(main())
