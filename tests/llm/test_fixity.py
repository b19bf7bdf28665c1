"""Tests for WARC parsing and corruption detection. All records and corruption are synthetic."""

from __future__ import annotations

import gzip
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.llm.fixity import (
    MerkleTrees,
    audit_replicas,
    build_merkle_trees,
    replica_findings,
    find_suspect_records,
)
from devpulse.llm.warc import split_records
from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.texts import with_clashing_columns


def record(number: int, compressed: bool = False, body: bytes | None = None) -> bytes:
    body = (
        b"page %03d quotes WARC/1.0\r\n\r\nand goes on" % number
        if body is None
        else body
    )
    header = f"WARC/1.1\r\nWARC-Target-URI: http://example.org/{number:03d}\r\n"
    raw_record = (
        f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    )
    return gzip.compress(raw_record, mtime=0) if compressed else raw_record


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def make_archive_df(spark, *files: tuple):
    return with_clashing_columns(
        make_df(spark, "file string, content binary", list(files))
    )


RECORD_SIZE = len(record(0))
INTACT_ARCHIVE = b"".join(map(record, range(200)))


@pytest.mark.parametrize("compressed", [False, True])
def test_splits_records_with_correct_offsets(compressed):
    bodies = [None, b"", bytes(range(256)) * 8000, record(7)]
    parts = [record(number, compressed, body) for number, body in enumerate(bodies)]
    records = list(split_records(memoryview(b"".join(parts)), compressed))
    assert [(r.offset, r.length, r.intact, r.uri[-1]) for r in records] == [
        (end - len(part), len(part), True, str(number))
        for number, (part, end) in enumerate(zip(parts, accumulate(map(len, parts))))
    ]


@given(st.booleans(), st.integers(0, 400), st.integers(0, 200), st.binary(max_size=20))
@settings(deadline=None, database=None)
def test_records_cover_corrupt_input_without_gaps_or_overlap(
    compressed, offset, num_deleted, noise
):
    archive = b"".join(record(number, compressed) for number in range(9))
    data = archive[:offset] + noise + archive[offset + num_deleted :]
    records = list(split_records(memoryview(data), compressed))
    assert [r.offset for r in records] + [len(data)] == [
        0,
        *accumulate(r.length for r in records),
    ]
    assert records[-1].intact


def test_locates_each_corruption_type_in_replica_files(spark, tmp_path):
    members = [record(number, compressed=True) for number in range(5)]
    files = dict.fromkeys(
        ["flip.warc", "cut.warc", "grown.warc", "2025/shift ed.warc"], INTACT_ARCHIVE
    )
    files |= {
        "lost.warc": record(0),
        "zipped.warc.gz": b"".join(members),
        "notes.txt": b"",
    }
    corruptions = {
        "a": {
            "flip.warc": flip_bit(INTACT_ARCHIVE, 51 * RECORD_SIZE - 9),
            "cut.warc": INTACT_ARCHIVE[: -RECORD_SIZE - 9],
        },
        "b": {
            "grown.warc": INTACT_ARCHIVE + record(200),
            "lost.warc": b"",
            "notes.txt": b"no archive",
        },
        "c": {
            "2025/shift ed.warc": INTACT_ARCHIVE[: 198 * RECORD_SIZE - 9]
            + INTACT_ARCHIVE[198 * RECORD_SIZE - 8 :],
            "zipped.warc.gz": flip_bit(files["zipped.warc.gz"], len(members[0]) + 40),
        },
    }
    for replica, corrupt_files in corruptions.items():
        (tmp_path / replica / "2025").mkdir(parents=True)
        for name, content in (files | corrupt_files).items():
            (tmp_path / replica / name).write_bytes(content)

    findings_df = replica_findings(spark, str(tmp_path))
    assert collect_tuples(
        findings_df, "file", "replica", "offset", "finding", "moved_to"
    ) == [
        ("2025/shift ed.warc", "c", 197 * RECORD_SIZE, "altered", None),
        ("2025/shift ed.warc", "c", 198 * RECORD_SIZE, "moved", 198 * RECORD_SIZE - 1),
        ("2025/shift ed.warc", "c", 199 * RECORD_SIZE, "moved", 199 * RECORD_SIZE - 1),
        ("cut.warc", "a", 198 * RECORD_SIZE, "altered", None),
        ("cut.warc", "a", 199 * RECORD_SIZE, "missing", None),
        ("flip.warc", "a", 50 * RECORD_SIZE, "altered", None),
        ("grown.warc", "b", 200 * RECORD_SIZE, "extra", None),
        ("lost.warc", "b", 0, "missing", None),
        ("zipped.warc.gz", "c", len(members[0]), "altered", None),
    ]


def test_persisted_trees_narrow_audit_to_corrupt_range(spark, tmp_path):
    edge_cases = [(None, INTACT_ARCHIVE), ("null.warc", None), ("empty.warc", b"")]
    intact_df = make_archive_df(
        spark, ("1.warc", INTACT_ARCHIVE), ("2.warc", INTACT_ARCHIVE)
    )
    replicas = {
        "good": intact_df,
        "twice": intact_df.union(intact_df).union(make_archive_df(spark, *edge_cases)),
    }
    corrupt_df = make_archive_df(
        spark,
        ("1.warc", INTACT_ARCHIVE),
        ("2.warc", flip_bit(INTACT_ARCHIVE, 51 * RECORD_SIZE - 9)),
    )
    tree_dirs = [str(tmp_path / "then"), str(tmp_path / "now")]
    for tree_dir, replica_dfs in zip(tree_dirs, [replicas, {"bad": corrupt_df}]):
        build_merkle_trees(
            replica_dfs, tree_dir, range_bytes=4 * RECORD_SIZE, fanout=256
        )
    trees = MerkleTrees.load(spark, tree_dirs)

    assert len(set(collect_tuples(trees.roots(), "digest"))) == 2
    assert (
        audit_replicas(trees, ["good", "twice"]).isEmpty()
        and audit_replicas(trees, ["bad"]).isEmpty()
    )
    suspect_records = set(
        collect_tuples(find_suspect_records(trees, ["good", "bad"]), "file", "offset")
    )
    assert suspect_records == {
        ("2.warc", number * RECORD_SIZE) for number in range(48, 52)
    }
    assert collect_tuples(
        audit_replicas(trees, ["good", "bad"]), "replica", "finding", "uri"
    ) == [
        (replica, "disputed", "http://example.org/050") for replica in ("bad", "good")
    ]


def test_empty_replicas_have_no_findings(spark):
    trees = build_merkle_trees(
        {"a": make_archive_df(spark), "b": make_archive_df(spark)}
    )
    assert audit_replicas(trees, ["a", "b"]).isEmpty()
