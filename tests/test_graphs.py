"""Tests for graph algorithms against exact solutions and on slow-converging topologies."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from devpulse.graphs import communities
from devpulse.graphs.chains import resolve_chains
from devpulse.graphs.components import connected_components
from devpulse.graphs.tags import tag_communities, tag_pagerank
from tests.builders import make_df, make_tagged_questions, write_inputs
from tests.compare import (
    collect_by_key,
    read_table_rows,
    parse_question_tags,
    collect_tuples,
)


def build_cooccurrence_matrix(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the sorted tags and a matrix of question counts for each tag pair."""
    tag_sets = [
        parse_question_tags(row)
        for row in read_table_rows(data_dir, "stored_questions")
    ]
    tag_index = {tag: index for index, tag in enumerate(sorted(set().union(*tag_sets)))}
    weights = np.zeros((len(tag_index), len(tag_index)))
    for tag_set in tag_sets:
        for a, b in combinations(tag_set, 2):
            weights[tag_index[a], tag_index[b]] += 1
    return list(tag_index), weights + weights.T


def assert_pagerank_is_exact(spark, data_dir: str) -> None:
    tags, weights = build_cooccurrence_matrix(data_dir)
    degrees, num_tags = weights.sum(axis=0), len(tags)
    transition_matrix = np.where(
        degrees > 0, weights / np.maximum(degrees, 1), 1 / num_tags
    )
    exact_scores = np.linalg.solve(
        np.eye(num_tags) - 0.85 * transition_matrix, np.full(num_tags, 0.15 / num_tags)
    )
    result = collect_tuples(tag_pagerank(spark, data_dir))
    assert result == [
        (tag, np.count_nonzero(edge_weights), pytest.approx(score, rel=0.001))
        for tag, edge_weights, score in zip(tags, weights, exact_scores)
    ]
    assert sum(score for *_, score in result) == pytest.approx(1)


def test_pagerank_on_sample_tags(spark, sample_dir):
    assert_pagerank_is_exact(spark, sample_dir)


def test_pagerank_on_star_path_heavy_edge_and_isolated_node(spark, tmp_path):
    star = [f"hub,leaf{n}" for n in range(60)]
    path = [f"step{n}, STEP{n + 1}" for n in range(25)]
    questions = make_tagged_questions(
        *star, *path, *["x,y"] * 500, "lone,lone", "", None
    )
    assert_pagerank_is_exact(spark, write_inputs(tmp_path, stored_questions=questions))


def test_connected_components_on_long_shuffled_path_and_star(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [tuple(sorted(edge)) for edge in pairwise(path)] + [
        (n, 300) for n in range(200, 300)
    ]
    assert dict(
        collect_tuples(connected_components(make_df(spark, "a int, b int", edges)))
    ) == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys(range(201, 301), 200),
    }


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cyclic_chain = [(100, 101), (101, 102), (102, 103), (103, 101)]
    assert collect_tuples(
        resolve_chains(make_df(spark, "node int, next int", chain + cyclic_chain))
    ) == [
        *((node, next_node, 70, 70 - node) for node, next_node in chain),
        *((node, next_node, None, None) for node, next_node in cyclic_chain),
    ]


def test_communities_split_cliques_connected_by_single_edge(spark, tmp_path):
    questions = make_tagged_questions(
        *["a,b,c,d"] * 3, *["w,x,y,z"] * 3, "b", "b", "d,x", "lone", None
    )
    communities_df = tag_communities(
        spark, write_inputs(tmp_path, stored_questions=questions)
    )
    assert collect_tuples(communities_df, "tag", "community", "community_size") == [
        *((tag, "b", 4) for tag in "abcd"),
        ("lone", "lone", 1),
        *((tag, "x", 4) for tag in "wxyz"),
    ]


def test_sample_tag_communities_have_high_modularity(spark, sample_dir):
    tags, weights = build_cooccurrence_matrix(sample_dir)
    rows_by_tag = collect_by_key(tag_communities(spark, sample_dir), "tag")
    assert sorted(rows_by_tag) == tags
    labels = np.array([rows_by_tag[tag]["community"] for tag in tags])
    degrees = weights.sum(axis=0)
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    assert modularity_matrix[labels[:, None] == labels].sum() / degrees.sum() > 0.7
    assert max(Counter(labels).values()) < len(tags) / 4


def test_find_communities_raises_if_not_converged(spark, monkeypatch):
    def merge_with_constant_gain(links, members, total):
        return members.rows.selectExpr("node", "degree", "community", "1.0D AS gain")

    monkeypatch.setattr(communities, "_merge_communities", merge_with_constant_gain)
    edges_df = make_df(
        spark, "source int, target int, weight long", [(1, 2, 1), (2, 1, 1)]
    )
    with pytest.raises(RuntimeError, match="settle"):
        communities.find_communities(edges_df, min_gain=1.5)
