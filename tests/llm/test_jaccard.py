from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsecast.llm import queries
from lapsecast.llm.jaccard import JaccardJoin
from lapsecast.llm.overlap import least_connected, overlap_counts
from tests.llm.samples import (
    documents,
    perturb_text,
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
    tokenize_on_whitespace,
)
from tests.support import read_rows, sample_dir


def brute_force_similar_pairs(rows, ngram, threshold):
    """Return each row's shingle set and the Jaccard similarity of every pair that meets the threshold."""
    tokenized = [tokenize_on_whitespace(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + ngram])
            for i in range(max(len(words) - ngram, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    similarities = (
        ((a, b), Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
    )
    return shingles, {
        pair: similarity
        for pair, similarity in similarities
        if similarity >= Fraction(str(threshold))
    }


def expected_groups(rows, ngram, threshold):
    shingles, edges = brute_force_similar_pairs(rows, ngram, threshold)
    components = list(range(len(rows)))
    for a, b in edges:
        components = [
            components[a] if component == components[b] else component
            for component in components
        ]
    return [
        (
            doc_id,
            len(shingles[i]),
            min(
                {
                    row[0]
                    for row, component in zip(rows, components)
                    if component == components[i]
                }
                - {None},
                default=None,
            ),
            sum(i in edge for edge in edges),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = prose(1, 120)
    template = prose(2, 100)
    long_doc_words = prose(3, 400).split()
    texts = [perturb_text(base_text, seed, 1 + seed % 3) for seed in range(90)]
    texts += [f"{template} {prose(10 + seed // 2, 5 + seed)}" for seed in range(30)]
    texts += [
        " ".join(long_doc_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [prose(seed, 2 + seed % 30, vocabulary=2) for seed in range(60)]
    texts += [base_text] * 20 + [
        base_text.upper().replace("É", "é"),
        "one two",
        "ONE\ttwo",
        "one two three",
        "é",
        "É",
    ]
    return [(7 * i % 257, text) for i, text in enumerate(texts)] + make_edge_case_rows()


@pytest.mark.parametrize(
    "join", [JaccardJoin(4, 0.85), JaccardJoin(2, 0.5, block_entries=2000)], ids=repr
)
def test_components_and_link_counts_match_brute_force(spark, rows, join):
    actual_df = join.components(documents(spark, rows)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert sort_rows_null_safe(actual_df) == sort_rows_null_safe(
        expected_groups(rows, join.ngram, join.threshold)
    )


def test_resolving_large_clusters_early_preserves_components(spark, rows):
    actual_df = JaccardJoin(5, 0.8, block_entries=1200).components(
        documents(spark, rows), count_links=False
    )
    expected = [row[:3] for row in expected_groups(rows, 5, 0.8)]
    assert sort_rows_null_safe(
        actual_df.select("doc_id", "n_shingles", "component_id")
    ) == sort_rows_null_safe(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = prose(4, 23).split()
    rows = [(length, " ".join(words[:length])) for length in (19, 20, 23)]
    assert sort_rows_null_safe(JaccardJoin(4, 0.85).pairs(documents(spark, rows))) == [
        (19, 20, 16 / 17),
        (20, 23, 17 / 20),
    ]


def test_deduplicate_keeps_one_row_per_component_and_all_columns(spark):
    text = prose(5, 200)
    expected = [
        (1, perturb_text(text, 1, 1)),
        (3, prose(6, 50)),
        (3, prose(7, 50)),
        (None, prose(8, 50)),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(
        spark, [*expected, expected[1], (2, text), (4, text), (None, text)]
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows_null_safe(
        deduplicated_df.select("doc_id", "text")
    ) == sort_rows_null_safe(expected)


def test_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).count() == 0


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(sample_dir("sf0.001"), "documents")
    ]
    actual_df = queries.near_duplicate_groups(spark, sample_dir("sf0.001"))
    expected = expected_groups(rows, 4, 0.85)
    assert sort_rows_null_safe(actual_df) == sort_rows_null_safe(
        row[:3] for row in expected
    )
    link_counts_df = JaccardJoin(4, 0.85).components(documents(spark, rows))
    assert sort_rows_null_safe(
        link_counts_df.select(*actual_df.columns, "n_links")
    ) == sort_rows_null_safe(expected)


def test_overlap_counts_sum_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.3, 80).tolist()) for _ in range(150)]
    left = pa.array(map(list, sets[:90]))
    right = pa.array(map(list, sets[60:]))
    assert overlap_counts(left, right).tolist() == [
        [len(a & b) for b in sets[60:]] for a in sets[:90]
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_finds_connected_components_within_tile(edges):
    labels = list(range(12))
    for a, b in edges:
        labels = [
            min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
            for label in labels
        ]
    assert least_connected(*np.array(edges).T, 12).tolist() == labels
