import math
from collections import Counter

import pyarrow as pa
import pytest

from lapsecast.llm import queries, search
from lapsecast.llm.search import SearchIndex
from lapsecast.llm.wand import BM25, SCORE_UNIT, Postings, TopK
from tests.llm.samples import documents, make_edge_case_rows, prose, tokenize_words
from tests.support import read_rows, sample_dir

QUERY_SCHEMA = "query_id bigint, text string"


def brute_force_bm25(rows, query_rows, k):
    counts = [Counter(tokenize_words(text)) for _, text in rows]
    doc_freqs = Counter(term for terms in counts for term in terms)
    lengths = [terms.total() for terms in counts]
    idf = {
        term: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    length_norms = [
        1.2 * (0.25 + 0.75 * length * len(rows) / sum(lengths)) for length in lengths
    ]
    for query_id, text in query_rows:
        query_terms = set(tokenize_words(text))
        scored = [
            (
                math.fsum(
                    idf[term] * terms[term] * 2.2 / (terms[term] + norm)
                    for term in matched_terms
                ),
                doc_id,
            )
            for (doc_id, _), terms, norm in zip(rows, counts, length_norms)
            if (matched_terms := query_terms & terms.keys())
        ]
        top_hits = sorted(
            scored, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0)
        )[:k]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        )


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(map(tuple, hits), key=lambda hit: repr(hit[:3]))
        for hits in (actual, expected)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-7
    )


def test_top_k_is_exact_across_shards_and_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "_FAN_IN", 3)
    monkeypatch.setattr(search, "SHARD_BYTES", 1 << 17)
    rows = [
        (seed, prose(seed % 700, 1 + seed % 35, vocabulary=3 + seed % 700))
        for seed in range(1500)
    ] + make_edge_case_rows()
    query_rows = [*rows[::50], *make_edge_case_rows(), (1, "unheard"), (2, "W1 w1 w2")]
    SearchIndex.build(documents(spark, rows), str(tmp_path), shard_bytes=1 << 14)
    hits_df = SearchIndex.open(spark, str(tmp_path)).search(
        documents(spark, query_rows, QUERY_SCHEMA), k=4
    )
    assert_same_hits(hits_df.collect(), brute_force_bm25(rows, query_rows, 4))


def test_block_pruning_preserves_top_k_hits():
    def build_postings(rows):
        ids, texts = zip(*rows)
        return Postings.invert(
            pa.record_batch({"id": ids, "text": texts, "cluster": [0] * len(rows)})
        )

    rows = [
        (seed, f"{prose(seed, 5 + seed % 40, 30)} {prose(-seed, 5, 3000)}")
        for seed in range(6000)
    ]
    query_rows = [(seed, " ".join(rows[seed][1].split()[-7:-3])) for seed in range(40)]
    shard = build_postings(rows)
    query_block = build_postings(query_rows)
    doc_freqs = shard.sizes[shard.terms.searchsorted(query_block.terms)]
    top_k = TopK(query_block, doc_freqs, 3, BM25(6000, shard.lengths.mean(), 1.2, 0.75))
    top_k.search(shard)
    actual = [
        (query_id, rank, *hit)
        for query_id, ids, scores in zip(
            query_block.ids.tolist(),
            top_k.ids.tolist(),
            (SCORE_UNIT * top_k.scores).tolist(),
        )
        for rank, hit in enumerate(zip(ids, scores), 1)
    ]
    assert_same_hits(actual, brute_force_bm25(rows, query_rows, 3))
    assert top_k.blocks_scored < 0.6 * top_k.blocks_seen


def test_empty_input_and_null_text_return_no_hits(spark):
    text_rows, null_rows = [(1, "word")], [(1, None)]
    for rows, query_rows in (
        ([], text_rows),
        (text_rows, []),
        (null_rows, text_rows),
        (text_rows, null_rows),
    ):
        assert (
            SearchIndex.build(documents(spark, rows))
            .search(documents(spark, query_rows, QUERY_SCHEMA))
            .count()
            == 0
        )


def test_similar_documents_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(sample_dir("sf0.01"), "documents")
    ]
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_same_hits(
        queries.similar_documents(spark, sample_dir("sf0.01")).collect(), expected
    )
