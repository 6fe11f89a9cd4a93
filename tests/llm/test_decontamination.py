import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from lapsecast.llm import positional_index, queries
from lapsecast.llm.decontamination import find_contamination, remove_contaminated
from lapsecast.llm.positional_index import PositionalIndex
from tests.llm.samples import (
    documents,
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
    tokenize_words,
)
from tests.support import read_rows, sample_dir

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(rows, items, window, slop=0):
    """Yield per-document overlap by matching each benchmark n-gram at every occurrence of its first word."""
    ngrams_by_first_word = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            ngrams_by_first_word.setdefault(words[i], []).append(
                (item_id, words[i : i + window])
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, terms in ngrams_by_first_word.get(word, []):
                candidates = iter(
                    enumerate(words[start : start + len(terms) + slop], start)
                )
                positions = [
                    next((pos for pos, token in candidates if token == term), None)
                    for term in terms
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def collect_overlap(corpus, benchmark_df, **kwargs):
    overlap_df = find_contamination(corpus, benchmark_df, **kwargs)
    return sort_rows_null_safe(
        overlap_df.select("doc_id", "n_words", "n_hit", "item_ids")
    )


def test_matching_ignores_case_and_punctuation(spark):
    item = prose(1, 30).replace("é", "")
    words = item.split()
    items = [(10, item), (9, " ".join(words[5:17])), (9, "Short one"), (None, "no id")]
    items += [(3, None), (4, "?!"), (5, "la " * 12)]
    rows = [
        (1, f"{prose(2, 20)} {', '.join(words[3:18]).upper()}\n{prose(3, 20)}"),
        (2, " ".join(words[:9])),
        (3, " ".join([*words[:9], "break", *words[9:18]])),
        (4, "a SHORT-one, short one; no id"),
        (5, "la " * 500),
        (6, f"{prose(905, 60_000)} {item}"),
        *make_edge_case_rows(),
    ]
    actual = collect_overlap(
        documents(spark, rows), documents(spark, items * 2, BENCHMARK_SCHEMA)
    )
    assert actual == sort_rows_null_safe(brute_force_overlap(rows, items, 10))


@pytest.mark.parametrize("slop, max_filter_keys", [(0, 0), (2, 1000)])
def test_stored_index_finds_phrase_and_proximity_matches(
    spark, tmp_path, monkeypatch, slop, max_filter_keys
):
    monkeypatch.setattr(positional_index, "MAX_FILTER_KEYS", max_filter_keys)
    rows = [(seed, prose(seed, seed, vocabulary=5)) for seed in range(60)]
    items = [(seed, prose(100 + seed, 3 + seed, vocabulary=5)) for seed in range(5)]
    PositionalIndex.build(documents(spark, rows), str(tmp_path))
    index = PositionalIndex.open(spark, str(tmp_path))
    actual = collect_overlap(
        index, documents(spark, items, BENCHMARK_SCHEMA), window=4, slop=slop
    )
    assert actual == sort_rows_null_safe(brute_force_overlap(rows, items, 4, slop))
    assert 10 < sum(row[2] > 0 for row in actual) < 60


def test_matches_frequent_phrase_and_ignores_hash_collisions(spark):
    grouped_by_hash = (
        spark.range(300_000)
        .selectExpr("concat('w', id) AS word")
        .groupBy(F.hash("word"))
    )
    word, colliding_word = (
        grouped_by_hash.agg(collect_list("word").alias("words"))
        .where("size(words) = 2")
        .first()
        .words
    )
    rows = [
        (i, f"all say {colliding_word if i % 3 == 0 else word}") for i in range(6000)
    ]
    items = [(1, f"say {word}")]
    actual = collect_overlap(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert actual == sort_rows_null_safe(brute_force_overlap(rows, items, 10))


def test_removes_only_contaminated_rows(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "also clean"), (2, None)]
    docs_df = documents(
        spark, [*clean_rows, (1, "a leaked item"), (None, "Leaked item!")]
    )
    decontaminated_df = remove_contaminated(
        docs_df, documents(spark, [(0, "leaked item")], BENCHMARK_SCHEMA)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert sort_rows_null_safe(
        decontaminated_df.select("doc_id", "text")
    ) == sort_rows_null_safe(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_overlap(
            documents(spark, []), documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
        )
        == []
    )
    assert collect_overlap(
        documents(spark, [(1, "a b")]), documents(spark, [], BENCHMARK_SCHEMA)
    ) == [(1, 2, 0, [])]


def test_benchmark_overlap_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_overlap(rows, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows_null_safe(
        queries.benchmark_overlap(spark, data_dir)
    ) == sort_rows_null_safe(expected)
