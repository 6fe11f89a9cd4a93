import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsecast.llm import periodic_runs
from lapsecast.llm.periodic_runs import collapse_runs, synchronising_set
from lapsecast.llm.queries import periodic_run_report
from tests.llm.samples import documents, sort_rows_null_safe, make_edge_case_rows, prose


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run by checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[:-period] != word_ids[period:], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def expected_report(doc_id, words):
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapsed(words, runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def make_nested_repeats(seed):
    """Generate nested repeats over a tiny vocabulary, some truncated and some with one word replaced."""
    rng = random.Random(seed)

    def make_segment(depth):
        if not depth:
            return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 6))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in make_segment(rng.randrange(depth))
        ]
        words = (unit * 7)[: int(len(unit) * rng.uniform(3.5, 6))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
        return words + make_segment(0)

    return " ".join(make_segment(rng.randint(1, 4)))


def assert_equal_to_brute_force(texts, min_repeats=4, min_words=6):
    actual = pa.table(
        periodic_runs._collapse_batch(
            pa.array(texts, pa.string()), min_repeats, min_words
        )
    ).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        expected_runs = brute_force_runs(split(text), min_repeats, min_words)
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert row["collapsed"] == collapsed(split(text), expected_runs)


@pytest.mark.parametrize("limits", [(4, 6), (4, 1), (5, 30)])
def test_nested_and_interrupted_repeats_match_brute_force(limits):
    assert_equal_to_brute_force(
        [make_nested_repeats(seed) for seed in range(300)], *limits
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text("ab", min_size=1, max_size=18), st.integers(1, 6)),
            max_size=4,
        ),
        min_size=1,
    )
)
def test_arbitrary_repeat_sequences_match_brute_force(text_specs):
    assert_equal_to_brute_force(
        [
            " ".join("".join(unit * repeats for unit, repeats in spec))
            for spec in text_specs
        ]
    )


def test_min_repeats_threshold_is_exact_for_every_period():
    for period in [*range(2, 70), 127, 128, 129, 1023, 1024]:
        for unit in ([f"w{i}" for i in range(period)], ["a"] * (period - 1) + ["b"]):
            texts = [
                " ".join(words)
                for words in (unit * 4, (unit * 4)[:-1], ["x", *unit * 4, "y"])
            ]
            runs = periodic_runs._collapse_batch(pa.array(texts), 4, 6)[
                "runs"
            ].to_pylist()
            spans = [
                [
                    (run["start"], run["length"])
                    for run in row
                    if run["period"] == period
                ]
                for row in runs
            ]
            assert spans == [[(0, 4 * period)], [], [(1, 4 * period)]]


def test_synchronising_set_has_bounded_density_and_local_consistency():
    hashes = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    scale = 32
    hashes[15_000:16_000] = hashes[1_000:2_000]
    selected = synchronising_set(hashes, scale)
    assert (
        len(selected) < 2.2 * len(hashes) / scale and np.diff(selected).max() <= scale
    )
    first, second = (
        selected[(selected >= start) & (selected < start + 1000 - scale)]
        for start in (1_000, 15_000)
    )
    assert np.array_equal(first + 14_000, second)


def test_collapses_runs_in_known_example(spark):
    text = "Buy now\tbuy now buy now\nbuy now buy now ha ha ha ha ha ha end"
    (row,) = collapse_runs(documents(spark, [(1, text)])).collect()
    assert (row.n_words, list(map(tuple, row.runs))) == (17, [(1, 9, 2), (10, 6, 1)])
    assert row.collapsed == "Buy now buy ha end"


def test_report_matches_brute_force_including_edge_cases(spark):
    rows = [
        (seed, make_nested_repeats(seed)) for seed in range(60)
    ] + make_edge_case_rows()
    rows += [
        (70, "a b " * 4 + "c d e " * 4),
        (71, "a a a"),
        (72, "a a a"),
        (73, "é\u00a0é " * 6),
    ]
    expected = [expected_report(doc_id, split(text)) for doc_id, text in rows]
    assert sort_rows_null_safe(
        periodic_run_report(documents(spark, rows))
    ) == sort_rows_null_safe(expected)


def test_collapses_long_texts_with_long_and_short_periods(spark):
    unit = prose(1, 50_000)
    rows = [(1, f"start {' '.join([unit] * 5)} stop"), (2, "la " * 300_000)]
    first, second = collapse_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert (
        list(map(tuple, first.runs)) == [(1, 250_000, 50_000)]
        and first.collapsed == f"start {unit} stop"
    )
    assert (
        list(map(tuple, second.runs)) == [(0, 300_000, 1)] and second.collapsed == "la"
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert periodic_run_report(documents(spark, [])).collect() == []
    assert sort_rows_null_safe(collapse_runs(documents(spark, [(1, None)]))) == [
        (1, 0, [], "")
    ]
    with pytest.raises(ValueError, match="at least 4 repeats"):
        collapse_runs(documents(spark, []), min_repeats=3)
