import random
import re
import string
from collections import Counter
from difflib import SequenceMatcher
from functools import partial
from itertools import permutations, product

import pytest

from lapsecast.operators.character_index import CharacterIndex
from lapsecast.operators.fuzzy import best_edit_matches, best_ratio_matches
from lapsecast.plans.chains import chain_fuzzy_match, chain_fuzzy_match_approx
from tests.support import (
    find_cartesian_joins,
    described_as,
    make_df,
    make_license_row,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def texts():
    """Return (names, entries): random entries of 1 to 150 characters and names derived from them by random edits."""
    rng, alphabet = random.Random(11), "abcde é𝒳"
    entries = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 30), *range(4, 14), 64, 65, 150]
    }
    names = set()
    for entry in sorted(entries) * 5:
        chars = list(entry)
        for _ in range(rng.randrange(len(entry) // 3 + 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet + "z", k=rng.randrange(2)
            )
        names.add("".join(chars))
    return sorted(names - {""}), sorted(entries)


def ratio(name, entry, above=0.5):
    similarity = SequenceMatcher(None, name, entry, autojunk=False).ratio()
    return similarity if similarity > above else 0


def edit_similarity(name, entry):
    row = list(range(len(entry) + 1))
    for i, name_char in enumerate(name, start=1):
        prev_row, row = row, [i]
        for j, entry_char in enumerate(entry):
            row.append(
                min(
                    prev_row[j] + (name_char != entry_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    max_length = max(len(name), len(entry))
    return 1 - row[-1] / max_length if 5 * row[-1] <= max_length else 0


def brute_force_matches(names, entries, similarity_fn):
    best_matches = (
        (name, max(sorted(entries), key=lambda entry: similarity_fn(name, entry)))
        for name in sorted(names)
    )
    return [
        (name, entry, similarity_fn(name, entry))
        for name, entry in best_matches
        if similarity_fn(name, entry)
    ]


def tables(spark, names, entries):
    return make_df(spark, "name string", zip(names)), make_df(
        spark, "entry string", zip(entries * 2)
    )


@pytest.mark.parametrize("chunk_rows", [(1000, 1000), (60, 10)])
def test_ratio_matches_equal_brute_force(spark, texts, chunk_rows):
    assert to_sorted_tuples(
        best_ratio_matches(*tables(spark, *texts), chunk_rows=chunk_rows)
    ) == brute_force_matches(*texts, ratio)


@pytest.mark.parametrize(
    "above, chunk_rows", [(0, (1000, 1000)), (0, (50, 8)), (0.75, (50, 8))]
)
def test_ratio_matches_handle_ties_repeated_chars_and_large_alphabets(
    spark, above, chunk_rows
):
    rng = random.Random(3)
    ideographs = [chr(0x4E00 + i) for i in range(300)]
    entries = [*map("".join, permutations("abcd")), "a" * 70, "ab" * 40, "a\0b"]
    entries += ["".join(rng.choices(ideographs, k=6)) for _ in range(60)]
    names = {*map("".join, product("abz", repeat=4)), "a" * 90, "ba" * 45, "\0b", "x"}
    names |= {entry[:2] + rng.choice(ideographs) + entry[3:] for entry in entries}
    matches_df = best_ratio_matches(
        *tables(spark, [*names, "", None], [*entries, "", None]), above, chunk_rows
    )
    assert to_sorted_tuples(matches_df) == brute_force_matches(
        names, entries, partial(ratio, above=above)
    )


def test_index_finds_best_match_in_50k_entries_without_full_scan(spark):
    # Company names are synthetic.
    rng = random.Random(5)
    syllables = [*map("".join, product("bdfgklmnprstvz", "aeiou", ["", *"lnrx"]))]

    def make_company_name():
        words = [
            "".join(rng.choices(syllables, k=rng.randint(2, 3)))
            for _ in range(rng.randint(1, 2))
        ]
        return " ".join(
            [
                *words,
                rng.choice(
                    ["foods", "hotels", "stores", "holdings, inc.", "group", "llc"]
                ),
            ]
        )

    entries = sorted({make_company_name() for _ in range(51_000)})
    random_names = [make_company_name() for _ in range(6)]
    misspelled_names = [
        f"{entry[:3]}{entry[4:]} #2" for entry in rng.sample(entries, 6)
    ]
    names_df, entries_df = tables(spark, random_names + misspelled_names, entries)
    with described_as(spark, "character index"):
        matches = (
            CharacterIndex.build(entries_df)
            .search(names_df)
            .toArrow()
            .to_pandas()
            .set_index("name")
        )
    assert len(entries) >= 50_000 and not find_cartesian_joins(spark, "character index")

    matchers = [SequenceMatcher(None, b=entry, autojunk=False) for entry in entries]
    for name in matches.index:
        best_match = (None, 0.5)
        for matcher in matchers:
            matcher.set_seq1(name)
            if (
                matcher.quick_ratio() > best_match[1]
                and matcher.ratio() > best_match[1]
            ):
                best_match = (matcher.b, matcher.ratio())
        assert (matches.entry[name], matches.similarity[name]) == best_match
    assert len(matches) == 12 and matches.pairs_tried.mean() < 0.1 * len(entries)
    assert matches.postings_read.mean() < 0.8 * len(entries)


def test_edit_matches_equal_brute_force(spark, texts):
    assert to_sorted_tuples(
        best_edit_matches(*tables(spark, *texts))
    ) == brute_force_matches(*texts, edit_similarity)


def test_chain_jobs_normalize_names_and_count_records(spark, tmp_path):
    names = [
        "ZORVAK STORES",
        "Zorvak Stores",
        "zorvak,  store's",
        "Zorvak Stores #12 LLC",
    ]
    names += ["Quill", "ÉCLAT", "...", "", None]
    companies = [
        "Zorvak Stores",
        "ZORVAK STORES",
        "Éclat",
        "Mirth Fuel, Inc.",
        "",
        None,
    ]
    licenses = [
        make_license_row(i, i, None, legal_name=name) for i, name in enumerate(names)
    ]
    company_rows = [{"list_rank": 1, "company": company} for company in companies]
    data_dir = write_tables(tmp_path, licenses=licenses * 2, companies=company_rows)

    def normalize_name(text):
        return " ".join(
            re.sub(f"[{re.escape(string.punctuation)}]", "", text.lower()).split()
        )

    matchers = [
        (chain_fuzzy_match, str.lower, ratio),
        (chain_fuzzy_match_approx, normalize_name, edit_similarity),
    ]
    for job, normalize, similarity_fn in matchers:
        record_counts = Counter(filter(None, map(normalize, filter(None, names))))
        expected = brute_force_matches(
            record_counts,
            [normalize(company) for company in companies if company],
            similarity_fn,
        )
        matches_df = job(spark, data_dir).select(
            "business_name", "company_name", "similarity", "records"
        )
        assert to_sorted_tuples(matches_df) == [
            (*match, record_counts[match[0]]) for match in expected
        ]


def test_empty_entry_list_yields_no_matches(spark):
    for matcher in (best_ratio_matches, best_edit_matches):
        assert to_sorted_tuples(matcher(*tables(spark, ["a name"], []))) == []
    names_df, empty_entries_df = tables(spark, ["a name", None], [])
    unmatched = [(name, None, None, 0, 0) for name in (None, "a name")]
    assert (
        to_sorted_tuples(CharacterIndex.build(empty_entries_df).search(names_df))
        == unmatched
    )
