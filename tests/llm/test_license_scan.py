import random
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from lapsecast.llm import queries
from lapsecast.llm.license_rules import SIGNATURES, Signature
from lapsecast.llm.license_scan import scan_licenses
from tests.llm.samples import (
    documents,
    sort_rows_null_safe,
    make_edge_case_rows,
    tokenize_words,
)
from tests.support import get_executed_plan

LICENSE_TEXT_CASES = {
    "Licensed under the Apache License,\nVersion 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "GPLv3, or the MIT licence": ["gpl-3.0", "mit"],
    "the GNU General Public License as published by the Free Software Foundation, either version 2 of the License,"
    " or (at your option) any later version": ["gpl-2.0-or-later"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "License: Apache-2.0": ["apache-2.0"],
    "Licensed under MPL-2.0": ["mpl-2.0"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception) AND ISC": [
        "apache-2.0",
        "llvm-exception",
        "isc",
    ],
    "She studied at Harvard or MIT": [],
    "Copyright (c) 2019 Someone. All Rights Reserved": ["copyright", "reserved"],
    "Tous droits réservés": ["reserved"],
    "Er kommt mit der Bahn, a driving license, acc by, cc byte": [],
}


def test_assigns_most_specific_license_label(spark):
    results = (
        scan_licenses(documents(spark, [*enumerate(LICENSE_TEXT_CASES)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.licenses] for row in results] == list(
        LICENSE_TEXT_CASES.values()
    )


def test_overlap_resolution_matches_brute_force(spark):
    priorities = {
        "a b": 1,
        "a b c": 1,
        "b c": 3,
        "c a": 2,
        "b b a": 2,
        "c": 5,
        "(?:a|c) b": 1,
    }
    signatures = [
        Signature(phrase, phrase[-1], phrase, priority)
        for phrase, priority in priorities.items()
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcx", k=length)) for length in range(80)]
    for row in scan_licenses(
        documents(spark, [*enumerate(texts)]), signatures
    ).collect():
        spans = [
            (match.start() // 2, (match.end() + 1) // 2, (-signature.priority, rule))
            for rule, signature in enumerate(signatures)
            for match in re.finditer(signature.pattern, texts[row.doc_id])
        ]
        contained = {
            a
            for a in spans
            for b in spans
            if b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])
        }
        maximal = set(spans) - contained
        expected = [
            a
            for a in maximal
            if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in maximal)
        ]
        assert len(row.detections) == len(spans)
        assert [(span.start, span.end, span.rule) for span in row.licenses] == sorted(
            (*a[:2], a[2][1]) for a in expected
        )


def test_keyword_prefilter_has_no_false_negatives():
    alphabet = string.ascii_lowercase + string.digits + " é©"
    assert len(SIGNATURES) > 300
    for signature in SIGNATURES:

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(signature.pattern, fullmatch=True, alphabet=alphabet))
        def assert_passes_prefilter(match):
            assert all(
                set(keywords) & set(match.split()) for keywords in signature.gate
            ), signature

        assert_passes_prefilter()


def test_license_labels_counts_every_base_phrase(spark, tmp_path):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    texts = [
        *LICENSE_TEXT_CASES,
        "é CC-BY cc by. " * 3000,
        "general public licence",
        "cc cc by by",
        "all rights\u00a0reserved",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        ngrams = (
            (pos, " ".join(words[pos : pos + length]))
            for pos in range(len(words))
            for length in (2, 3)
        )
        matches = {
            pos: phrase_labels[ngram] for pos, ngram in ngrams if ngram in phrase_labels
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    labels_df = queries.license_labels(spark, str(tmp_path))
    assert sort_rows_null_safe(
        labels_df.drop("labels", "score")
    ) == sort_rows_null_safe(expected)
    for row in labels_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(labels_df))


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
