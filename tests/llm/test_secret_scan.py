"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from lapsecast.llm import queries
from lapsecast.llm.secret_scan import ScanLedger, SecretRule, scan_secrets
from tests.llm.samples import documents, sort_rows_null_safe, make_edge_case_rows

HISTORY_SCHEMA = "path string, revision int, text string"
GENERIC_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            GENERIC_SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in GENERIC_SECRET_RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_spans_match_reference_scan(spark, tmp_path):
    fragments = ["Token", "API_KEY", "paſſword", ":", " = ", "'", "=", " ", "😀", "\n"]
    fragments += ["AKIA", "0123ABCD", "0123456789abcdef", "x"]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(300)
    ]
    rows += [*make_edge_case_rows(), rows[250], (None, rows[250][1])]
    rows += [(400, "token:token:abcdefghij"), (401, "é token=abcdefgh " * 5000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sort_rows_null_safe(
        queries.secret_spans(spark, str(tmp_path))
    ) == sort_rows_null_safe(reference_scan(*row) for row in rows)


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    pin_rule = SecretRule("pin", r"pin \d{4}")
    key_rule = SecretRule("key", "key-[a-z]+", "key-")
    initial_rows = [
        ("a", 1, "pin 1234"),
        ("b", 1, "pin 1234"),
        ("a", 2, "key-abc pin 12"),
    ]
    updated_df = documents(
        spark,
        [*initial_rows, ("c", 3, "pin 1234"), ("a", 3, "nothing")],
        HISTORY_SCHEMA,
    )
    ledger = ScanLedger(spark, str(tmp_path), max_segments=2)
    short_pin_rule = SecretRule("pin", r"pin \d{2}")
    (tmp_path / "v00000001-00000000").mkdir()

    assert (
        ledger.update(
            documents(spark, initial_rows, HISTORY_SCHEMA), [pin_rule, key_rule]
        )
        == 4
    )
    assert ledger.update(updated_df, [pin_rule, key_rule]) == 2
    assert ledger.update(updated_df, [short_pin_rule, key_rule]) == 3
    assert ledger.update(updated_df, [pin_rule, short_pin_rule, key_rule]) == 0

    results = scan_secrets(
        updated_df, str(tmp_path), ["path", "revision"], [short_pin_rule, key_rule]
    ).collect()
    assert {
        (row.path, row.revision): [
            (hit.kind, hit.start, hit.end) for hit in row.findings
        ]
        for row in results
    } == {
        ("a", 1): [("pin", 0, 6)],
        ("b", 1): [("pin", 0, 6)],
        ("c", 3): [("pin", 0, 6)],
        ("a", 2): [("key", 0, 7), ("pin", 8, 14)],
        ("a", 3): [],
    }


def test_detects_known_secret_formats(spark, tmp_path):
    texts = {
        "github": "use ghp_" + "X" * 36,
        "slack": "xoxb-" + "0" * 12,
        "jwt": ".".join(["eyJ" + "x" * 10] * 3),
        "url-password": "postgres://nobody:madeup@db.example/x",
        "private-key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n",
    }
    history_df = documents(
        spark, [(kind, 1, text) for kind, text in texts.items()], HISTORY_SCHEMA
    )
    result_df = scan_secrets(history_df, str(tmp_path), ["path"])
    assert all(
        [hit.kind for hit in row.findings] == [row.path] for row in result_df.collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert scan_secrets(documents(spark, []), str(tmp_path)).collect() == []
