"""Detect license statements in text using ordered signature rules.

Each text is tokenized into words so that matching ignores case, punctuation and line breaks. A keyword
prefilter selects a few candidate signatures, and only their regular expressions are evaluated. Overlapping
detections are then resolved. All processing is per row, so no shuffle is needed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lapsecast.llm.corpus import text_or_empty
from lapsecast.llm.expressions import bind, match_spans, running, words
from lapsecast.llm.license_rules import SIGNATURES, Signature

_RULES_SCHEMA = "array<struct<rule: int, rank: int, label: string, priority: int, gate: array<array<string>>, regex: string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``detections``, and the ``licenses`` left after overlap resolution.

    Each detection has a ``label``, a ``rule`` index, that rule's ``priority``, and zero-based ``start`` and
    exclusive ``end`` word offsets. A detection is dropped if it is nested in a longer, more specific one,
    or if it overlaps a remaining detection of higher priority. Ties go to the earlier rule.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts have
    no words and no detections; long texts are never truncated. Empty input returns no rows. Other columns
    are not read.
    """
    tokenized_df = docs.select("doc_id", words(text_or_empty()).alias("words"))
    n_words = size("words").cast("bigint").alias("n_words")
    matches_df = tokenized_df.select(
        "doc_id", n_words, _match_signatures(col("words"), signatures).alias("found")
    )
    resolved = bind(_drop_nested_detections(col("found")), _resolve_overlaps)
    return matches_df.select(
        "doc_id",
        "n_words",
        _select_output_fields(col("found")).alias("detections"),
        _select_output_fields(resolved).alias("licenses"),
    )


def _build_rule_array(signatures: Sequence[Signature]) -> Column:
    """Encode the signatures as a constant array, ranked by descending priority and then by input order."""
    ranked = sorted(enumerate(signatures), key=lambda item: -item[1].priority)
    rules = [
        {
            "rule": rule_index,
            "rank": rank,
            "label": signature.label,
            "priority": signature.priority,
            "gate": signature.gate,
            "regex": _signature_regex(signature),
        }
        for rank, (rule_index, signature) in enumerate(ranked)
    ]
    return from_json(lit(json.dumps(rules)), _RULES_SCHEMA)


def _signature_regex(signature: Signature) -> str:
    # The lookbehind is expensive, so guard it with a lookahead for the pattern.
    lookaround = (
        f"(?=(?:{signature.pattern}) )(?<={signature.after} )"
        if signature.after
        else ""
    )
    return f"(?<![^ ]){lookaround}(?:{signature.pattern}) "


def _match_signatures(tokens: Column, signatures: Sequence[Signature]) -> Column:
    """Return all matches of rules that pass the keyword prefilter, sorted by start, descending length and rank."""
    keywords = sorted(
        {
            word
            for signature in signatures
            for alternatives in signature.gate
            for word in alternatives
        }
    )

    def select_candidate_rules(matched_keywords: Column) -> Column:
        return F.filter(
            _build_rule_array(signatures),
            lambda rule: forall(
                rule.gate,
                lambda alternatives: arrays_overlap(alternatives, matched_keywords),
            ),
        )

    def apply_rule(rule: Column, text: Column) -> Column:
        rule_fields = [
            rule[name].alias(name) for name in ("rank", "rule", "label", "priority")
        ]
        return transform(
            match_spans(text, rule.regex, _count_words),
            lambda span: struct(
                span.start.alias("start"),
                (-span.end).alias("longest"),
                *rule_fields,
                span.end.alias("end"),
            ),
        )

    def apply_rules(rules: Column) -> Column:
        normalized_text = concat(array_join(tokens, " "), lit(" "))
        matches = bind(
            normalized_text,
            lambda text: flatten(transform(rules, lambda rule: apply_rule(rule, text))),
        )
        return when(size(rules) > 0, sort_array(matches)).otherwise(array())

    return bind(
        bind(
            array_intersect(tokens, split(lit(" ".join(keywords)), " ")),
            select_candidate_rules,
        ),
        apply_rules,
    )


def _count_words(piece: Column) -> Column:
    """Count words by counting spaces; in normalized text, every word is followed by exactly one."""
    return octet_length(piece) - octet_length(replace(piece, lit(" "), lit("")))


def _drop_nested_detections(found: Column) -> Column:
    """Drop detections whose span is contained in another.

    The input is sorted, so a detection is nested if and only if an earlier one ends at or after its end.
    """
    return bind(
        running(found.end, greatest),
        lambda running_max_end: F.filter(
            found, lambda match, i: (i == 0) | (match.end > get(running_max_end, i - 1))
        ),
    )


def _resolve_overlaps(found: Column) -> Column:
    """Drop detections that overlap a higher-ranked one.

    Start offsets are unique, so the longest span length bounds the window of neighbors to check.
    """

    def is_retained(match: Column, i: Column, max_length: Column) -> Column:
        neighbors = F.slice(
            found, greatest(i + 1 - max_length, lit(1)), 2 * max_length + 1
        )
        higher_ranked = F.filter(neighbors, lambda other: other.rank < match.rank)
        return ~exists(
            higher_ranked,
            lambda other: (other.start < match.end) & (match.start < other.end),
        )

    lengths = transform(found, lambda match: match.end - match.start)
    return bind(
        array_max(lengths),
        lambda max_length: F.filter(
            found, lambda match, i: is_retained(match, i, max_length)
        ),
    )


def _select_output_fields(found: Column) -> Column:
    fields = ("label", "rule", "priority", "start", "end")
    return transform(
        found, lambda match: struct(*(match[name].alias(name) for name in fields))
    )
