"""Incremental secret scanning across all file versions, deduplicated by content.

Each distinct text is a *blob*, identified by its SHA-256. A ledger records which rule versions have run on
each blob, along with their findings. A scan runs only the (blob, rule version) pairs missing from the ledger,
then joins the findings back to all rows with that content. The ledger stores offsets, never the secrets.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from lapsecast.llm.corpus import text_or_empty
from lapsecast.llm.expressions import bind, match_spans
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.sources.segments import SegmentLog
from lapsecast.sources.tables import create_small_table
from lapsecast.sources.workspace import fits_broadcast, materialize, temporary_tables

_FINDINGS_SCHEMA = "array<struct<start: int, end: int, rule_version: string>>"
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. ``marker`` is a substring that
    every match contains, used as a prefilter: the regex is skipped for blobs without it.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private-key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\\s]*",
        "-----BEGIN",
    ),
    SecretRule("session-key", r"\bASIA[A-Z0-9]{16}\b", "ASIA"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})", "_"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", "k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", ".eyJ"),
    SecretRule("bearer", r"\bBearer [\w.~+/=-]{20,}", "Bearer "),
    SecretRule("url-password", r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{4,128}(?=@)", "://"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


@dataclass(frozen=True)
class ScanLedger:
    """An append-only :data:`LEDGER_SCHEMA` table stored in at most ``max_segments`` segments. Updates are atomic."""

    spark: SparkSession
    path: str
    max_segments: int = 16

    def entries(self) -> DataFrame:
        """Return one row per blob for each update that scanned it."""
        return self._read(self._log.snapshot().folders)

    def update(
        self, file_versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> int:
        """Scan ``text`` for the (blob, rule) pairs missing from the ledger and return the number of pairs scanned."""
        texts = file_versions.select(_blob_hash(), text_or_empty())
        snapshot = self._log.snapshot()
        requested_rules = lit([rule.version for rule in rules]).cast("array<string>")
        scan_history = (
            self._read(snapshot.folders)
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("done"))
        )
        missing_rules = array_except(requested_rules, coalesce("done", array()))
        with temporary_tables(self.spark):
            pending = materialize(
                texts.select("blob")
                .distinct()
                .join(scan_history, "blob", "left")
                .where(size(missing_rules) > 0)
            )
            n_pairs = pending.agg(F.sum(size(missing_rules))).first()[0] or 0
            if not n_pairs:
                return 0
            if fits_broadcast(pending):
                texts = texts.join(pending, "blob", "semi")
            blobs_to_scan = (
                texts.dropDuplicates(["blob"])
                .join(pending, "blob")
                .withColumn("rule_versions", missing_rules)
            )
            findings = concat(*map(_rule_findings, rules)).cast(_FINDINGS_SCHEMA)
            new_entries = blobs_to_scan.select(
                "blob", "rule_versions", findings.alias("findings")
            )
            with self._log.deliver(snapshot) as (segment_dir, segments_to_compact):
                new_entries.union(self._read(segments_to_compact)).write.parquet(
                    segment_dir
                )
        return n_pairs

    def findings(self, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
        """Return the ``findings`` per blob for these exact rule versions, sorted by start offset and then by rule."""
        rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")

        def resolve_rule(finding: Column) -> Column:
            rule_index = (array_position(rule_versions, finding.rule_version) - 1).cast(
                "int"
            )
            kind = get(kinds, rule_index).alias("kind")
            return struct(
                finding.start.alias("start"),
                rule_index.alias("rule"),
                finding.end.alias("end"),
                kind,
            )

        all_findings = transform(
            array_distinct(flatten(collect_list("findings"))), resolve_rule
        )
        current_findings = sort_array(
            F.filter(all_findings, lambda finding: finding.rule >= 0)
        )
        entries_by_blob = self.entries().where(size("findings") > 0).groupBy("blob")
        return entries_by_blob.agg(current_findings.alias("findings"))

    @property
    def _log(self) -> SegmentLog:
        return SegmentLog(self.spark, self.path, self.max_segments)

    def _read(self, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_small_table(self.spark, [], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*segments)


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger from ``file_versions`` and return ``keys``, ``blob`` and ``findings`` for each row.

    ``keys`` identify a file version, such as a path and a commit. Each finding has a ``kind``, a ``rule`` index,
    and ``start`` and exclusive ``end`` offsets in code points. Findings from different rules may overlap.

    Returns one row per input row, including duplicates and rows with null keys. Null text is treated as the
    empty blob, which has no findings. Empty input leaves the ledger unchanged. Only ``keys`` and ``text`` are read.
    """
    ledger = ScanLedger(file_versions.sparkSession, ledger_path)
    ledger.update(file_versions, rules)
    version_blobs = file_versions.select(struct(*keys).alias("version"), _blob_hash())
    joined = salted_lookup_join(
        version_blobs, materialize(ledger.findings(rules)), ["blob"], ["version"]
    )
    return joined.select(
        "version.*", "blob", coalesce("findings", array()).alias("findings")
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _rule_findings(rule: SecretRule) -> Column:
    text, pattern = col("text"), lit(rule.pattern)

    def filter_by_min_length(spans: Column) -> Column:
        groups = regexp_extract_all(text, pattern, rule.group)
        masked_spans = zip_with(
            spans,
            groups,
            lambda span, group: when(length(group) >= rule.min_length, span),
        )
        return when(size(spans) > 0, array_compact(masked_spans)).otherwise(spans)

    spans = (
        bind(match_spans(text, pattern), filter_by_min_length)
        if rule.min_length
        else match_spans(text, pattern)
    )
    findings = transform(
        spans, lambda span: span.withField("rule_version", lit(rule.version))
    )
    should_scan = array_contains("rule_versions", rule.version) & text.contains(
        rule.marker
    )
    return when(should_scan, findings).otherwise(array())
