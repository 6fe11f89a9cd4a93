"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each task writes the postings of its own documents, grouped by term, so
building it requires no shuffle and frequent terms are spread across all files. A search starts from the two
rarest terms of each phrase, whose posting lists are shifted by the terms' offsets and intersected. The other
posting lists are then probed only at the remaining candidate positions. Any term or phrase can be a hot key,
so skew-aware joins spread its occurrences over a number of tasks that depends on their count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lapsecast.llm.corpus import document_key, text_or_empty
from lapsecast.llm.expressions import words
from lapsecast.llm.hot_keys import skew_aware_join
from lapsecast.operators.joins import lookup_join
from lapsecast.sources.outputs import new_version, require_current_version
from lapsecast.sources.workspace import materialize

SEED_TERMS = 2
# Maximum number of integer keys to broadcast when prefiltering postings before a shuffle.
MAX_FILTER_KEYS = 2_000_000
# Sentinel term appended to every document; its posting stores the document's id and key.
_END_SENTINEL = ""
_DELTA_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class PositionalIndex:
    """Stored postings with ``term``, ``term_hash``, the row number ``doc_no`` and the zero-based word ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every word of every row, writing to ``path`` if given and to an intermediate table otherwise."""
        numbered_docs = docs.select(
            monotonically_increasing_id().alias("doc_no"),
            struct("doc_id", document_key()).alias("document"),
            concat(words(text_or_empty()), array(lit(_END_SENTINEL))).alias("terms"),
        )
        occurrences = numbered_docs.select(
            "doc_no", "document", posexplode_outer("terms").alias("position", "term")
        )
        document = when(col("term") == _END_SENTINEL, col("document")).alias("document")
        postings = occurrences.select(
            F.hash("term").alias("term_hash"), "term", "doc_no", "position", document
        )
        postings = postings.sortWithinPartitions("term_hash")
        if path is None:
            return cls(materialize(postings, options=_DELTA_ENCODING_OPTIONS))
        with new_version(docs.sparkSession, path) as version_dir:
            postings.write.options(**_DELTA_ENCODING_OPTIONS).parquet(version_dir)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Open the latest version of the index at ``path``."""
        return cls(spark.read.parquet(require_current_version(spark, path)))

    def documents(self) -> DataFrame:
        """Return ``doc_no``, ``doc_id``, ``doc_key`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.where(
            (col("term_hash") == F.hash(lit(_END_SENTINEL)))
            & (col("term") == _END_SENTINEL)
        )
        return sentinels.select(
            "doc_no", "document.*", col("position").cast("bigint").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all in-order matches of each phrase's ``terms``, allowing at most ``slop`` intervening words in total.

        ``phrases`` has one row per ``phrase_id``. Returns that id with ``doc_no``, ``start`` and the
        exclusive ``end`` of the shortest match from that start.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        length = size("terms").alias("length")
        slots = phrases.select(
            "phrase_id", length, posexplode("terms").alias("offset", "term")
        )
        slots = materialize(
            self._by_rarity(slots.withColumn("term_hash", F.hash("term")))
        )
        # Each term may occur up to slop words past its offset, except the first, which anchors the match.
        delays = sequence(lit(0), when(col("offset") > 0, slop).otherwise(0))
        slots = slots.withColumn("delay", explode(delays))
        candidates = materialize(
            self._intersect_seeds(slots.where(col("rarity") <= SEED_TERMS))
        )

        position = col("start") + col("offset") + col("delay")
        candidate_slots = slots.drop("count").join(
            candidates.groupBy("phrase_id").count(), "phrase_id"
        )
        probes = skew_aware_join(
            candidates, candidate_slots, "phrase_id", "doc_no"
        ).withColumn("position", position)
        postings = _prefilter_postings(
            _prefilter_postings(self.postings, candidates, "doc_no"), slots, "term_hash"
        )
        term_hits = probes.join(postings, ["doc_no", "position", "term"], "semi")
        match_states = term_hits.groupBy("phrase_id", "doc_no", "start", "length").agg(
            _match_terms_in_order().alias("walk")
        )
        end = col("start") + col("length") + col("walk.delay")
        full_matches = match_states.where(col("walk.offset") == col("length"))
        return full_matches.select("phrase_id", "doc_no", "start", end.alias("end"))

    def _by_rarity(self, slots: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending corpus frequency, dropping phrases with a term not in the index."""
        term_counts = (
            _prefilter_postings(self.postings, slots, "term_hash")
            .groupBy("term_hash")
            .count()
        )
        phrase_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        rank_columns = {
            "rarity": row_number().over(phrase_window),
            "fewest": first("count").over(phrase_window),
        }
        return (
            lookup_join(slots, term_counts, ["term_hash"])
            .withColumns(rank_columns)
            .dropna(subset="fewest")
            .drop("fewest")
        )

    def _intersect_seeds(self, seeds: DataFrame) -> DataFrame:
        """Find candidate starts by intersecting the shifted postings of each phrase's rarest terms, matched by hash."""
        postings = _prefilter_postings(self.postings, seeds, "term_hash").select(
            "term_hash", "doc_no", "position"
        )
        start = (col("position") - col("offset") - col("delay")).alias("start")
        hits_by_start = skew_aware_join(postings, seeds, "term_hash", "doc_no").groupBy(
            "phrase_id", "doc_no", start
        )
        # With two seeds, both match if ranks 1 and 2 are present; a single-word phrase only has rank 1.
        has_last_seed = bool_or(col("rarity") == least("length", lit(SEED_TERMS)))
        return (
            hits_by_start.agg(((F.min("rarity") == 1) & has_last_seed).alias("agree"))
            .where("agree")
            .drop("agree")
        )


def _prefilter_postings(
    postings: DataFrame, filter_df: DataFrame, key: str
) -> DataFrame:
    """Prune postings ahead of a later join with a broadcast semi join, if there are few enough distinct integer keys."""
    keys = filter_df.select(key).distinct()
    return (
        postings.join(broadcast(keys), key, "semi")
        if keys.count() <= MAX_FILTER_KEYS
        else postings
    )


def _match_terms_in_order() -> Column:
    """Greedily match phrase terms in order, returning the number matched (``offset``) and the slop used (``delay``)."""

    def advance(state: Column, hit: Column) -> Column:
        is_next = (hit.offset == state.offset) & (hit.delay >= state.delay)
        return when(is_next, hit.withField("offset", hit.offset + 1)).otherwise(state)

    initial_state = struct(lit(0).alias("offset"), lit(0).alias("delay"))
    return aggregate(
        sort_array(collect_list(struct("offset", "delay"))), initial_state, advance
    )
