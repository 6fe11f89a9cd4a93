"""Quality filtering that adapts to each language and source.

Two fixed rules reject texts that are too short or too repetitive. Every other text is represented by a small
feature vector and rejected as an outlier if its Mahalanobis distance from the robust center of its peer group
is too large. Long words can therefore be normal in one language, and tables in one source, while being flagged
elsewhere. Up to a quarter of a group can be low quality without widening the accepted range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    lit,
    log,
    max_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from lapsecast.llm.batches import small_batches
from lapsecast.llm.robust_covariance import RobustCovariance, chi_square_quantile
from lapsecast.llm.text_statistics import COUNT_COLUMNS, with_text_counts
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.sources.workspace import materialize


def _arcsine_sqrt(share: Column) -> Column:
    return asin(sqrt(share))


# Each statistic is (numerator, denominator, variance-stabilising transform, scale). The scale is the minimum
# standard deviation assumed for the statistic, even in a group with zero variance.
STATISTICS = {
    "word_length": ("word_chars", "n_words", log, 0.05),
    "symbols": ("n_symbols", "n_words", sqrt, 0.06),
    "punctuation": ("n_punctuation", "word_chars", _arcsine_sqrt, 0.05),
    "capitals": ("n_capitals", "word_chars", _arcsine_sqrt, 0.06),
    "digits": ("n_digits", "word_chars", _arcsine_sqrt, 0.07),
    "repeated_lines": ("n_dup_lines", "n_lines", _arcsine_sqrt, 0.15),
    "repeated_words": ("n_repeat_words", "n_words", _arcsine_sqrt, 0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    The fixed rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    windows of ``repeat_window`` words. Peer groups are keyed by ``peer_columns``. A group smaller than ``min_peers``
    falls back to a coarser one by dropping key columns from the right; if the whole corpus is too small, nothing
    is rejected as an outlier. ``support`` is the fraction of peers used for the robust estimate, and
    ``false_alarms`` is the false positive rate on normally distributed peers, which sets the distance threshold.
    Statistics of short texts are noisy, so the squared distance is halved at ``half_weight_words`` words and
    down-weighted further below that.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    peer_columns: Sequence[str] = ("lang", "source")
    min_peers: int = 50
    support: float = 0.75
    false_alarms: float = 1e-4
    half_weight_words: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed`` (fixed rules) and the ``kept`` flag for each row.

    Texts that pass the fixed rules and have enough peers also get their peer group (``peers``), their ``distance``
    from it and their ``oddest_statistic``; these are null otherwise. The estimates are fitted on all texts that
    pass the fixed rules, deduplicated by feature vector within each language and source so copies count once.

    Each input row produces one output row, including duplicates and rows with a null id. A null language or source
    is treated as a distinct value. Null or empty text has no words and fails the fixed rules. Long texts are counted
    in full and are not penalised for their length. Empty input returns no rows. Other columns are not read.
    """
    estimator = RobustCovariance(len(STATISTICS), rules.support)
    peer_values = [col(name).cast("string") for name in rules.peer_columns]
    group_keys = array(
        *(
            to_json(array(*peer_values[:depth]).cast("array<string>"))
            for depth in range(len(peer_values) + 1)
        )
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    with small_batches(docs.sparkSession):
        text_counts = materialize(
            with_text_counts(
                docs.select("doc_id", group_keys.alias("circles"), "text"),
                rules.repeat_window,
            )
        )
        features = (
            text_counts.withColumn(
                "base_failed", (n_words < max(rules.min_words, 1)) | is_repetitive
            )
            .withColumn("own_circle", element_at("circles", -1))
            .withColumn("point", when(~col("base_failed"), _feature_vector()))
        )
        points = materialize(
            features.where(~col("base_failed"))
            .select("own_circle", "circles", "point")
            .distinct()
        )
        peer_groups = materialize(_assign_peer_groups(points, rules.min_peers))
        members = points.select(explode("circles").alias("group"), "point")
        members = salted_lookup_join(
            members,
            materialize(peer_groups.select("group").distinct()),
            ["group"],
            ["point"],
            "semi",
        )
        estimates = materialize(
            salted_lookup_join(
                peer_groups, estimator.fit(members), ["group"], ["own_circle"], "inner"
            )
        )

    squared_distance = (
        estimator.squared_distance(col("point"))
        * n_words
        / (n_words + rules.half_weight_words)
    )
    max_distance = chi_square_quantile(1 - rules.false_alarms, estimator.width) ** 0.5
    with_estimates = salted_lookup_join(
        features, estimates, ["own_circle"], ["doc_id", "word_chars"]
    )
    return with_estimates.withColumn(
        "distance", F.round(sqrt(squared_distance), 6)
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        coalesce(col("distance") <= max_distance, ~col("base_failed")).alias("kept"),
        when(col("distance").isNotNull(), col("group")).alias("peers"),
        "distance",
        when(col("distance").isNotNull(), _most_deviant_statistic()).alias(
            "oddest_statistic"
        ),
    )


def _feature_vector() -> Column:
    specs = STATISTICS.values()
    return array(
        *(
            transform(try_divide(numerator, denominator)) / scale
            for numerator, denominator, transform, scale in specs
        )
    )


def _assign_peer_groups(points: DataFrame, min_peers: int) -> DataFrame:
    """Map each leaf key (``own_circle``) to the most specific ``group`` containing it with at least ``min_peers`` points."""
    leaf_counts = points.groupBy("own_circle", "circles").count()
    candidates = materialize(
        leaf_counts.select(
            "own_circle", "count", posexplode("circles").alias("narrowness", "group")
        )
    )
    large_groups = (
        candidates.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .where(col("size") >= min_peers)
    )
    eligible = salted_lookup_join(
        candidates, large_groups, ["group"], ["own_circle"], "semi"
    )
    return eligible.groupBy("own_circle").agg(
        max_by("group", "narrowness").alias("group")
    )


def _most_deviant_statistic() -> Column:
    def abs_z_score(i: int) -> Column:
        return F.round(F.abs(col("point")[i] - col("center")[i]) / col("spread")[i], 6)

    z_scores = (
        struct(abs_z_score(i), lit(name).alias("name"))
        for i, name in enumerate(STATISTICS)
    )
    return greatest(*z_scores)["name"]
