"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in sequence. Each logistic regression takes the text features plus the predicted
probabilities of the previous categories. Training uses out-of-fold probabilities, so later links weight
them according to how well they generalize to unseen text. Text features are log-scaled counts: the total
word count, unigram counts, and word prefix counts, which generalize across inflected forms.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    exp,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lapsecast.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    to_list_array,
    rebatch_by_text_size,
    frees_memory,
    split_words,
)
from lapsecast.llm.corpus import text_or_empty
from lapsecast.llm.logistic import SparseRows, fit_logistic
from lapsecast.session import run_in_parallel
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import new_version, require_current_version
from lapsecast.sources.workspace import materialize, temporary_tables

STEM_LENGTHS = (4, 5, 6)
# The empty prefix matches every word. All models include this feature to separate text length from term density.
ANY_WORD = ""
# Minimum G statistic between a feature and a label; about 1 in 10,000 features reaches it by chance.
_MIN_G_STATISTIC = 15.0
_SATURATION_MARGIN = 30.0


class SparseFeatures(NamedTuple):
    """A sparse text-by-feature matrix in COO format. ``numbers`` holds each entry's feature index into ``names``."""

    names: pa.Array
    rows: np.ndarray
    numbers: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ChainLink:
    """Logistic regression for one category, over text features and the previous categories' probabilities."""

    category: str
    intercept: float
    weights: Mapping[str, float]
    chain_weights: Sequence[float]

    def probability(
        self, text_margin: Column, previous_probs: Sequence[Column]
    ) -> Column:
        """Return the category's probability, given the weighted sum of text features and the previous probabilities."""
        chain_terms = (
            prob * weight for prob, weight in zip(previous_probs, self.chain_weights)
        )
        margin = sum(chain_terms, text_margin + self.intercept)
        return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Its features come from a bounded sample, and it is serialized with the tasks."""

    links: Sequence[ChainLink]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities, computed on the full ``text`` column."""
        margins, probs = _text_margins(self.links), []
        for link_idx, link in enumerate(self.links):
            probs.append(link.probability(margins[link_idx], probs))
        return struct(
            *(prob.alias(link.category) for prob, link in zip(probs, self.links))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and one probability column per category.

        Produces one output row per input row, including duplicates and rows with a null id. Null and empty
        texts have no features and get the model's base rates; long texts are not truncated. Empty input
        gives an empty result. Other columns are ignored.
        """
        return docs.select("doc_id", self.probabilities().alias("scores")).select(
            "doc_id", "scores.*"
        )

    def reject(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Keep only rows that score below ``threshold`` in all ``categories``. All columns are preserved."""
        scores = self.probabilities()
        return docs.where(
            array_max(array(*(scores[category] for category in categories))) < threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain as a new version under ``path``."""
        with new_version(spark, path) as version_dir:
            filesystem.write_json(
                spark,
                f"{version_dir}/chain.json",
                [asdict(link) for link in self.links],
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierChain":
        """Load the latest version of the chain saved under ``path``."""
        link_dicts = filesystem.read_json(
            spark, f"{require_current_version(spark, path)}/chain.json"
        )
        return cls([ChainLink(**link) for link in link_dicts])


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_labelled: int = 20_000,
    cost: float = 10.0,
) -> ClassifierChain:
    """Fit a chain on the binary ``categories`` columns of ``labels``, in order, joined to ``docs`` on ``doc_id``.

    At most ``max_labelled`` documents are sampled by id hash. Each model uses every feature that is
    significantly associated with its label within its own training folds, with no cap, and is fitted in a
    single task that holds the sample's sparse counts. ``cost`` is the inverse L2 regularization strength.

    A null label excludes the document from that category, and duplicate labels resolve to 1 if any is 1.
    Rows with a null id are ignored, and texts that share an id are deduplicated to the lexicographic minimum.
    A category with only one class always predicts that class, or 0 if it has no labels.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    spark, links = docs.sparkSession, []
    with temporary_tables(spark):
        sample_df = materialize(
            _sample_labelled_docs(docs, labels, categories, num_folds, max_labelled)
        )
        selected_features = _select_features(sample_df, len(categories), num_folds)
        for link_idx, category in enumerate(categories):
            # Holding out fold `num_folds` trains on all rows. The last link has no successor, so it needs only that fit.
            holdout_folds = (
                range(num_folds + 1) if link_idx + 1 < len(categories) else [num_folds]
            )
            features = {
                fold: [ANY_WORD, *selected_features.get((link_idx, fold), [])]
                for fold in holdout_folds
            }
            *fold_models, link = _fit_fold_models(
                sample_df, category, link_idx, features, cost
            )
            links.append(link)
            if fold_models:
                sample_df = materialize(
                    sample_df.withColumn(
                        f"p{link_idx}", _out_of_fold_probability(fold_models, link_idx)
                    )
                )
    return ClassifierChain(links)


def count_features(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> SparseFeatures:
    """Return the log-scaled feature counts of each text, restricted to ``vocabulary`` if given."""
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    lowered = pc.utf8_lower(words.vocabulary).cast(pa.string())
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(lowered), length),
            pc.utf8_slice_codeunits(lowered, 0, length),
            None,
        )
        for length in (len(ANY_WORD), *STEM_LENGTHS)
    ]
    # A trailing period distinguishes a whole word from a prefix.
    forms = pa.concat_arrays([pc.binary_join_element_wise(lowered, ".", ""), *stems])
    names = (
        pc.unique(forms).drop_null()
        if vocabulary is None
        else pa.array(vocabulary, pa.string())
    )
    num_features, pair_keys = max(len(names), 1), []
    for word_to_feature in (
        pc.index_in(forms, names)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(lowered))
    ):
        feature_ids = word_to_feature[words.codes]
        pair_keys.append(
            words.rows[feature_ids >= 0] * num_features + feature_ids[feature_ids >= 0]
        )
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    return SparseFeatures(
        names, *np.divmod(unique_keys, num_features), np.log1p(counts)
    )


def _text_margins(links: Sequence[ChainLink]) -> Column:
    """Return an array with the ``text`` column's contribution to each link's margin."""
    vocabulary = sorted({feature for link in links for feature in link.weights})
    weights = [
        np.array([link.weights.get(feature, 0.0) for feature in vocabulary])
        for link in links
    ]

    @arrow_udf("array<double>")
    def text_margins(texts: pa.Array) -> pa.Array:
        margins = []
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
            _, rows, feature_ids, values = count_features(batch["text"], vocabulary)
            margins.append(
                np.column_stack(
                    [
                        np.bincount(rows, w[feature_ids] * values, len(batch))
                        for w in weights
                    ]
                )
            )
        return to_list_array(
            np.concatenate(margins).ravel().astype(float),
            np.full(len(texts), len(weights)),
        )

    return text_margins("text")


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int,
    limit: int,
) -> DataFrame:
    """Sample at most ``limit`` texts, with label columns ``y0``, ``y1``, ... and a ``fold`` assignment."""
    label_cols = [f"y{link_idx}" for link_idx in range(len(categories))]
    merged_df = labels.groupBy("doc_id").agg(
        *(F.max((labels[name].cast("int") > 0).cast("int")) for name in categories)
    )
    labelled_df = merged_df.toDF("doc_id", *label_cols).dropna("all", subset=label_cols)
    matched_df = labelled_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_df = broadcast(
        materialize(matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
    )
    texts_df = docs.select("doc_id", text_or_empty()).join(sampled_df, "doc_id")
    deduped_df = texts_df.groupBy("doc_id", *label_cols).agg(
        F.min("text").alias("text")
    )
    return deduped_df.withColumn("fold", pmod(F.hash("doc_id"), lit(num_folds)))


def _select_features(
    sample_df: DataFrame, num_links: int, num_folds: int
) -> dict[tuple[int, int], list[str]]:
    """Return the features that pass the G-test, keyed by link index and holdout fold."""
    cell_cols = {
        cell: "n_{}_{}_{}".format(*cell)
        for cell in product(range(num_links), range(num_folds), (0, 1))
    }
    flags = {
        name: expr(f"fold = {fold} AND y{link} <=> {label}")
        for (link, fold, label), name in cell_cols.items()
    }
    flagged_df = sample_df.withColumns(flags).select("text", *flags)
    totals = flagged_df.agg(*(count_if(name).alias(name) for name in flags)).first()

    @frees_memory
    def count_docs_per_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            names, rows, feature_ids, _ = count_features(batch["text"])
            cell_masks = {
                name: batch[name].to_numpy(zero_copy_only=False)[rows]
                for name in cell_cols.values()
            }
            counts = {
                name: np.bincount(feature_ids[mask], minlength=len(names))
                for name, mask in cell_masks.items()
            }
            yield pa.record_batch({"feature": names, **counts})

    def score_feature(link: int, holdout: int) -> Column:
        train_cols = [
            [
                cell_cols[link, fold, label]
                for fold in range(num_folds)
                if fold != holdout
            ]
            for label in (0, 1)
        ]
        count_exprs = [" + ".join(names) for names in train_cols]
        statistic = _g_statistic(
            *count_exprs, *(sum(totals[name] for name in names) for names in train_cols)
        )
        return struct(
            lit(link).alias("link"),
            lit(holdout).alias("left_out"),
            statistic.alias("evidence"),
        )

    counts_df = flagged_df.mapInArrow(
        count_docs_per_cell,
        ", ".join(["feature string", *(f"{name} bigint" for name in flags)]),
    )
    counts_df = counts_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in flags)
    )
    fits = [
        (link, fold)
        for link in range(num_links)
        for fold in range(num_folds + 1)
        if link + 1 < num_links or fold == num_folds
    ]
    candidates_df = counts_df.where(f"{' + '.join(flags)} > {num_links}").where(
        col("feature") != ANY_WORD
    )
    scored_df = candidates_df.select(
        "feature", inline(array(*(score_feature(*fit) for fit in fits)))
    )
    significant_df = scored_df.where(col("evidence") >= _MIN_G_STATISTIC)
    selected_df = significant_df.groupBy("link", "left_out").agg(
        sort_array(collect_list("feature"))
    )
    return {
        (link, holdout): features for link, holdout, features in selected_df.collect()
    }


def _g_statistic(
    negatives: str, positives: str, total_negatives: int, total_positives: int
) -> Column:
    """Compute a feature's likelihood-ratio (G) statistic from SQL expressions for its per-class document counts."""

    def sum_n_log_n(*counts: object) -> str:
        return (
            "("
            + " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)
            + ")"
        )

    total = total_negatives + total_positives
    present = f"{negatives} + {positives}"
    absent = f"{total_negatives} - ({negatives})", f"{total_positives} - ({positives})"
    joint = sum_n_log_n(negatives, positives, *absent, total)
    return expr(
        f"2 * ({joint} - {sum_n_log_n(present, f'{total} - ({present})', total_negatives, total_positives)})"
    )


def _fit_fold_models(
    df: DataFrame,
    category: str,
    link_idx: int,
    features: Mapping[int, list[str]],
    cost: float,
) -> list[ChainLink]:
    """Fit one model per holdout fold, using the features selected for that fold."""
    prob_cols = [f"p{link}" for link in range(link_idx)]

    def fit_fold(holdout: int) -> ChainLink:
        @frees_memory
        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"weights": [_fit_weights(batches, prob_cols, features[holdout], cost)]}
            )

        train_df = df.where(col("fold") != holdout).select(
            "text", col(f"y{link_idx}").alias("label"), *prob_cols
        )
        ((weights,),) = (
            train_df.dropna(subset="label")
            .coalesce(1)
            .mapInArrow(fit_partition, "weights array<double>")
            .collect()
        )
        return ChainLink(
            category,
            weights[0],
            dict(zip(features[holdout], weights[1 + link_idx :])),
            weights[1 : 1 + link_idx],
        )

    return run_in_parallel(
        df.sparkSession, [partial(fit_fold, holdout) for holdout in features]
    )


def _fit_weights(
    batches: Iterator[pa.RecordBatch],
    prob_cols: list[str],
    features: list[str],
    cost: float,
) -> np.ndarray:
    """Fit a logistic regression and return the intercept, chain weights and feature weights, in that order."""
    blocks = []
    labels = []
    num_dense = 1 + len(prob_cols)
    for batch in rebatch_by_text_size(batches):
        dense = np.column_stack([np.ones(len(batch)), *batch.select(prob_cols).columns])
        _, rows, feature_ids, values = count_features(batch["text"], features)
        row_starts = np.searchsorted(rows, np.arange(len(batch))).repeat(num_dense)
        columns = np.insert(
            num_dense + feature_ids,
            row_starts,
            np.tile(np.arange(num_dense), len(batch)),
        )
        sizes = np.bincount(rows, minlength=len(batch))
        values = np.insert(values, row_starts, dense.ravel())
        blocks.append(
            SparseRows(
                num_dense + sizes, columns.astype(np.int32), values.astype(np.float32)
            )
        )
        labels += batch["label"].to_pylist()
    if len(set(labels)) < 2:
        return np.append(
            _SATURATION_MARGIN if any(labels) else -_SATURATION_MARGIN,
            np.zeros(len(prob_cols) + len(features)),
        )
    return fit_logistic(blocks, np.array(labels), num_dense + len(features), cost)


def _out_of_fold_probability(fold_models: Sequence[ChainLink], link_idx: int) -> Column:
    """Return each row's probability from the model that held out its fold."""
    margins = _text_margins(fold_models)
    previous_probs = [col(f"p{link}") for link in range(link_idx)]
    return array(
        *(
            link.probability(margins[fold], previous_probs)
            for fold, link in enumerate(fold_models)
        )
    )[col("fold")]
