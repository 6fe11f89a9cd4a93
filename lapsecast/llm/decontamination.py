"""Detect and remove benchmark contamination in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from lapsecast.llm.corpus import text_or_empty, exclude_documents
from lapsecast.llm.expressions import bind, running, words
from lapsecast.llm.positional_index import PositionalIndex
from lapsecast.operators.joins import lookup_join, salted_lookup_join
from lapsecast.sources.workspace import materialize, temporary_tables


def find_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Search the corpus for every ``window``-word n-gram of each benchmark item; shorter items are matched whole.

    ``corpus`` is a DataFrame of documents, or a stored index that can be reused across benchmarks. ``slop``
    is the maximum number of intervening words allowed within a match. Returns ``doc_id``,
    ``doc_key``, ``n_words``, the matched ``spans`` (zero-based word positions, end exclusive),
    ``n_hit`` (the number of words covered by any span) and the matched ``item_ids``.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty texts
    never match, on either side. Items with the same id count as one, and items with a null id can match
    but are omitted from ``item_ids``. Long texts are indexed without truncation. An empty corpus produces no
    rows, and an empty benchmark produces no matches. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with temporary_tables(benchmark.sparkSession) as persist_result:
        index = (
            corpus
            if isinstance(corpus, PositionalIndex)
            else PositionalIndex.build(corpus)
        )
        windows = benchmark_windows(benchmark, window)
        phrases = windows.select("terms").distinct()
        phrases = materialize(
            phrases.withColumn("phrase_id", monotonically_increasing_id())
        )
        phrase_items = materialize(
            lookup_join(windows, phrases, ["terms"], "inner").select(
                "phrase_id", "item_id"
            )
        )
        matches = salted_lookup_join(
            materialize(index.find(phrases, slop)),
            phrase_items,
            ["phrase_id"],
            ["doc_no"],
            "inner",
        )
        matches_by_doc = matches.groupBy("doc_no").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return persist_result(
            index.documents()
            .join(
                matches_by_doc.withColumn("n_hit", _count_covered_words()),
                "doc_no",
                "left",
            )
            .select(
                "doc_id",
                "doc_key",
                "n_words",
                coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("spans", "item_ids")
                ),
            )
        )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a match, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window, slop).where(col("n_hit") > 0)
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (``item_id``, ``terms``) pairs for the sliding word windows of each benchmark item."""
    items = benchmark.select("item_id", words(text_or_empty()).alias("words")).where(
        size("words") > 0
    )
    start_positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    exploded = items.withColumn("first", explode(start_positions))
    return exploded.select(
        "item_id", F.slice("words", col("first"), window).alias("terms")
    ).distinct()


def _count_covered_words() -> Column:
    """Count the words in the union of the sorted ``spans``, using the running maximum end to skip overlaps."""

    def sum_new_words(max_ends: Column) -> Column:
        increments = transform(
            "spans",
            lambda span, i: max_ends[i] - greatest(span.start, get(max_ends, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind(running(col("spans.end"), greatest), sum_new_words)
