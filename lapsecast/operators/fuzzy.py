"""Fuzzy matching of names against a reference list. Both matchers compare full names and find the exact best match."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from lapsecast.functions.numbers import integer_divide
from lapsecast.operators.character_index import (
    ENTRIES_PER_BLOCK,
    MATCH_SCHEMA,
    NAMES_PER_TASK,
    CharacterIndex,
    TokenOrder,
    min_similarity_above,
)
from lapsecast.operators.name_blocks import SEARCH_COUNTERS, EntryBlock
from lapsecast.session import get_shuffle_partitions


def best_ratio_matches(
    names: DataFrame,
    entries: DataFrame,
    above: float = 0.5,
    chunk_rows: tuple[int, int] = (NAMES_PER_TASK, ENTRIES_PER_BLOCK),
) -> DataFrame:
    """Match each distinct ``name`` to the ``entry`` with the highest Ratcliff/Obershelp ``similarity``.

    Ties go to the entry that sorts first, and names whose best similarity does not exceed ``above`` are dropped.
    ``chunk_rows`` is the maximum number of names and entries per call. The entries are broadcast if their count
    fits in one block; otherwise they are searched through a :class:`CharacterIndex`.
    """
    entries, names_per_task, entries_per_block = (
        entries.select("entry").distinct(),
        *chunk_rows,
    )
    if entries.count() > entries_per_block:
        matches = CharacterIndex.build(entries, above, entries_per_block).search(
            _repartition_across_cores(names), names_per_task
        )
    else:
        matches = _search_small_entry_list(
            _repartition_across_cores(names), entries, above
        )
    return matches.where(col("entry").isNotNull()).drop(*SEARCH_COUNTERS)


def best_edit_matches(
    names: DataFrame, entries: DataFrame, characters_per_edit: int = 5
) -> DataFrame:
    """Match each distinct ``name`` to the closest ``entry``, with 1 - edit distance / length as ``similarity``.

    A pair matches if it needs at most one edit per ``characters_per_edit`` of the longer string; unmatched
    names are dropped. An entry that allows k edits is split into k + 1 segments, so any matching name
    contains one segment unchanged and near its original position (Li et al., "Pass-Join", 2011).
    This reduces the search to an equi-join on segments, with no false negatives.
    """
    entry_length = length("entry")
    name_length = length("name")
    num_segments = integer_divide(entry_length, characters_per_edit - 1) + 1

    def get_segment_start(index: Column) -> Column:
        return integer_divide(index * entry_length, num_segments).cast("int")

    segment_index = col("_number")
    segments = (
        entries.select("entry")
        .distinct()
        .withColumn("_number", explode(sequence(lit(0), num_segments - 1)))
        .withColumn("_start", get_segment_start(segment_index))
        .withColumn(
            "_piece",
            substring(
                "entry",
                col("_start") + 1,
                get_segment_start(segment_index + 1) - col("_start"),
            ),
        )
        .withColumn("_entry_length", entry_length)
    )
    segment_lengths = segments.agg(collect_set(length("_piece"))).scalar()
    substrings = (
        _repartition_across_cores(names)
        .withColumns({"_name_length": name_length, "_lengths": segment_lengths})
        .withColumn("_offset", explode(sequence(lit(0), col("_name_length") - 1)))
        .withColumn("_length", explode("_lengths"))
        .where(col("_offset") + col("_length") <= col("_name_length"))
        .withColumn("_piece", substring("name", col("_offset") + 1, col("_length")))
    )
    max_length = greatest("_name_length", "_entry_length")
    max_edits = integer_divide(max_length, characters_per_edit).cast("int")
    shift = col("_offset") - col("_start")
    length_diff = col("_name_length") - col("_entry_length")
    # Position filter: some unchanged segment has at most segment_index edits before it and the remaining edits after it.
    is_valid_position = (F.abs(shift) <= segment_index) & (
        F.abs(length_diff - shift) <= max_edits - segment_index
    )
    edits_or_minus_one = call_function(
        "levenshtein", col("name"), col("entry"), max_edits
    )
    matches = (
        substrings.join(segments, "_piece")
        .withColumn("_edits", when(is_valid_position, edits_or_minus_one))
        .where(col("_edits") >= 0)
    )
    return _select_most_similar(
        matches.withColumn("similarity", 1 - col("_edits") / max_length), names.columns
    )


def _repartition_across_cores(names: DataFrame) -> DataFrame:
    """Repartition by name. Matching is CPU-heavy on little data, so size-based partitioning would leave most cores idle."""
    return names.repartition(get_shuffle_partitions(names.sparkSession), "name")


def _select_most_similar(candidates: DataFrame, columns: list[str]) -> DataFrame:
    best_match = F.min(
        struct((-col("similarity")).alias("order"), "entry", "similarity")
    ).alias("_best")
    return (
        candidates.groupBy(*columns)
        .agg(best_match)
        .select(*columns, "_best.entry", "_best.similarity")
    )


def _search_small_entry_list(
    names: DataFrame, entries: DataFrame, above: float
) -> DataFrame:
    token_order = TokenOrder.learn(entries)
    min_similarity = min_similarity_above(above)
    is_first_token = col("_place") == 0
    postings = token_order.prefixes(entries, "entry", min_similarity).where(
        is_first_token
    )
    columns = names.columns
    broadcast_postings = names.sparkSession.sparkContext.broadcast(postings.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = EntryBlock(broadcast_postings.value)
        for batch in batches:
            yield from block.best_for(
                pa.Table.from_batches([batch]), columns
            ).to_batches()

    probes = token_order.prefixes(
        names.distinct().withColumn("similarity", min_similarity),
        "name",
        min_similarity,
    )
    return probes.where(is_first_token).mapInArrow(
        search_batches, f"{names.schema.toNullable().toDDL()}, {MATCH_SCHEMA}"
    )
