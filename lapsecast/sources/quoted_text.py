"""Parallel reads of large text files whose delimiters can appear inside quoted fields.

A task that starts in the middle of a file cannot know whether it starts inside quotes, so it computes its block's
running totals for both cases. The cumulative quote parity over one summary row per block then determines each
block's actual starting state and offsets. The text is read once and is not shuffled.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    lit,
    max_by,
    octet_length,
    replace,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from lapsecast.operators.joins import lookup_join
from lapsecast.sources.workspace import materialize


class QuoteAwareCounter(NamedTuple):
    """A text fragment's increment to a running total, depending on whether it starts outside or inside quotes."""

    outside: Column
    inside: Column


class TextWithTotals(NamedTuple):
    """Text fragments with inclusive running totals (``pieces``) and the final totals per file (``files``)."""

    pieces: DataFrame
    files: DataFrame


def compute_running_totals(
    text_df: DataFrame, quote_count: Column, counters: Mapping[str, QuoteAwareCounter]
) -> TextWithTotals:
    """Compute per-file running totals over the output of ``spark.read.text``.

    ``quote_count`` is the number of quotes in a fragment's ``value``. Each fragment gets ``_file``,
    ``_starts_quoted``, ``_ends_quoted``, ``_piece`` (its 1-based position in the file) and one column per counter.
    Each file gets the same columns as its last fragment, except ``_starts_quoted``.
    """
    counters = {"_piece": QuoteAwareCounter(lit(1), lit(1)), **counters}
    block_key = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
    }
    increments = (
        increment
        for state_increments in zip(*counters.values())
        for increment in state_increments
    )
    fragment_stats = array(
        *(
            stat.cast("bigint")
            for stat in (xxhash64(*block_key.values()), quote_count, *increments)
        )
    )
    staged_df = materialize(
        text_df.withColumns(
            {
                **block_key,
                "_in_block": _accumulate_by_block(fragment_stats, len(counters)),
            }
        )
    )

    preceding_blocks = (
        Window.partitionBy("_file")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quotes_before = col("_in_block")[0]
    quotes_after = col("_in_block")[1]
    totals_offset = 2 + (col("_quotes") % 2).cast("int") * len(counters)
    block_totals = {
        name: col("_in_block")[totals_offset + i] for i, name in enumerate(counters)
    }
    blocks_df = materialize(
        staged_df.groupBy(*block_key)
        .agg(max_by("_in_block", col("_in_block")[2]).alias("_in_block"))
        .withColumn("_quotes", zeroifnull(F.sum(quotes_after).over(preceding_blocks)))
        .withColumns(
            {
                name: zeroifnull(F.sum(total).over(preceding_blocks))
                for name, total in block_totals.items()
            }
        )
    )
    totals = {name: col(name) + total for name, total in block_totals.items()}
    totals["_ends_quoted"] = (col("_quotes") + quotes_after) % 2 == 1
    fragments_df = lookup_join(
        staged_df, blocks_df.drop("_in_block"), list(block_key), "inner"
    )
    fragments_df = fragments_df.withColumns(
        {**totals, "_starts_quoted": (col("_quotes") + quotes_before) % 2 == 1}
    )
    files_df = blocks_df.groupBy("_file").agg(
        *(max_by(total, "_block").alias(name) for name, total in totals.items())
    )
    return TextWithTotals(fragments_df.drop("_block", "_in_block", "_quotes"), files_df)


def concat_fragments(separator: str) -> Column:
    """Return an aggregate expression that concatenates fragments in file order."""
    return array_join(
        sort_array(collect_list(struct("_piece", "value")))["value"], separator
    )


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string column."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _accumulate_by_block(fragment_stats: Column, num_counters: int) -> Column:
    """Compute running totals within each block for both possible starting quote states.

    Each input array holds a fragment's block hash, quote count and counter increments. Each output array holds
    the block's cumulative quote count before and after the fragment, followed by both sets of totals.
    """

    @arrow_udf("array<bigint>")
    def accumulate_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_block, width = None, 2 + 2 * num_counters
        for batch in filter(len, batches):
            fragments = batch.flatten().to_numpy().reshape(-1, width)
            results = []
            for block_rows in np.split(
                fragments, np.flatnonzero(np.diff(fragments[:, 0])) + 1
            ):
                if block_rows[0, 0] != current_block:
                    current_block = block_rows[0, 0]
                    last_totals = np.zeros(width, np.int64)
                quotes_after = last_totals[1] + np.cumsum(block_rows[:, 1])
                quotes_before = quotes_after - block_rows[:, 1]
                increments = block_rows[:, 2:]
                increments = np.where(
                    quotes_before[:, None] % 2,
                    np.roll(increments, num_counters, axis=1),
                    increments,
                )
                results.append(
                    np.column_stack(
                        [
                            quotes_before,
                            quotes_after,
                            last_totals[2:] + np.cumsum(increments, axis=0),
                        ]
                    )
                )
                last_totals = results[-1][-1]
            yield pa.ListArray.from_arrays(
                np.arange(0, fragments.size + 1, width, np.int32),
                np.vstack(results).ravel(),
            )

    # Each result depends on the preceding rows, so the optimizer must not move the UDF call.
    return accumulate_totals.asNondeterministic()(fragment_stats)
