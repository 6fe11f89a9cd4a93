"""An inverted index on character counts for finding the most similar entry in a list of any size.

A *token* is one occurrence of a character, such as the third "e". The number of shared tokens is an upper bound on
the matching characters of two strings. With tokens globally ordered rarest first, any pair that meets a similarity
threshold must share a token in their prefixes. This is the prefix filter of Chaudhuri et al. (2006), tightened by
positional filtering as in Xiao et al., "Top-k Set Similarity Joins" (2009). Only these prefixes are indexed and
probed, using an equi-join on the token, and the best match is never missed.

Each token's posting list is split into blocks of bounded size, so even a token present in every entry causes no
task skew. A name first probes the blocks of its rarest tokens. The best match found there shortens its prefix,
which reduces the number of blocks left to probe.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lapsecast.functions.arrays import evaluate_once
from lapsecast.functions.numbers import integer_divide
from lapsecast.operators.cogroups import cogroup_in_chunks
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.operators.name_blocks import SEARCH_COUNTERS, EntryBlock
from lapsecast.operators.ranking import with_rank
from lapsecast.sources.workspace import materialize

NAMES_PER_TASK = 10_000
ENTRIES_PER_BLOCK = 4_000
MATCH_SCHEMA = ", ".join(
    [
        "entry string",
        "similarity double",
        *(f"{name} bigint" for name in SEARCH_COUNTERS),
    ]
)

# The first search pass probes a name's rare tokens plus this many of its common tokens.
_SEED_TOKENS = 2
_MASK_BITS = 63
_BLOCK_KEY = ["_token", "_block"]


@dataclass(frozen=True)
class TokenOrder:
    """Global token ordering. ``common`` lists the top tokens by ascending frequency; all others rank as rarer."""

    common: Sequence[int]

    @classmethod
    def learn(cls, entries: DataFrame) -> "TokenOrder":
        """Build the ordering from token frequencies in the ``entry`` column."""
        counts = (
            _with_tokens(entries, "entry")
            .select(explode("_tokens").alias("token"))
            .groupBy("token")
            .count()
        )
        return cls(
            [
                row.token
                for row in reversed(
                    counts.orderBy(desc("count"), "token").take(_MASK_BITS)
                )
            ]
        )

    def prefixes(
        self, rows: DataFrame, text_column: str, min_similarity: Column
    ) -> DataFrame:
        """Explode to one row per ``_token`` that could be the first shared token in a match of ``min_similarity``.

        Common tokens have IDs from 0 and rare tokens have negative IDs. ``_place`` is the token's zero-based position,
        and ``_rare`` counts the rare tokens from that position on. ``_mask`` is a bitmask of the string's common
        tokens, and ``_earlier`` is a bitmask of those before this token.
        """
        common_tokens = lit(np.array(self.common, np.int64))
        one = lit(1).cast("bigint")

        def to_token_id(token: Column) -> Column:
            return (
                coalesce(nullif(array_position(common_tokens, token), lit(0)), -token)
                - 1
            )

        def to_mask_bit(token_id: Column) -> Column:
            return when(
                token_id >= 0, call_function("shiftleft", one, token_id.cast("int"))
            ).otherwise(0)

        sorted_ids = evaluate_once(sort_array(transform("_tokens", to_token_id)))
        tokenized = _with_tokens(rows, text_column).withColumn("_ids", sorted_ids)
        mask = aggregate(
            "_ids", one - 1, lambda acc, token_id: acc + to_mask_bit(token_id)
        )
        with_mask = tokenized.select(
            *rows.columns, "_ids", size("_ids").alias("_length"), mask.alias("_mask")
        )
        postings = with_mask.select(
            "*", posexplode("_ids").alias("_place", "_token")
        ).drop("_ids")
        suffix_length = col("_length") - col("_place")
        return postings.where(
            _ratio(suffix_length, col("_length") + suffix_length) >= min_similarity
        ).withColumns(
            {
                "_rare": greatest(suffix_length - bit_count("_mask"), lit(0)),
                "_earlier": col("_mask").bitwiseAND(
                    greatest(to_mask_bit(col("_token")), one) - 1
                ),
            }
        )


@dataclass(frozen=True)
class CharacterIndex:
    """Inverted index with materialized ``postings`` split into blocks and a ``directory`` of per-block bounds."""

    order: TokenOrder
    postings: DataFrame
    directory: DataFrame
    above: float
    block_entries: int

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        above: float = 0.5,
        block_entries: int = ENTRIES_PER_BLOCK,
    ) -> "CharacterIndex":
        """Index every distinct ``entry`` for matches whose similarity exceeds ``above``."""
        entries = materialize(entries.select("entry").distinct())
        order = TokenOrder.learn(entries)
        prefixes = order.prefixes(entries, "entry", min_similarity_above(above)).drop(
            "_earlier"
        )
        ranked = with_rank(prefixes, ["_token"], ["_place", "_length", "entry"])
        block_id = integer_divide(col("rank") - 1, block_entries).alias("_block")
        postings = materialize(ranked.select(*prefixes.columns, block_id))
        directory = postings.groupBy(*_BLOCK_KEY).agg(
            F.min("_length").alias("_shortest"),
            F.min("_place").alias("_first_place"),
            F.max(col("_length") - col("_place")).alias("_most_left"),
        )
        return cls(order, postings, materialize(directory), above, block_entries)

    def search(
        self, names: DataFrame, names_per_task: int = NAMES_PER_TASK
    ) -> DataFrame:
        """Return each distinct row with the best ``entry`` for its ``name``, the ``similarity`` and search counters.

        Ties go to the entry that sorts first. If no entry is similar enough, as with a null or empty name, both are
        null. ``postings_read`` counts postings that passed the prefix filter, possibly several per entry.
        ``pairs_tried`` counts pairs that also passed the bitmask overlap filter and needed a full string comparison.
        """
        columns = names.columns
        schema = f"{names.schema.toNullable().toDDL()}, {MATCH_SCHEMA}"

        def search_block(probes: pa.Table, postings: pa.Table) -> pa.Table:
            return EntryBlock(postings if len(probes) else postings[:0]).best_for(
                probes, columns
            )

        is_seed = bit_count("_earlier") < _SEED_TOKENS
        chunk_sizes = (names_per_task, self.block_entries)
        defaults = {
            "entry": lit(None),
            "similarity": min_similarity_above(self.above),
            **dict.fromkeys(SEARCH_COUNTERS, lit(0)),
        }
        best_matches = names.withColumns(defaults)
        for probe_filter in (is_seed, ~is_seed):
            probes = self.order.prefixes(
                best_matches.select(*columns, "similarity"), "name", col("similarity")
            )
            block_probes = self._visits(materialize(probes.where(probe_filter)))
            matches = cogroup_in_chunks(
                block_probes,
                self.postings,
                _BLOCK_KEY,
                search_block,
                schema,
                chunk_sizes,
            )
            best_matches = materialize(
                _select_best_match(matches.unionByName(best_matches), columns)
            )
        return best_matches.withColumn(
            "similarity", when(col("entry").isNotNull(), col("similarity"))
        )

    def _visits(self, probes: DataFrame) -> DataFrame:
        """Join each probe to its token's blocks, pruning those that cannot reach its current best similarity."""
        max_overlap = least(col("_length") - col("_place"), col("_most_left"))
        upper_bound = _ratio(
            max_overlap,
            col("_length") + greatest("_shortest", max_overlap + col("_first_place")),
        )
        blocks = salted_lookup_join(
            probes, self.directory, ["_token"], ["name"], "inner"
        )
        return blocks.where(upper_bound >= col("similarity")).select(
            *probes.columns, "_block"
        )


def min_similarity_above(above: float) -> Column:
    """Return the smallest float greater than ``above`` as a literal column."""
    if above < 0:
        raise ValueError(
            "texts without a common character cannot be matched, so the limit is at least 0"
        )
    return lit(math.nextafter(above, math.inf))


def _ratio(overlap: Column, total_length: Column) -> Column:
    return 2.0 * overlap / total_length


def _with_tokens(rows: DataFrame, text_column: str) -> DataFrame:
    """Keep rows with non-empty text and add ``_tokens``: each code point with its occurrence index in the high bits."""

    def encode_token(code_point: Column, index: Column) -> Column:
        return code_point + shiftleft(
            index + 1 - array_position("_codes", code_point), 21
        )

    code_points = evaluate_once(
        sort_array(
            transform(split(text_column, ""), lambda character: F.ascii(character))
        )
    )
    encoded = rows.where(col(text_column) != "").withColumn("_codes", code_points)
    return encoded.withColumn("_tokens", transform("_codes", encode_token)).drop(
        "_codes"
    )


def _select_best_match(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    sort_key = struct(-col("similarity"), col("entry").isNull(), "entry")
    aggregates = F.max("similarity").alias("similarity"), *(
        F.sum(name).alias(name) for name in SEARCH_COUNTERS
    )
    return matches.groupBy(*columns).agg(
        F.min(sort_key)["entry"].alias("entry"), *aggregates
    )
