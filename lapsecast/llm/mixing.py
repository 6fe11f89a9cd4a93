"""Mix sources according to target weights, producing shards that are each representative of the full mix.

Each source's documents are shuffled with a seed and split into blocks of roughly equal size. The source's
target determines an exact block quota. Quotas are split recursively down a binary tree over the output
shards: each node assigns a multivariate hypergeometric sample to its left child and the remainder to its
right child. This is equivalent to shuffling all blocks globally and partitioning them, and preserves the
quotas exactly. Each shard then maps its draws to blocks through a permutation, so no two shards get the same
copy of a block, and shuffles its own rows. Planning uses only sizes and keys; text is joined in at the end.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    format_string,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from lapsecast.llm.corpus import digest, text_or_empty
from lapsecast.llm.expressions import NON_SPACE_PATTERN
from lapsecast.operators.joins import lookup_join, salted_lookup_join, with_group_stats
from lapsecast.operators.ranking import with_rank, with_running_totals
from lapsecast.session import get_shuffle_partitions
from lapsecast.sources.tables import create_small_table
from lapsecast.sources.workspace import materialize, temporary_tables

# A prime larger than any block count, so multiplying by it modulo the count permutes the block indices.
_STRIDE = 2**61 - 1
_LEVELS_PER_SHUFFLE = 8
_NODES_SCHEMA = "low int, high int, source_no int, first_draw bigint, draws bigint"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. All sizes are word counts.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list cycled over the
    sources in code point order, nulls last. The total budget is ``scale`` times the corpus size. Each source is
    capped at ``max_epochs`` times its size, and any shortfall is redistributed to the other sources by weight.
    A source deviates from its target by at most half a document, or half a word with ``cut_last``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 1.0
    cut_last: bool = False
    seed: int = 0
    block_words: int = 4096
    shard_words: int = 4_000_000

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.scale, self.max_epochs) < 0
            or min(self.block_words, self.shard_words) < 1
        ):
            raise ValueError(
                "a recipe needs weights, no negative numbers, and blocks and shards of at least one word"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: all input ``rows``, and ``placements`` with one row per document copy assigned to a shard."""

    rows: DataFrame
    placements: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source`` and ``shards``."""
        placements_by_doc = self.placements.groupBy("source_no", "offset", "size")
        sampled_df = placements_by_doc.agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return lookup_join(
            self.rows, sampled_df, ["source_no", "offset", "size"]
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("shards", array()).alias("shards"),
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how many words of each document go to each shard. The plan depends only on the rows and the config.

    A row's size is its word count, splitting on ASCII whitespace. A null source is treated as a separate source.
    Null and empty texts have size 0 and are never sampled. Long texts are counted in full. Duplicates and rows
    with a null id are included; other columns are used only to distinguish rows. Empty input yields an empty mix.
    """
    size = (
        regexp_count(text_or_empty(), lit(NON_SPACE_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes_df = materialize(
        docs.select(
            "doc_id", "source", size, _row_key(), spark_partition_id().alias("origin")
        )
    )
    sources_df = materialize(
        compute_source_targets(
            doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            config,
        )
    )
    total_words = sources_df.agg(F.sum("quota")).first()[0] or 0
    block_words = config.block_words
    num_shards = max(1, math.ceil(total_words / config.shard_words))

    hashed_df = doc_sizes_df.withColumn("luck", xxhash64(lit(config.seed), "row_key"))
    ordered_df = with_running_totals(
        hashed_df, ["source"], ["luck", "row_key", "origin"], ["size"]
    )
    offset = (col("running_size") - col("size")).alias("offset")
    ordered_df = ordered_df.select("doc_id", "source", "size", "row_key", offset)
    rows_df = materialize(
        lookup_join(ordered_df, sources_df, ["source"], null_safe=True)
    )

    # A document belongs to the block containing its first word. A source's final epoch stops at its offset limit.
    doc_blocks_df = rows_df.where(col("size") > 0).withColumn(
        "block", expr(f"offset div {block_words}")
    )
    copies_df = doc_blocks_df.join(
        _assign_blocks_to_shards(sources_df, block_words, num_shards, config.seed),
        ["source_no", "block"],
    )
    words_in_limit = least("size", col("limit") - col("offset"))
    sampled_words = (
        words_in_limit
        if config.cut_last
        else when(2 * words_in_limit > col("size"), col("size"))
    )
    sort_key = xxhash64(lit(config.seed), "source_no", "offset", "epoch").alias("order")
    placements_df = copies_df.select(
        "shard",
        sort_key,
        "row_key",
        "source_no",
        "offset",
        "size",
        sampled_words.alias("words"),
    )
    return MixPlan(rows_df, placements_df.where(col("words") > 0), num_shards)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix` with all their columns, as one shuffled partition per shard.

    With ``cut_last``, each source's one partially sampled copy has its ``text`` truncated after the last sampled word.
    Edge cases are handled as in :func:`plan_mix`, and empty input returns no rows.
    """
    with temporary_tables(docs.sparkSession) as retain:
        plan = plan_mix(docs, config)
        placements_df = retain(
            plan.placements.selectExpr(
                "shard", "order", "row_key", "nullif(words, size) AS cut_after"
            )
        )
        has_duplicates = (
            not plan.rows.groupBy("row_key").count().where(col("count") > 1).isEmpty()
        )
    keyed_df = docs.select(_row_key(), struct("*").alias("row"))
    if has_duplicates:
        joined_df = salted_lookup_join(
            placements_df,
            keyed_df.dropDuplicates(["row_key"]),
            ["row_key"],
            ["order"],
            "inner",
        )
    else:
        joined_df = placements_df.join(keyed_df, "row_key")
    truncated_text = regexp_extract_all(
        "row.text", format_string(r"\A(?:\s*+\S++){%d}+", "cut_after"), 0
    )[0]
    text = when(col("cut_after").isNull(), col("row.text")).otherwise(truncated_text)
    joined_df = joined_df.withColumn("row", col("row").withField("text", text))
    return (
        joined_df.repartitionById(plan.shards, "shard")
        .sortWithinPartitions("order")
        .select("row.*")
    )


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_no``, ``target`` and an integer word ``quota``, given one row per ``source`` with its ``source_size``."""
    sizes_df = with_rank(sizes_df, [], [asc_nulls_last("source")]).withColumn(
        "source_no", (col("rank") - 1).cast("int")
    )
    if isinstance(config.weights, Mapping):
        weight_rows = (
            {"source": source, "weight": float(weight)}
            for source, weight in config.weights.items()
        )
        weights_df = create_small_table(
            sizes_df.sparkSession, weight_rows, "source string, weight double"
        )
        weighted_df = lookup_join(
            sizes_df, weights_df, ["source"], null_safe=True
        ).fillna({"weight": 0.0})
    else:
        weight_array = lit([float(weight) for weight in config.weights])
        weighted_df = sizes_df.withColumn(
            "weight", weight_array[col("source_no") % len(config.weights)]
        )

    # Water-filling: sources reach their caps in order of cap / weight. For each source, compute the words per unit
    # of weight that the rest would get if all earlier sources were capped. The actual level is the maximum of these.
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(config.max_epochs)).otherwise(0.0)
    capped_df = weighted_df.withColumn("cap", cap)
    saturation_order = [try_divide(cap, weight), "source_no"]
    ordered_df = with_running_totals(
        capped_df, [], saturation_order, ["cap", "weight", "source_size"]
    )
    remaining_budget = col("total_source_size") * float(config.scale) - (
        col("running_cap") - cap
    )
    remaining_weight = when(
        weight > 0, col("total_weight") - col("running_weight") + weight
    )
    levels_df = with_group_stats(
        ordered_df, [], level=F.max(try_divide(remaining_budget, remaining_weight))
    )
    targets_df = levels_df.withColumn("target", least(cap, weight * col("level")))
    quota = least(F.round("target"), floor(cap)).cast("bigint").alias("quota")
    return targets_df.select("source", "source_no", "source_size", "target", quota)


def split_quotas(quotas_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s ``draws`` across equal-sized shards, as contiguous ranges starting at ``first_draw``.

    Each task expands a few tree levels below one node. The RNG is seeded by the node's shard range, so
    subtrees are independent and task retries are deterministic.
    """

    def expand_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("source_no")
        arrays = (
            node[name].to_numpy() for name in ("source_no", "first_draw", "draws")
        )
        low = node["low"][0].as_py()
        high = node["high"][0].as_py()
        return pa.concat_tables(
            _split_draws_recursively(low, high, *arrays, _LEVELS_PER_SHUFFLE, seed)
        ).cast(node.schema)

    root_bounds = lit(0).alias("low"), lit(num_shards).alias("high")
    nodes_df = quotas_df.select(
        *root_bounds, "source_no", lit(0).cast("bigint").alias("first_draw"), "draws"
    )
    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_SHUFFLE):
        nodes_df = nodes_df.groupBy("low").applyInArrow(expand_node, _NODES_SCHEMA)
    return nodes_df.select(
        col("low").alias("shard"), "source_no", "first_draw", "draws"
    ).where(col("draws") > 0)


def draw_without_replacement(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items from ``counts`` and return the number drawn per category. Supports 64-bit counts.

    Bernoulli sampling gives a uniform subset of roughly the right size. If it is too large, sampling continues
    within it; otherwise it is accepted and sampling continues on the remainder. The result follows the
    multivariate hypergeometric distribution exactly.
    """
    sampled = np.zeros_like(counts)
    while sample_size:
        subset = rng.binomial(counts, sample_size / counts.sum())
        if subset.sum() > sample_size:
            counts = subset
        else:
            sampled = sampled + subset
            counts = counts - subset
            sample_size = sample_size - subset.sum()
    return sampled


def _split_draws_recursively(
    low: int,
    high: int,
    source_ids: np.ndarray,
    first_draws: np.ndarray,
    draws: np.ndarray,
    levels: int,
    seed: int,
) -> Iterator[pa.Table]:
    source_ids, first_draws, draws = (
        values[draws > 0] for values in (source_ids, first_draws, draws)
    )
    if levels == 0 or high - low == 1 or not len(draws):
        bounds = {"low": np.full(len(draws), low), "high": np.full(len(draws), high)}
        yield pa.table(
            {
                **bounds,
                "source_no": source_ids,
                "first_draw": first_draws,
                "draws": draws,
            }
        )
        return
    middle = (low + high) // 2
    left_total = int(draws.sum()) * (middle - low) // (high - low)
    left_draws = draw_without_replacement(
        draws, left_total, np.random.default_rng([seed, low, high])
    )
    yield from _split_draws_recursively(
        low, middle, source_ids, first_draws, left_draws, levels - 1, seed
    )
    yield from _split_draws_recursively(
        middle,
        high,
        source_ids,
        first_draws + left_draws,
        draws - left_draws,
        levels - 1,
        seed,
    )


def _assign_blocks_to_shards(
    sources_df: DataFrame, block_words: int, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for each source, ``epoch`` and ``block``, along with that epoch's offset ``limit``."""
    epochs_df = sources_df.where(col("quota") > 0).selectExpr(
        "source_no",
        "source_size",
        "quota div source_size AS full_epochs",
        "quota % source_size AS rest",
        f"(source_size + {block_words - 1}) div {block_words} AS blocks",
        f"(quota % source_size + {block_words - 1}) div {block_words} AS rest_blocks",
    )
    draw_ranges_df = split_quotas(
        epochs_df.selectExpr(
            "source_no", "full_epochs * blocks + rest_blocks AS draws"
        ),
        num_shards,
        seed,
    )
    draw_indices = sequence("first_draw", col("first_draw") + col("draws") - 1)
    draws_df = draw_ranges_df.join(epochs_df, "source_no").repartition(
        get_shuffle_partitions(sources_df.sparkSession), "shard"
    )
    draws_df = draws_df.withColumn("draw", explode(draw_indices))
    epoch = expr("draw div blocks")
    is_full_epoch = epoch < col("full_epochs")
    num_blocks = when(is_full_epoch, col("blocks")).otherwise(col("rest_blocks"))
    strided_index = (col("draw") % col("blocks")).cast("decimal(18)") * lit(
        _STRIDE
    ).cast("decimal(19)")
    block = pmod(
        (strided_index % num_blocks).cast("bigint")
        + F.hash(lit(seed), "source_no", epoch),
        num_blocks,
    )
    limit = when(is_full_epoch, col("source_size")).otherwise(col("rest"))
    return draws_df.select(
        "source_no",
        block.alias("block"),
        epoch.alias("epoch"),
        "shard",
        limit.alias("limit"),
    )


def _row_key() -> Column:
    metadata_json = to_json(struct("*").withField("text", col("text").isNull()))
    return digest(concat(metadata_json, text_or_empty())).alias("row_key")
