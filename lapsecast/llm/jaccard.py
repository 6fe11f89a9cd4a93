"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

Incidence matrix rows are grouped into *families* of similar texts, and each family is split into blocks of
bounded size. A *tile* of the product is one pair of blocks. Prefix and length filtering send each row only to
the tiles where it could have a match, called a *link*. Each tile is multiplied in a single task, which keeps
the pairs that meet the threshold and emits a spanning forest and link counts instead of the full list of pairs.
Exact duplicates share a single matrix row.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from lapsecast.functions.numbers import integer_divide
from lapsecast.llm.batches import frees_memory
from lapsecast.llm.corpus import digest, document_key, text_or_empty
from lapsecast.llm.hot_keys import skew_aware_join
from lapsecast.llm.incidence import build_incidence_rows
from lapsecast.llm.overlap import least_connected, overlap_counts
from lapsecast.operators.components import connected_components
from lapsecast.operators.joins import salted_lookup_join
from lapsecast.sources.workspace import materialize, temporary_tables

# Graph node ID for a distinct text. The field order sorts nodes by their minimum doc_id, with nulls last.
_NODE_SCHEMA = "struct<no_id: boolean, doc_id: bigint, text_key: binary>"


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``ngram``
    words forms a single shingle. Null texts and texts without words have an empty set and never match. Each block
    holds about ``block_entries`` shingles and at most about ``sqrt(block_entries)`` rows.
    """

    ngram: int = 5
    threshold: float = 0.8
    block_entries: int = 1_000_000

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Assign each document to a connected component of the similarity graph.

        Returns ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``)
        and ``is_first``, which flags the component's representative. ``count_links`` adds ``n_links``, which
        requires comparing all near-duplicates pairwise. Without it, texts already known to be connected are
        not compared again, so the cost stays linear even for very large groups of near-duplicates.

        The output has one row per input row, and repeated rows count as duplicates of each other. Matching is
        based on text, so equal IDs do not create a link. ``component_id`` is null only if every ID in the
        component is null. Long texts are never truncated, and empty input produces no rows. Only ``doc_id``
        and ``text`` are read.
        """
        with temporary_tables(docs.sparkSession) as persist_result:
            doc_keys, distinct_texts, matrix_rows = self._matrix(docs)
            precomputed_edges = None
            if not count_links:
                matrix_rows, precomputed_edges = self._settle_large_families(
                    matrix_rows
                )
            forest = materialize(
                self._forest(self._tiles(matrix_rows, self._partners(matrix_rows)))
            )
            edges = forest.select("node", "root")
            roots = connected_components(
                (edges.union(precomputed_edges) if precomputed_edges else edges).toDF(
                    "a", "b"
                )
            )
            degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
            text_components = distinct_texts.join(roots, "node", "left").join(
                degrees, "node", "left"
            )

            has_words = col("size") > 0
            root = when(has_words, coalesce("root", "node")).otherwise(_node_struct())
            n_links = when(
                has_words, coalesce("links", lit(0)) + col("copies") - 1
            ).otherwise(0)
            return persist_result(
                salted_lookup_join(
                    doc_keys, text_components, ["text_key"], ["doc_key"]
                ).select(
                    "doc_id",
                    "doc_key",
                    col("size").alias("n_shingles"),
                    root.doc_id.alias("component_id"),
                    (root == _node_struct()).alias("is_first"),
                    *([n_links.alias("n_links")] if count_links else []),
                )
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for every matching pair of distinct texts.

        Each text is identified by its minimum ``doc_id``.
        """
        threshold = self._ratio

        @frees_memory
        def compute_tile_pairs(tile: pa.Table) -> pa.Table:
            tile, src, dst, overlaps = _find_similar_pairs(tile, threshold)
            ids = tile["node"].combine_chunks().field("doc_id")
            sizes = tile["size"].to_numpy()
            id_columns = {
                "left_id": ids.take(np.minimum(src, dst)),
                "right_id": ids.take(np.maximum(src, dst)),
            }
            return pa.table(
                {
                    **id_columns,
                    "similarity": overlaps / (sizes[src] + sizes[dst] - overlaps),
                }
            )

        with temporary_tables(docs.sparkSession) as persist_result:
            _, _, matrix_rows = self._matrix(docs)
            tiles = self._tiles(matrix_rows, self._partners(matrix_rows)).groupBy(
                "tile"
            )
            return persist_result(
                tiles.applyInArrow(
                    compute_tile_pairs,
                    "left_id bigint, right_id bigint, similarity double",
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ID in each component, with all its columns. Repeated rows are kept once."""
        duplicate_keys = (
            self.components(docs, count_links=False)
            .where(~col("is_first"))
            .select("doc_key")
            .distinct()
        )
        keyed_docs = docs.select(document_key(), struct("*").alias("row"))
        dedup_window = Window.partitionBy("doc_key").orderBy(
            to_json(col("row").dropFields("text"))
        )
        unique_docs = keyed_docs.withColumn(
            "turn", row_number().over(dedup_window)
        ).where(col("turn") == 1)
        return unique_docs.join(duplicate_keys, "doc_key", "anti").select("row.*")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _matrix(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the keys of all input rows, the distinct texts, and the matrix rows of texts that could match."""
        text_metadata = digest(text_or_empty()).alias("text_key"), octet_length(
            "text"
        ).alias("bytes")
        doc_keys = materialize(
            docs.select(col("doc_id").cast("bigint"), document_key(), *text_metadata)
        )
        matrix = materialize(
            build_incidence_rows(
                docs,
                doc_keys.agg(F.sum("bytes")).first()[0] or 0,
                self.ngram,
                self._ratio,
            )
        )
        text_counts = doc_keys.groupBy("text_key").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        nodes = text_counts.select("text_key", _node_struct().alias("node"), "copies")
        distinct_texts = nodes.join(matrix.select("text_key", "size"), "text_key")
        matrix_rows = materialize(
            matrix.where(col("prefix") > 0).join(nodes, "text_key")
        )
        return (
            doc_keys,
            distinct_texts,
            matrix_rows.withColumn("is_settled", lit(False)),
        )

    def _blocks_needed(self) -> Column:
        weight = greatest(size("shingles"), lit(round(self.block_entries**0.5)))
        return least(count("*"), ceil(F.sum(weight) / self.block_entries)).alias(
            "blocks"
        )

    def _partners(self, matrix_rows: DataFrame) -> DataFrame:
        """Find the candidate families for each text using prefix and positional filtering.

        Two texts can match only if their prefixes share a shingle and both have enough shingles left from that
        position to reach the overlap their sizes require. Each position therefore has a ``reach``: the size of
        the largest set it can still match.
        """
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        prefix_shingles = posexplode(
            F.slice("shingles", 1, col("prefix").cast("int"))
        ).alias("place", "shingle")
        probes = matrix_rows.select(
            "text_key",
            "size",
            "family",
            "is_settled",
            size("shingles").alias("shared"),
            prefix_shingles,
        )
        remaining = (col("shared") - col("place")).cast("bigint")
        probes = probes.withColumn(
            "reach",
            integer_divide(remaining * (numerator + denominator), numerator)
            - col("size"),
        )
        inverted_index = probes.groupBy("shingle", col("family").alias("partner")).agg(
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            count("*").alias("count"),
        )
        is_size_compatible = (col("smallest") <= col("reach")) & (
            col("size") <= col("farthest")
        )
        is_already_connected = col("is_settled") & (col("family") == col("partner"))
        candidates = skew_aware_join(
            probes, inverted_index, "shingle", spread_by="text_key"
        ).where(is_size_compatible & ~is_already_connected)
        return candidates.select("text_key", "partner").distinct()

    def _tiles(
        self,
        matrix_rows: DataFrame,
        candidates: DataFrame,
        neighbors_only: bool = False,
    ) -> DataFrame:
        """Replicate each row to the tiles that pair its block with each block of its candidate families.

        With ``neighbors_only``, only blocks with the same or an adjacent index are paired.
        """
        block_counts = materialize(
            matrix_rows.groupBy("family")
            .agg(self._blocks_needed())
            .where(col("blocks") > 1)
        )
        blocked_rows = salted_lookup_join(
            matrix_rows, block_counts, ["family"], ["text_key"]
        )
        partner_block_counts = block_counts.toDF("partner", "partner_blocks")
        partner_rows = matrix_rows.withColumnRenamed("family", "partner")
        candidate_blocks = salted_lookup_join(
            candidates,
            partner_block_counts,
            ["partner"],
            ["text_key"],
            like=partner_rows,
        )
        blocked_rows = blocked_rows.join(candidate_blocks, "text_key").fillna(
            1, ["blocks", "partner_blocks"]
        )
        block = pmod(xxhash64("text_key"), col("blocks"))
        first_block = lit(0)
        last_block = col("partner_blocks") - 1
        if neighbors_only:
            first_block = greatest(first_block, block - 1)
            last_block = least(last_block, block + 1)
        block_key = array("family", block)
        partner_key = array("partner", "partner_block")
        return blocked_rows.withColumn(
            "partner_block", explode(sequence(first_block, last_block))
        ).select(
            concat(
                least(block_key, partner_key), greatest(block_key, partner_key)
            ).alias("tile"),
            (block_key <= partner_key).alias("is_left"),
            (block_key >= partner_key).alias("is_right"),
            "node",
            "copies",
            "size",
            "shingles",
        )

    def _settle_large_families(
        self, matrix_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Pre-cluster large families by comparing adjacent blocks, making each large component its own family.

        Returns the regrouped rows and the edges found, or the original rows and ``None`` if no family is large.
        """
        large_families = materialize(
            matrix_rows.groupBy("family")
            .agg(self._blocks_needed())
            .where(col("blocks") > 2)
        )
        if large_families.isEmpty():
            return matrix_rows, None
        large_family_rows = salted_lookup_join(
            matrix_rows, large_families, ["family"], ["text_key"], "semi"
        )
        candidates = large_family_rows.select(
            "text_key", col("family").alias("partner")
        )
        forest = self._forest(self._tiles(matrix_rows, candidates, neighbors_only=True))
        edges = connected_components(forest.select("node", "root").toDF("a", "b"))
        rows_with_root = matrix_rows.join(edges, "node", "left").withColumn(
            "root", xxhash64(coalesce("root", "node"))
        )
        large_components = materialize(
            rows_with_root.groupBy("root")
            .agg(self._blocks_needed())
            .where(col("blocks") > 1)
        )
        is_settled = col("blocks").isNotNull()
        updated_columns = {
            "family": when(is_settled, col("root")).otherwise(col("family")),
            "is_settled": is_settled,
        }
        regrouped_rows = salted_lookup_join(
            rows_with_root, large_components, ["root"], ["text_key"]
        ).withColumns(updated_columns)
        return materialize(regrouped_rows.select(*matrix_rows.columns)), edges

    def _forest(self, tiles: DataFrame) -> DataFrame:
        """For each linked text in each tile, return its local component's minimum node and its linked document count."""
        threshold = self._ratio

        @frees_memory
        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            tile, src, dst, _ = _find_similar_pairs(tile, threshold)
            doc_counts = tile["copies"].to_numpy()
            nodes = tile["node"]
            link_counts = np.bincount(src, doc_counts[dst], len(tile)) + np.bincount(
                dst, doc_counts[src], len(tile)
            )
            roots = nodes.take(least_connected(src, dst, len(tile)))
            return pa.table(
                {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
            ).filter(link_counts > 0)

        return tiles.groupBy("tile").applyInArrow(
            build_spanning_forest,
            f"node {_NODE_SCHEMA}, root {_NODE_SCHEMA}, links bigint",
        )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by ``doc_id``, plus the two row indices and the overlap of each matching pair."""
    tile = tile.take(pc.sort_indices(tile["node"].combine_chunks().field("doc_id")))
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = tile["size"].to_numpy()
    overlaps = overlap_counts(shingles.take(left), shingles.take(right))
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_match = overlaps * (numerator + denominator) >= np.add.outer(
        sizes[left] * numerator, sizes[right] * numerator
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    return tile, left[left_idx], right[right_idx], overlaps[left_idx, right_idx]


def _node_struct() -> Column:
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
