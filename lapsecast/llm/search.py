"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own documents into size-bounded shards, so building the index requires no
shuffle. Queries are packed into blocks with the same layout, plus the corpus-wide document frequency
of their terms. Each block is run against each shard with block-max WAND. All shards score with the
same statistics, so merging the per-shard top-k lists gives the exact global top-k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from lapsecast.llm.batches import to_list_array, rebatch_by_text_size, frees_memory
from lapsecast.llm.corpus import text_or_empty
from lapsecast.llm.wand import (
    BM25,
    MAX_QUERY_ROWS,
    MAX_SHARD_ROWS,
    NULL_ID_SENTINEL,
    POSTINGS_SCHEMA,
    SCORE_UNIT,
    Postings,
    TopK,
)
from lapsecast.sources.outputs import (
    new_version,
    read_files,
    require_current_version,
    write_files,
)
from lapsecast.sources.workspace import materialize, temporary_tables

SHARD_BYTES = 16 << 20
# Maximum number of top-k lists that one task merges per query.
_FAN_IN = 1024
# Each row holds an entire shard, so row groups must be flushed after one or two rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
_QUERY_KEYS = ("block", "number", "query_id")
_TOP_K_SCHEMA = "block bigint, number bigint, query_id bigint, hits array<struct<loss: double, doc_id: bigint>>"


@dataclass(frozen=True)
class SearchIndex:
    """Persisted shards of posting lists. Text is split on ASCII punctuation and whitespace, and A-Z is lowercased."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        cluster_by: str | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> "SearchIndex":
        """Index the full text of each document, writing to ``path`` if given or to an intermediate table otherwise.

        ``cluster_by`` names a column that correlates with vocabulary, such as language.
        Clustering on it lets searches skip more blocks and does not affect the results.
        """
        cluster = F.hash(cluster_by) if cluster_by else lit(0)
        shards = _build_inverted_index(
            docs, col("doc_id"), cluster, shard_bytes, MAX_SHARD_ROWS
        )
        if path is None:
            return cls(materialize(shards, options=_LARGE_ROW_PARQUET_OPTIONS))
        with new_version(docs.sparkSession, path) as version_dir:
            return cls(
                write_files(shards, version_dir, options=_LARGE_ROW_PARQUET_OPTIONS)
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Open the latest version of the index at ``path``."""
        return cls(read_files(spark, require_current_version(spark, path)))

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        Only ``query_id`` and ``text`` are read from ``queries``. Query terms are deduplicated, and documents
        that match no term are never returned. Ties are broken by ascending id, nulls last. Duplicate queries
        and documents are treated as separate rows. Null and empty texts have no terms but still count toward
        the corpus statistics.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        shard_length = aggregate(
            "lengths", lit(0).cast("bigint"), lambda acc, length: acc + length
        )
        n_shards, n_docs, total_length = self.shards.agg(
            count("*"), F.sum(size("ids")), F.sum(shard_length)
        ).first()
        bm25 = BM25(n_docs or 0, total_length / n_docs if total_length else 1.0, k1, b)

        @frees_memory
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_id, top_k = None, None
            for query_block, shard in (
                pair
                for batch in batches
                for pair in zip(batch["asked"], batch["shard"])
            ):
                if query_block["block"].as_py() != block_id:
                    yield from _top_k_to_batches(block_id, top_k)
                    block_id = query_block["block"].as_py()
                    top_k = TopK(
                        Postings.from_row(query_block),
                        query_block["frequencies"].values.to_numpy(),
                        k,
                        bm25,
                    )
                top_k.search(Postings.from_row(shard))
            yield from _top_k_to_batches(block_id, top_k)

        with temporary_tables(queries.sparkSession) as materialize_result:
            blocks = self._query_blocks(queries).select(struct("*").alias("asked"))
            # Cartesian join: each task reads its blocks and shards from files, so neither side is shuffled or broadcast.
            block_shard_pairs = blocks.hint("shuffle_replicate_nl").join(
                self.shards.select(struct("*").alias("shard"))
            )
            partial_hits = block_shard_pairs.mapInArrow(search_partition, _TOP_K_SCHEMA)
            merged_hits = F.slice(
                sort_array(flatten(collect_list("hits"))), 1, k
            ).alias("hits")
            while (n_shards := math.ceil(n_shards / _FAN_IN)) > 1:
                partial_hits = partial_hits.groupBy(
                    *_QUERY_KEYS, pmod(F.hash("hits"), lit(n_shards))
                ).agg(merged_hits)
            hits = (
                partial_hits.groupBy(*_QUERY_KEYS)
                .agg(merged_hits)
                .select("query_id", posexplode("hits").alias("at", "hit"))
            )
            return materialize_result(
                hits.select(
                    nullif("query_id", lit(NULL_ID_SENTINEL)).alias("query_id"),
                    (col("at") + 1).alias("rank"),
                    nullif("hit.doc_id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
                    (-col("hit.loss")).alias("score"),
                )
            )

    def _query_blocks(self, queries: DataFrame) -> DataFrame:
        """Index the queries into numbered blocks and attach the corpus document ``frequencies`` of their terms."""
        texts = materialize(queries.select("query_id", text_or_empty()))
        row_bytes = greatest(octet_length("text"), lit(SHARD_BYTES // MAX_QUERY_ROWS))
        total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1
        repartitioned = texts.repartition(math.ceil(1.1 * total_bytes / SHARD_BYTES))
        blocks = _build_inverted_index(
            repartitioned, col("query_id"), lit(0), SHARD_BYTES, MAX_QUERY_ROWS
        )
        blocks = blocks.withColumns(
            {"block": monotonically_increasing_id(), "counts": lit(b"")}
        )
        blocks = materialize(blocks, options=_LARGE_ROW_PARQUET_OPTIONS)

        posting_sizes = self.shards.select(inline(arrays_zip("terms", "sizes"))).toDF(
            "term", "size"
        )
        doc_freqs = posting_sizes.groupBy("term").agg(F.sum("size").alias("frequency"))
        query_terms = (
            blocks.select("block", explode("terms").alias("term"))
            .join(doc_freqs, "term", "left")
            .fillna(0)
        )
        freqs_in_term_order = sort_array(
            collect_list(struct("term", "frequency"))
        ).frequency
        blocks_with_freqs = blocks.join(
            query_terms.groupBy("block").agg(freqs_in_term_order.alias("frequencies")),
            "block",
        )
        return materialize(blocks_with_freqs, options=_LARGE_ROW_PARQUET_OPTIONS)


def _build_inverted_index(
    rows: DataFrame, row_id: Column, cluster: Column, max_bytes: int, max_rows: int
) -> DataFrame:
    @frees_memory
    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(
            batches, max_bytes, math.ceil(max_bytes / max_rows)
        ):
            yield Postings.invert(batch).to_row()

    projected = rows.select(
        row_id.cast("bigint").alias("id"), text_or_empty(), cluster.alias("cluster")
    )
    return projected.mapInArrow(build_postings, POSTINGS_SCHEMA)


def _top_k_to_batches(block: int | None, best: TopK | None) -> Iterator[pa.RecordBatch]:
    if best is not None:
        is_hit = best.scores > 0
        query_indices = np.arange(len(best.scores))
        hits = pa.StructArray.from_arrays(
            [-SCORE_UNIT * best.scores[is_hit], best.ids[is_hit]], ["loss", "doc_id"]
        )
        keys = dict(
            zip(
                _QUERY_KEYS,
                (np.full(len(query_indices), block), query_indices, best.queries.ids),
            )
        )
        yield pa.record_batch(
            {**keys, "hits": to_list_array(hits, is_hit.sum(axis=1))}
        ).filter(is_hit.any(axis=1))
