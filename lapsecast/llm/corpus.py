"""Corpus table schemas and helpers for identifying documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, substring, unhex

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`, including any extra columns in its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def digest(value: Column) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return ``doc_key``, a hash of id and text that distinguishes documents even with null or duplicate ids."""
    return digest(
        concat(
            coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
        )
    ).alias("doc_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on ``doc_key``, leaving the remaining rows unchanged."""
    join_key = unique_column_name(docs, "doc_key")
    return docs.join(
        excluded_keys.select(col("doc_key").alias(join_key)),
        document_key() == col(join_key),
        "anti",
    )
