"""Small synthetic corpora and text helpers for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc_key text_key row row_key size words term position handle turn shard blob offset start end".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def prose(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate random synthetic words. Different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary):x}{'é' * (rng.random() < 0.1)}"
        for _ in range(length)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words dropped or replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "the", f"new{seed}"])
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null IDs and text, blank and very long text, duplicate rows, and duplicate IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (None, None),
        (None, prose(901, 40)),
        (9003, prose(902, 60)),
        (9003, prose(902, 60)),
        (9004, prose(903, 30)),
        (9004, prose(904, 30)),
        (-5, "İSTANBUL Ünï 😀 x\u00a0y \x00 K"),
        (9005, prose(905, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that expose column name collisions."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return make_df(spark, schema, rows).withColumns(extra_columns).repartition(3)


def sort_rows_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by repr so that nulls are comparable."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
