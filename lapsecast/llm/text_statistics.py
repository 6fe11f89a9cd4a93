"""Per-document text statistics: counts of words, character classes, duplicate lines and repeated n-grams."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from lapsecast.llm.batches import (
    IDENTITY_TABLE,
    TokenizedTexts,
    rebatch_by_text_size,
    frees_memory,
    split_words,
    texts_to_bytes,
)

# Characters typical of markup, tables and decorative formatting.
SYMBOLS = "#*$%&|<>"
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in SYMBOLS
    ),
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_OTHER = len(_CHARACTER_CLASSES)
_UNCOUNTED = len(_CHARACTER_CLASSES) + 1
_BATCH_BYTES = 1 << 20


def with_text_counts(df: DataFrame, window: int = 5) -> DataFrame:
    """Replace ``text`` with the :data:`COUNT_COLUMNS`, which are all 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points. Lines are split
    on line feeds and blank lines are ignored; ``n_dup_lines`` counts lines equal to an earlier line.
    ``n_repeat_words`` counts words covered by an n-gram of ``window`` words that occurs more than once in the
    text, including its first occurrence.
    """

    @frees_memory
    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            texts, passthrough = batch["text"], batch.drop_columns("text")
            words = split_words(texts, IDENTITY_TABLE)
            line_rows, distinct_line_rows = _line_row_indices(texts)
            row_indices = {
                "n_words": words.rows,
                "n_lines": line_rows,
                "n_repeat_words": _repeated_word_row_indices(words, window),
            }
            counts = {
                name: np.bincount(indices, minlength=len(texts))
                for name, indices in row_indices.items()
            }
            counts["n_dup_lines"] = counts["n_lines"] - np.bincount(
                distinct_line_rows, minlength=len(texts)
            )
            counts |= _character_counts(texts)
            yield pa.record_batch(
                [*passthrough.columns, *(counts[name] for name in COUNT_COLUMNS)],
                [*passthrough.column_names, *COUNT_COLUMNS],
            )

    count_fields = (StructField(name, LongType()) for name in COUNT_COLUMNS)
    return df.mapInArrow(
        compute_counts, StructType([*df.drop("text").schema, *count_fields])
    )


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, _OTHER, np.uint8)
    # Skip whitespace, which is not part of a word, and UTF-8 continuation bytes, so each code point counts once.
    byte_to_class[list(string.whitespace.encode())] = byte_to_class[0x80:0xC0] = (
        _UNCOUNTED
    )
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    (data, offsets), n_classes = texts_to_bytes(texts), _UNCOUNTED + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * n_classes)
        .reshape(-1, n_classes)
        .T
    )
    return {
        "word_chars": counts[:_UNCOUNTED].sum(axis=0),
        **dict(zip(_CHARACTER_CLASSES, counts)),
    }


def _line_row_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each non-blank line, both before and after deduplicating lines within each row."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    row_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    return row_indices, np.unique(row_indices << 32 | line_codes) >> 32


def _repeated_word_row_indices(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return the row index of each word in a repeated n-gram. N-grams are extended word by word and pruned once unique."""
    window_end_rows = words.rows[window - 1 :]
    starts = np.flatnonzero(words.rows[: len(window_end_rows)] == window_end_rows)
    ngram_ids = words.rows[starts]
    for offset in range(window):
        extended_keys = pa.array(ngram_ids << 32 | words.codes[starts + offset])
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        has_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[has_duplicate]
        ngram_ids = ngram_ids[has_duplicate]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[starts[:, None] + np.arange(window)] = True
    return words.rows[is_repeated]
