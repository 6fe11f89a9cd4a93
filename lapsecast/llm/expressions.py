"""Column expressions for text processing that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Matches a word in lowercased text: ASCII letters, digits and any non-ASCII character. Separators are listed
# individually because Java checks those with one table lookup but tests ranges sequentially, which is 4x slower.
_SEPARATORS = (
    code
    for code in range(128)
    if chr(code) not in string.digits + string.ascii_lowercase
)
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"
# Matches one or more characters other than ASCII whitespace.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Tokenize a text into an ordered array of ASCII-lowercased words."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    Appending to an array copies it, so this uses a Hillis-Steele scan, doubling the stride over log2(n) steps.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def step_indices(items: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))

    return bind(values, lambda items: aggregate(step_indices(items), items, scan_step))


def match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the ``start`` and exclusive ``end`` offsets of the leftmost non-overlapping regex matches.

    ``pattern`` must not match the empty string. ``length_fn`` measures a substring, in code points by default.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            ),
            lambda a, b: a + b,
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length_fn(match)).alias("start"), end.alias("end")
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, pattern, 0), compute_spans)


def concat_sorted_distinct(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join it with commas."""
    return array_join(sort_array(array_distinct(values)), ",")
