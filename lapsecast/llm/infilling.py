"""Fill-in-the-middle examples (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022).

Each selected text is split into a prefix, middle and suffix, and the middle is moved to the end so that an
autoregressive model learns to infill. The transform runs on a :class:`FrameStore`, so it decompresses at most
two frames per document regardless of length, and the same store can be reused with a new seed for each epoch.
"""

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    sha2,
    size,
    substring,
    when,
)

from lapsecast.llm import frames

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the fill-in-the-middle transform.

    ``percent`` of the documents are transformed, and ``suffix_first_percent`` of those put the suffix first.
    ``markers`` are the sentinel tokens for the prefix, suffix and middle. All random choices are derived from
    the SHA-256 of ``<seed>:<doc_id>``, so results are independent of row order and task retries.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages lie between 0 and 100")
        has_nested_markers = any(a in b for a, b in permutations(self.markers, 2))
        marker_pairs = product(self.markers, repeat=2)
        has_overlapping_markers = any(
            b.startswith(a[i:]) for a, b in marker_pairs for i in range(1, len(a))
        )
        if len(self.markers) != 3 or has_nested_markers or has_overlapping_markers:
            raise ValueError(
                "three markers are needed that cannot overlap, or an example could be read in two ways"
            )

    def apply(self, store: frames.FrameStore) -> DataFrame:
        """Generate one training example per stored row.

        Returns ``doc_id``, ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and the framed ``output``.

        Splits fall on code point boundaries, and any of the three parts may be empty. Texts that are null, empty,
        contain a marker or are not sampled pass through unchanged with the form ``plain`` and null split sizes.
        A null ID is hashed as an empty string, and rows with the same ID get the same random values. An empty
        store produces no rows.
        """
        if unwatched_markers := set(self.markers) - set(store.watched):
            raise ValueError(
                f"the store was written without watching for {', '.join(sorted(unwatched_markers))}"
            )
        with_cuts_df = self._with_cuts(store.rows)
        text, form, first_cut, second_cut = map(
            col, ("frames", "form", "first_cut", "second_cut")
        )
        prefix = frames.between(text, lit(0), first_cut)
        middle = frames.between(text, first_cut, second_cut)
        suffix = frames.between(text, second_cut, col("n_chars"))
        prefix_marker, suffix_marker, middle_marker = map(frames.constant, self.markers)
        output = (
            when(
                form == PREFIX_FIRST,
                frames.joined(
                    prefix_marker, prefix, suffix_marker, suffix, middle_marker, middle
                ),
            )
            .when(
                form == SUFFIX_FIRST,
                frames.joined(
                    suffix_marker, suffix, prefix_marker, prefix, middle_marker, middle
                ),
            )
            .otherwise(text)
        )
        split_df = with_cuts_df.withColumn(
            "frames", frames.split_frames_at(text, first_cut, second_cut)
        )
        size_columns = first_cut.alias("prefix_chars"), (second_cut - first_cut).alias(
            "middle_chars"
        )
        return split_df.select(
            "doc_id", "n_chars", "form", *size_columns, output.alias("output")
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original framed text from the markers in ``output``, without using the split positions."""
        frame_data = output["data"]
        prefix_pos, suffix_pos, middle_pos = (
            array_position(frame_data, frames.constant(marker)[0]["data"]).cast("int")
            for marker in self.markers
        )

        def slice_between(after: Column, before: Column) -> Column:
            return F.slice(output, after + 1, before - after - 1)

        prefix = slice_between(
            prefix_pos, when(form == PREFIX_FIRST, suffix_pos).otherwise(middle_pos)
        )
        suffix = slice_between(
            suffix_pos, when(form == PREFIX_FIRST, middle_pos).otherwise(prefix_pos)
        )
        middle = slice_between(middle_pos, size(output) + 1)
        return when(form == PLAIN, output).otherwise(
            frames.joined(prefix, middle, suffix)
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        random_values = [
            conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(4)
        ]
        is_ineligible = (col("n_chars") == 0) | arrays_overlap(
            "holds", lit(list(self.markers))
        )
        form = (
            when(is_ineligible | (random_values[2] % 100 >= self.percent), PLAIN)
            .when(random_values[3] % 100 < self.suffix_first_percent, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST)
        )
        cuts = [
            when(col("form") != PLAIN, value % (col("n_chars") + 1))
            for value in random_values[:2]
        ]
        with_form_df = df.withColumn("digest", digest).withColumn("form", form)
        return with_form_df.withColumns(
            {"first_cut": least(*cuts), "second_cut": greatest(*cuts)}
        )
