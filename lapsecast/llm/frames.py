"""Store texts as independent Zstandard frames that can be split and reordered without full decompression.

A framed text is an ordered array of frames, each with its start and end offset in code points. The offsets
identify the frame containing a given position, so a split decompresses only that frame. Slicing, concatenating
and reordering are array operations on the compressed bytes. Concatenating the ``data`` of a text's frames
produces a standard Zstandard stream.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    try_element_at,
    zip_with,
)

from lapsecast.llm.batches import rebatch_by_text_size, frees_memory, small_batches
from lapsecast.llm.corpus import text_or_empty
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import (
    new_version,
    read_files,
    require_current_version,
    write_files,
)

FRAME_CHARS = 2048
FRAMES_SCHEMA = "array<struct<start bigint, end bigint, data binary>>"

_ARROW_FRAMES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "data": pa.binary()})
)
_WATCHED_FILE = "_watched.json"
_BATCH_BYTES = 1 << 20
_PARQUET_OPTIONS = {"parquet.enable.dictionary": False, "parquet.block.size": 8 << 20}


@dataclass(frozen=True)
class FrameStore:
    """A persisted table of framed texts.

    ``rows`` has the columns ``doc_id``, ``n_chars``, ``frames`` and ``holds``, which lists the ``watched``
    substrings found in each text.
    """

    rows: DataFrame
    watched: Sequence[str]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        watched: Sequence[str] = (),
        frame_chars: int = FRAME_CHARS,
    ) -> "FrameStore":
        """Compress and write all texts to ``path`` without a shuffle, replacing any existing store.

        Every input row is written, including duplicates and rows with a null ID. Null or empty texts have no
        frames, and long texts are never truncated. Invalid UTF-8 is replaced with U+FFFD. Empty input produces
        an empty store. Only ``doc_id`` and ``text`` are read.
        """
        if frame_chars < 1:
            raise ValueError("a frame holds at least one code point")
        spark, text = docs.sparkSession, col("text")
        texts_df = docs.select(
            "doc_id", make_valid_utf8(text_or_empty()).alias("text")
        ).select(
            "doc_id",
            F.length(text).cast("bigint").alias("n_chars"),
            F.filter(
                lit(list(watched)).cast("array<string>"),
                lambda substring: text.contains(substring),
            ).alias("holds"),
            text,
        )
        with new_version(spark, path) as version_dir, small_batches(spark):
            write_files(
                _encode_frames(texts_df, frame_chars),
                version_dir,
                options=_PARQUET_OPTIONS,
            )
            filesystem.write_json(
                spark, f"{version_dir}/{_WATCHED_FILE}", list(watched)
            )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "FrameStore":
        """Load the current version of the store at ``path``."""
        version_dir = require_current_version(spark, path)
        return cls(
            read_files(spark, version_dir),
            filesystem.read_json(spark, f"{version_dir}/{_WATCHED_FILE}"),
        )


def _encode_frames(df: DataFrame, frame_chars: int) -> DataFrame:
    """Replace the ``text`` column with compressed ``frames``.

    Uses ``mapInArrow`` because with a scalar UDF, Spark would buffer each text until its result is returned.
    """

    @frees_memory
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            framed_texts = [
                [
                    *_compress_frames(
                        compressor, text, [*range(0, len(text), frame_chars), len(text)]
                    )
                ]
                for text in texts
            ]
            yield batch.drop_columns("text").append_column(
                "frames", pa.array(framed_texts, _ARROW_FRAMES_TYPE)
            )

    return df.mapInArrow(
        compress_batches,
        f"{df.drop('text').schema.toNullable().toDDL()}, frames {FRAMES_SCHEMA}",
    )


def constant(text: str) -> Column:
    """Encode a short string literal as a framed text with a single frame."""
    frame = struct(lit(0), lit(len(text)), lit(zstandard.compress(text.encode())))
    return array(frame).cast(FRAMES_SCHEMA)


def split_frames_at(frames: Column, *positions: Column) -> Column:
    """Add a frame boundary at each non-null position, decompressing only the frames that need splitting."""

    @arrow_udf(FRAMES_SCHEMA)
    def split_frames(frames_to_split: pa.Array, split_positions: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        decompressor = zstandard.ZstdDecompressor()

        def split_row(
            frames: list[dict], positions: list[int | None]
        ) -> Iterator[dict]:
            for frame in frames:
                start, end = frame["start"], frame["end"]
                boundaries = sorted(
                    {
                        start,
                        end,
                        *(pos for pos in positions if pos and start < pos < end),
                    }
                )
                yield from _compress_frames(
                    compressor,
                    decompressor.decompress(frame["data"]).decode(),
                    boundaries,
                )

        return pa.array(
            [
                [*split_row(*row)]
                for row in zip(frames_to_split.to_pylist(), split_positions.to_pylist())
            ],
            _ARROW_FRAMES_TYPE,
        )

    def needs_split(frame: Column) -> Column:
        return greatest(
            lit(False), *((frame.start < pos) & (pos < frame.end) for pos in positions)
        )

    unchanged_frames = F.filter(frames, lambda frame: ~needs_split(frame))
    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    split_udf = split_frames.asNondeterministic()
    return sort_array(
        concat(
            unchanged_frames,
            split_udf(F.filter(frames, needs_split), array(*positions)),
        )
    )


def between(frames: Column, start: Column, end: Column) -> Column:
    """Select the frames between two boundaries. Their offsets are preserved until passed to :func:`joined`."""
    return F.filter(frames, lambda frame: (frame.start >= start) & (frame.end <= end))


def joined(*parts: Column) -> Column:
    """Concatenate parts into one framed text, recomputing the offsets to start at 0."""

    def shift_frame(frame: Column, shift: Column) -> Column:
        return struct(frame.start + shift, frame.end + shift, frame.data)

    # Avoid nesting lambdas: Spark fails on nested lambdas in the arguments of a Python UDF.
    shifted_parts, offset = [], lit(0)
    for part in parts:
        shifted_parts.append(
            zip_with(
                part, array_repeat(offset - get(part, 0).start, size(part)), shift_frame
            ).cast(FRAMES_SCHEMA)
        )
        offset += length(part)
    return concat(*shifted_parts)


def length(frames: Column) -> Column:
    """Return the length in code points of a framed text or a slice of one."""
    return coalesce(try_element_at(frames, lit(-1)).end - get(frames, 0).start, lit(0))


def sha256(frames: Column) -> Column:
    """Compute the SHA-256 hex digest of a framed text's UTF-8 bytes, decompressing one frame at a time."""

    @arrow_udf("string")
    def stream_digests(texts: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        digests = []
        for compressed_frames in texts.to_pylist():
            digest = hashlib.sha256()
            for frame in compressed_frames:
                digest.update(decompressor.decompress(frame))
            digests.append(digest.hexdigest())
        return pa.array(digests, pa.string())

    return stream_digests(frames["data"])


def decompress(frames: Column) -> Column:
    """Decompress a framed text into a string."""

    @arrow_udf("string")
    def decompress_texts(texts: pa.Array) -> pa.Array:
        decompress_frame = zstandard.ZstdDecompressor().decompress
        return pa.array(
            [
                b"".join(map(decompress_frame, compressed_frames))
                for compressed_frames in texts.to_pylist()
            ],
            pa.string(),
        )

    return decompress_texts(frames["data"])


def _compress_frames(
    compressor: zstandard.ZstdCompressor, text: str, boundaries: Sequence[int]
) -> Iterator[dict]:
    """Yield one compressed frame per pair of consecutive boundaries. ``text`` starts at offset ``boundaries[0]``."""
    for start, end in pairwise(boundaries):
        chunk = text[start - boundaries[0] : end - boundaries[0]]
        yield {"start": start, "end": end, "data": compressor.compress(chunk.encode())}
