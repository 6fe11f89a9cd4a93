import hashlib
import io

import pytest
import zstandard
from pyspark.sql.functions import col, lit, transform, when

from lapsecast.llm import frames
from lapsecast.llm.frames import FrameStore
from lapsecast.llm.infilling import InfillingConfig
from lapsecast.llm.queries import infilling_examples
from tests.llm.samples import documents, sort_rows_null_safe, make_edge_case_rows, prose
from tests.support import get_executed_plan, read_rows, sample_dir

MARKERS = InfillingConfig().markers
ROWS = [
    *((doc_id, prose(doc_id, doc_id % 23)) for doc_id in range(120)),
    *((doc_id, "😀é<P<S<<M 漢>S>P>"[: doc_id % 19]) for doc_id in range(200, 320)),
    *(
        (400 + offset, f"{'x' * offset}{marker} text")
        for offset in range(8)
        for marker in MARKERS
    ),
    *make_edge_case_rows(),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id, text, seed=1, percent=90, suffix_first_percent=20, markers=MARKERS):
    """Build the expected fill-in-the-middle example from a document's uncompressed text."""
    text, digest = text or "", sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in markers)
        or draws[2] % 100 >= percent
    ):
        return doc_id, len(text), "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, suffix, middle = map(
        str.__add__, markers, (text[:start], text[end:], text[start:end])
    )
    form, output = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < suffix_first_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(text), form, start, end - start, output + middle


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("frames"))
    FrameStore.write(
        documents(spark, ROWS),
        path,
        [*MARKERS, "[pre]", "[suf]", "[mid]"],
        frame_chars=5,
    )
    return FrameStore.open(spark, path)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "seed": 2,
            "percent": 100,
            "suffix_first_percent": 50,
            "markers": ("[pre]", "[suf]", "[mid]"),
        },
    ],
)
def test_examples_match_reference_and_round_trip(store, settings):
    config = InfillingConfig(**settings)
    restored_col = frames.decompress(config.restore(col("output"), col("form")))
    examples_df = config.apply(store).withColumns(
        {"output": frames.decompress(col("output")), "restored": restored_col}
    )
    expected = [
        (*example(doc_id, text, **settings), text or "") for doc_id, text in ROWS
    ]
    assert sort_rows_null_safe(examples_df) == sort_rows_null_safe(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_output_is_seekable_zstandard_stream(store):
    for row in InfillingConfig().apply(store).where("doc_id < 320").collect():
        expected = example(row.doc_id, dict(ROWS)[row.doc_id])[-1]
        stream = io.BytesIO(b"".join(frame.data for frame in row.output))
        assert (
            zstandard.ZstdDecompressor()
            .stream_reader(stream, read_across_frames=True)
            .read()
            .decode()
            == expected
        )
        assert all(
            zstandard.decompress(frame.data).decode()
            == expected[frame.start : frame.end]
            for frame in row.output
        )


def test_decompresses_only_frames_at_split_points(store):
    _, _, _, prefix_len, middle_len, _ = example(9005, dict(ROWS)[9005])

    def corrupt_unless_split(frame):
        # Inject invalid bytes so that decompressing any unsplit frame fails.
        is_split = lit(prefix_len).between(frame.start, frame.end) | lit(
            prefix_len + middle_len
        ).between(frame.start, frame.end)
        return when(is_split, frame).otherwise(frame.withField("data", lit(b"spoiled")))

    corrupted_df = store.rows.where("doc_id = 9005").withColumn(
        "frames", transform("frames", corrupt_unless_split)
    )
    (row,) = InfillingConfig().apply(FrameStore(corrupted_df, store.watched)).collect()
    assert (
        len(row.output) > 50_000
        and sum(frame.data != b"spoiled" for frame in row.output) == 3 + 4
    )


def test_plan_has_no_shuffle(store):
    assert "Exchange" not in get_executed_plan(
        InfillingConfig().apply(store).select(frames.sha256(col("output")))
    )


def test_corpus_digests_match_reference(spark):
    docs = read_rows(sample_dir("sf0.01"), "documents")
    examples = (
        (example(doc["doc_id"], doc["text"]), doc["text"] or "") for doc in docs
    )
    expected = [
        (*example_row[:-1], sha256(example_row[-1]), sha256(text))
        for example_row, text in examples
    ]
    assert sort_rows_null_safe(
        infilling_examples(spark, sample_dir("sf0.01"))
    ) == sort_rows_null_safe(expected)


def test_handles_empty_input_and_invalid_utf8(spark, tmp_path):
    assert (
        InfillingConfig()
        .apply(FrameStore.write(documents(spark, []), str(tmp_path), MARKERS))
        .collect()
        == []
    )
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_store = FrameStore.write(
        spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text"),
        str(tmp_path),
    )
    assert malformed_store.rows.select(
        "n_chars", frames.decompress(col("frames"))
    ).first() == (3, "a\ufffdb")


def test_rejects_invalid_markers(store):
    for markers in [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("|p|", "|s|", "|m|"),
        ("<P>", "<S>"),
    ]:
        with pytest.raises(ValueError, match="cannot overlap"):
            InfillingConfig(markers=markers)
    with pytest.raises(ValueError, match="without watching for <A>"):
        InfillingConfig(markers=("<A>", "<S>", "<M>")).apply(store)
