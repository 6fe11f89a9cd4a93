from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsecast.llm import queries
from lapsecast.llm.chunking import GEAR_TABLE, chunk_texts, gear_hashes
from lapsecast.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import documents, sort_rows_null_safe, make_edge_case_rows, prose
from tests.support import read_rows, sample_dir


def chunks_of(*texts):
    chunks = chunk_texts(pa.array(texts, pa.string()), radius=20)
    decoded_chunks = [
        chunks.data[start:end].tobytes().decode()
        for start, end in zip(chunks.cuts, chunks.cuts[1:])
    ]
    return [
        [chunk for chunk, row in zip(decoded_chunks, chunks.rows) if row == i]
        for i in range(len(texts))
    ]


def plain_chunks(text, radius=20):
    """Reference chunker: score the boundary before each byte, then split at local maxima."""
    data = (text or "").encode()
    rolling_hash = 0
    scores = []
    for byte in bytes(16):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
    for prev_byte, byte in pairwise(b"\0" + data):
        scores.append(
            0
            if byte >> 6 == 2
            else rolling_hash // 2 + 2**15 * (prev_byte <= 32 < byte)
        )
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
    boundaries = {0, len(data)}
    for i, score in enumerate(scores):
        left_max = max([0, *scores[max(i - radius, 0) : i]])
        right_max = max([0, *scores[i + 1 : i + 1 + radius]])
        if score >= right_max and (score > left_max or score == left_max >= 2**15):
            boundaries.add(i)
    for start, end in pairwise(sorted(boundaries)):
        forced_offsets = range(start + 16 * radius, end, 16 * radius)
        boundaries |= {
            next(i for i in range(offset, -1, -1) if data[i] >> 6 != 2)
            for offset in forced_offsets
        }
    return [data[start:end].decode() for start, end in pairwise(sorted(boundaries))]


def reference_deduplicate(rows):
    """Deduplicate passages in document ID order, tracking previously seen chunks in a set."""
    seen = set()
    for doc_id, text in sorted(rows):
        flagged_chunks = [
            (chunk, chunk in seen or bool(seen.add(chunk)))
            for chunk in plain_chunks(text)
        ]
        deduped_text, spans, offset = "", [], 0
        for is_duplicate, run in groupby(flagged_chunks, key=lambda pair: pair[1]):
            passage = "".join(chunk for chunk, _ in run)
            if is_duplicate and len(passage.encode()) >= 128:
                spans.append(f"{offset}:{offset + len(passage)}")
            else:
                deduped_text += passage
            offset += len(passage)
        yield doc_id, deduped_text, ",".join(spans)


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(prose(1, 30).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=300)
        | st.builds(prose, st.integers(), st.integers(0, 60)),
        min_size=1,
    )
)
def test_chunking_is_lossless_and_independent_of_batching(texts):
    batch_chunks = chunks_of(*texts)
    assert ["".join(chunks) for chunks in batch_chunks] == [
        text or "" for text in texts
    ]
    assert batch_chunks == [chunks_of(text)[0] for text in texts]


def test_insertion_only_changes_nearby_chunk_boundaries():
    text = prose(2, 2000)
    before, after = chunks_of(text, "x" + text[:5000] + " inserted " + text[5000:])
    assert 30 < len(text) / len(before) < 55
    assert len(set(before) - set(after)) <= 5


def test_removes_only_later_duplicates_of_long_passages(spark):
    passages = [prose(seed, 55) for seed in range(30)]
    short_passage = prose(50, 12)
    rows = [
        (
            100 * copy + i,
            f"{prose(1000 * copy + i, 30 + copy)} {passage} {prose(7000 * copy + i, 40)} {short_passage}",
        )
        for copy in (3, 1, 2)
        for i, passage in enumerate(passages)
    ]
    intra_doc_duplicate = prose(60, 70)
    rows += [
        (400, rows[0][1]),
        (401, f"{intra_doc_duplicate} {prose(61, 20)} {intra_doc_duplicate}"),
        (None, passages[0]),
    ]
    results = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    for doc_id, text in rows:
        result = results[doc_id]
        assert result.repeated_chars > 0
        assert (result.removed_chars > 0) == (doc_id is None or doc_id >= 200)
        removed_offsets = {
            offset for start, end in result.removed for offset in range(start, end)
        }
        assert result.text == "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        assert result.removed_chars == len(removed_offsets)
        if doc_id and doc_id < 400:
            assert all(
                text[start:end].strip() in passages[doc_id % 100]
                for start, end in result.removed
            )
    assert results[400].text == ""
    assert results[401].text.startswith(intra_doc_duplicate)


def test_handles_edge_cases_and_empty_input(spark):
    result_df = remove_repeated_passages(
        documents(spark, make_edge_case_rows())
    ).select("doc_id", "text", "removed_chars")
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(
        (doc_id, text or "", 0) for doc_id, text in make_edge_case_rows()
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_removes_long_duplicates_and_preserves_unique_documents(spark):
    data_dir = sample_dir("sf0.01")
    modified_ids = {
        row.doc_id
        for row in queries.deduplicated_texts(spark, data_dir)
        .where("removed_chars > 0")
        .collect()
    }
    seen = set()
    ids_with_repeats = {10: set(), 51: set()}
    for row in sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]):
        words = row["text"].split(" ")
        for length, doc_ids in ids_with_repeats.items():
            for ngram_hash in (
                hash(tuple(words[i : i + length]))
                for i in range(len(words) - length + 1)
            ):
                if ngram_hash in seen:
                    doc_ids.add(row["doc_id"])
                seen.add(ngram_hash)
    assert ids_with_repeats[51] <= modified_ids <= ids_with_repeats[10]


def test_text_without_natural_boundaries_is_chunked_and_deduplicated(spark):
    separators = ["=" * 5000, "ab" * 2500, "─" * 2000]
    assert (
        max(
            len(chunk.encode()) for chunks in chunks_of(*separators) for chunk in chunks
        )
        <= 16 * 20 + 3
    )
    rows = [
        (i, f"{prose(i, 40)} {separators[i % 3]} {prose(i + 10, 40)}") for i in range(6)
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    removed_counts = [
        row.removed_chars for row in deduped_df.orderBy("doc_id").collect()
    ]
    for separator, first_count, later_count in zip(
        separators, removed_counts, removed_counts[3:]
    ):
        # The first document keeps one chunk of its separator; the rest of the separator duplicates that chunk.
        assert first_count < later_count and later_count > 0.85 * len(separator)


def test_chunking_matches_reference_on_text_without_spaces():
    texts = ["=" * 1000, "é" + "😀" * 400, "ab" * 500 + prose(1, 50), "a " * 200]
    assert chunks_of(*texts) == list(map(plain_chunks, texts))


def test_job_matches_reference_deduplication(spark):
    data_dir = sample_dir("sf0.001")
    expected = list(
        reference_deduplicate(
            (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
        )
    )
    assert sum(bool(spans) for *_, spans in expected) > 10
    result_df = queries.deduplicated_texts(spark, data_dir).select(
        "doc_id", "text", "removed"
    )
    assert sort_rows_null_safe(result_df) == sort_rows_null_safe(expected)
