import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsecast.llm import queries
from lapsecast.llm.token_store import StorageLayout, write_tokens
from lapsecast.llm.tokenizing import BatchEncoder
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
)
from tests.support import get_executed_plan, make_df, read_rows, sample_dir

TEXT_FRAGMENTS = [*"  \n\t \u0085 \x1céß'7.,×ǅ😀", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = BatchEncoder(tokenizer.to_str(), end_id=9)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_selective_reads(spark, tmp_path, encode, encoding, stored_as):
    rows = [
        (seed * 37 % 300, prose(seed, seed)) for seed in range(300)
    ] + make_edge_case_rows()
    layout = StorageLayout(
        encoding, shard_text_bytes=200_000, row_group_bytes=20_000, page_rows=8
    )
    docs = documents(spark, rows)
    store = write_tokens(
        docs,
        str(tmp_path),
        queries.tokenizer_path(),
        0,
        metadata=["shard"],
        layout=layout,
    )

    stored = store.documents().orderBy("start").collect()
    expected = sort_rows_null_safe((key, encode(text)) for key, text in rows)
    assert sort_rows_null_safe((row.doc_id, row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == sorted(
        (key for key, _ in rows), key=lambda key: (key is None, key or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored),
    ][:-1]
    assert {row.metadata.shard for row in stored} == {"extra"}

    token_ids = list(chain.from_iterable(row.ids for row in stored))
    doc_aligned_range = (stored[7].start, stored[9].start)
    out_of_bounds_range = (len(token_ids) - 3, len(token_ids) + 9)
    for start, end in (
        (0, 1),
        (5_000, 150_000),
        doc_aligned_range,
        out_of_bounds_range,
        (9, 9),
    ):
        slices = store.token_range(start, end).orderBy("start").collect()
        assert (
            list(chain.from_iterable(row.ids for row in slices)) == token_ids[start:end]
        )
    plan = get_executed_plan(
        store.documents().where("doc_id = 7").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan

    footers = [
        pq.ParquetFile(path).metadata for path in tmp_path.glob("v*/tokens/*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    for row_group in (footer.row_group(0) for footer in footers):
        columns = map(row_group.column, range(row_group.num_columns))
        (ids_column,) = (
            column for column in columns if column.path_in_schema.startswith("ids")
        )
        assert (
            stored_as in ids_column.encodings
            and ids_column.has_offset_index
            and row_group.column(0).has_column_index
        )


def test_preserves_input_order_when_sorting_is_disabled(spark, tmp_path):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(3, "c"), (1, "a"), (3, "c"), (2, "b")])
    store = write_tokens(
        docs, str(tmp_path), queries.tokenizer_path(), 0, sort_by_id=False
    )
    assert [row.doc_id for row in store.documents().orderBy("start").collect()] == [
        3,
        1,
        3,
        2,
    ]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_tokens(
        documents(spark, []), str(tmp_path), queries.tokenizer_path(), 0
    )
    assert (
        queries.token_manifest(store).collect()
        == store.token_range(0, 5).collect()
        == []
    )


def test_token_files_match_tokenizer_output(spark, encode):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir("sf0.01"), "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sort_rows_null_safe(
        queries.token_files(spark, sample_dir("sf0.01"))
    ) == sort_rows_null_safe(expected)
