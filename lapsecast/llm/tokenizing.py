"""Batch encoding of texts into token ids with the tokenizers library."""

import codecs
import string
from collections.abc import Callable
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapsecast.llm.batches import (
    to_list_array,
    bytes_to_texts,
    sizes_to_offsets,
    texts_to_bytes,
)

_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 1_000

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
# Latin letters with an optional leading space, which the pre-tokenizer would pass to the model unsplit.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"
# Space, line feed and ASCII punctuation, except for characters that commonly end a special token's name.
_IS_BREAK = bytes(
    chr(byte) in {*" \n", *string.punctuation} - {*"|>]_"} for byte in range(256)
)


class BatchEncoder:
    """Produces the same ids as tokenizing each text in full, but encodes each distinct word only once.

    A byte-level BPE tokenizer never merges a letter with following punctuation, or a visible character with
    following whitespace. Texts can therefore be split at those boundaries and the pieces encoded independently.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int, special_as_text: bool = False):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._is_byte_level = _supports_presplitting(tokenizer)
        self._memo: list[tuple[pa.Array, pa.ListArray]] = []
        self._room = _CACHE_BYTES

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id``. Null text is treated as empty."""
        data, offsets = texts_to_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._is_byte_level:
            is_split_point[_find_safe_split_points(data)] = True
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = bytes_to_texts(data, split_points).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())[
            np.searchsorted(split_points, offsets)
        ]
        return to_list_array(
            np.insert(ids.flatten().to_numpy(), token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, caching them until the cache is full.

        There is no eviction, since frequent pieces tend to appear before the cache fills up.
        """
        positions = [np.empty(0, int)]
        id_lists = [pa.array([], pa.list_(pa.int32()))]
        is_miss = np.ones(len(pieces), bool)
        matches = pc.index_in(
            pa.chunked_array(
                [entry_pieces for entry_pieces, _ in self._memo], pieces.type
            ),
            pieces,
        )
        matches = matches.fill_null(-1).to_numpy()
        offset = 0
        for entry_pieces, entry_ids in self._memo:
            entry_matches = matches[offset : offset + len(entry_pieces)]
            offset = offset + len(entry_pieces)
            positions.append(entry_matches[entry_matches >= 0])
            id_lists.append(entry_ids.take(np.flatnonzero(entry_matches >= 0)))
        is_miss[matches[matches >= 0]] = False

        misses = np.flatnonzero(is_miss)
        is_plain = (
            np.asarray(
                pc.match_substring_regex(pieces.take(misses), _PLAIN_WORD_PATTERN)
            )
            & self._is_byte_level
        )
        for indices, encode in (
            (misses[is_plain], self._encode_words),
            (misses[~is_plain], self._encode_texts),
        ):
            if len(indices):
                positions.append(indices)
                id_lists.append(
                    _encode_in_batches(encode, entry_pieces := pieces.take(indices))
                )
                self._room -= entry_pieces.nbytes + id_lists[-1].nbytes
                if self._room >= 0:
                    self._memo.append((entry_pieces, id_lists[-1]))
        order = np.empty(len(pieces), int)
        order[np.concatenate(positions)] = np.arange(len(pieces))
        return pa.concat_arrays(id_lists).take(order)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = texts_to_bytes(words)
        byte_level_text = codecs.charmap_decode(data, "strict", _BYTE_LEVEL_ALPHABET)[0]
        bounds = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        tokens = [
            tokenize(byte_level_text[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        return to_list_array(
            np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32),
            [*map(len, tokens)],
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.ListArray], pieces: pa.Array
) -> pa.ListArray:
    batch_starts = range(0, len(pieces), _PIECES_PER_CALL)
    return pa.concat_arrays(
        [encode(pieces.slice(start, _PIECES_PER_CALL)) for start in batch_starts]
    )


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    def is_safe_added_token(token: AddedToken) -> bool:
        has_split_point = (
            _find_safe_split_points(
                np.frombuffer(f"  {token.content}".encode(), np.uint8)
            )
            > 2
        ).any()
        return not (
            has_split_point
            or token.content.strip().isalpha()
            or token.lstrip
            or token.rstrip
            or token.single_word
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(map(is_safe_added_token, tokenizer.get_added_tokens_decoder().values()))
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of punctuation after a letter, whitespace after a visible character, and letters after a single line feed."""
    is_break = np.frombuffer(data[2:].tobytes().translate(_IS_BREAK), bool)
    candidates = np.flatnonzero(is_break) + 2
    break_byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    follows_letter = _is_ascii_letter(prev_byte) | (
        (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    line_starts = (
        candidates[
            (break_byte == ord("\n")) & follows_visible & (candidates + 1 < len(data))
        ]
        + 1
    )
    word_ends = candidates[
        follows_letter | (follows_visible & (break_byte <= ord(" ")))
    ]
    return np.append(word_ends, line_starts[_is_ascii_letter(data[line_starts])])


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
