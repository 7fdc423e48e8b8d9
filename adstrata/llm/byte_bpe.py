"""Byte-level BPE encoding and decoding, implemented as binary tree reductions.

Encodings form a monoid: the encodings of two adjacent strings combine into the encoding of their
concatenation by re-encoding a window around the boundary. Each piece (pre-token) is therefore
encoded by recursively splitting it in half. The trees of all pieces in a batch are reduced
together, level by level, and duplicate pieces, halves and windows are encoded only once.

Why tokens outside the window remain valid: suppose `x m` encodes as `X M` and `m y` as `M Y`, with
`m` non-empty. Until a merge crosses one of the two boundaries, encoding `x m y` applies the same
merges within `x m`, and within `m y`, as encoding each alone. The first merge across a boundary
would therefore have occurred there too. Since it did not, `x m y` encodes as `X M Y`.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from adstrata.llm.batches import make_arrow_udf, utf8
from adstrata.llm.merges import BpeMerger, get_bytes_and_offsets

# Pre-tokenization pattern: each match is a piece that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 4
LEAF_TOKENS = 4096

# Characters that are neither letters, digits nor whitespace, keyed by UTF-8 byte length.
_PLACEHOLDERS_BY_UTF8_LENGTH = {1: "#", 2: "¤", 3: "€", 4: "𝄞"}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add `token_ids`, the encoding of `text` without special tokens, to every row of `docs`.

    Null or empty text produces no tokens. An existing `token_ids` column is replaced; other
    columns and duplicate rows are preserved.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, BpeEncoder(ranks).encode_batch, "array<int>"
    )
    # Mark as nondeterministic so the optimizer does not rerun the UDF for each use of the ids.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode_tokens(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes of `token_ids`, which may end with an incomplete character.

    A null or empty array decodes to empty bytes, and an array with a null or unknown id to null.
    An existing `decoded` column is replaced; other columns and duplicate rows are preserved.
    """
    decode_udf = make_arrow_udf(df.sparkSession, _make_decoder(ranks), "binary")
    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return doc_id, token_ids, packed_ids and decoded for every row of `docs`.

    Equivalent to `encode_texts` followed by `decode_tokens`, with one Python worker per task rather
    than two. `packed_ids` holds the ids as little-endian 32-bit integers, as in training shards.
    """
    encode = BpeEncoder(ranks).encode_batch
    decode = _make_decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        packed = pa.array(
            [
                doc_tokens.values.to_numpy().astype("<u4").tobytes()
                for doc_tokens in ids
            ],
            "binary",
        )
        field_names = ["token_ids", "packed_ids", "decoded"]
        return pa.StructArray.from_arrays([ids, packed, decode(ids)], field_names)

    return_type = "token_ids array<int>, packed_ids binary, decoded binary"
    result_col = make_arrow_udf(docs.sparkSession, round_trip, return_type)("text")
    return docs.select("doc_id", result_col.alias("coded")).select("doc_id", "coded.*")


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}

    def decode(ids: pa.Array | None) -> bytes | None:
        try:
            return (
                _concat_token_bytes(ids.to_numpy(zero_copy_only=False), tokens_by_id)
                if ids
                else b""
            )
        except KeyError:
            return None

    return lambda arrays: pa.array(
        [decode(array.values) for array in arrays], pa.binary()
    )


def _concat_token_bytes(ids: np.ndarray, tokens_by_id: Mapping[int, bytes]) -> bytes:
    if len(ids) <= LEAF_TOKENS:
        return b"".join(map(tokens_by_id.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return _concat_token_bytes(ids[:middle], tokens_by_id) + _concat_token_bytes(
        ids[middle:], tokens_by_id
    )


class BpeEncoder:
    """Vectorized BPE encoder for one vocabulary. Methods take and return whole arrays."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merger = BpeMerger(ranks)
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._whole = pa.array(
            [[rank] for rank in ranks.values()], pa.list_(pa.int32())
        )
        self._sizes = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
            np.int64
        )
        self._stand_ins = _stand_ins()

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = _pretokenize_ascii(utf8(texts))
        return _concat_list_groups(
            _encode_distinct(self._encode_words, words), text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping the split pattern for letters with an optional leading space."""
        data, offsets = get_bytes_and_offsets(words)
        is_alphabetic = pc.match_substring_regex(
            words.view(pa.large_string()), r"\A ?\pL+\z"
        )
        split = regex.compile(SPLIT_PATTERN).findall
        piece_offsets = offsets.tolist()
        for word_idx in np.flatnonzero(
            ~is_alphabetic.to_numpy(zero_copy_only=False)
        ).tolist():
            start, end = piece_offsets[word_idx : word_idx + 2]
            text = str(data[start:end], "utf-8", "surrogateescape")
            for piece in split(
                text if text.isascii() else text.translate(self._stand_ins)
            )[:-1]:
                start += len(piece.encode(errors="surrogateescape"))
                piece_offsets.append(start)
        piece_offsets = np.sort(piece_offsets)
        encoded_pieces = _encode_distinct(
            self._encode_pieces, _split_at_offsets(data, piece_offsets)
        )
        return _concat_list_groups(
            encoded_pieces, np.searchsorted(piece_offsets, offsets)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, preferring an exact vocabulary match even if no merges produce it."""
        exact_matches = self._whole.take(pc.index_in(pieces, self._tokens))
        return pc.coalesce(exact_matches, self._encode_halves(pieces))

    def _encode_halves(self, strings: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(strings)
        if np.diff(offsets).max(initial=0) <= LEAF_BYTES:
            return self._merger.encode(strings)
        half_offsets = np.sort(
            np.concatenate([offsets, (offsets[:-1] + offsets[1:]) // 2]), kind="stable"
        )
        return self.join(
            _encode_distinct(
                self._encode_halves, _split_at_offsets(data, half_offsets)
            ),
            data,
        )

    def join(self, halves: pa.ListArray, data: np.ndarray) -> pa.ListArray:
        """Combine each consecutive pair of encodings. `data` holds the bytes of all `halves`.

        The window re-encoded around each boundary doubles until its outermost tokens are
        unchanged or it covers both halves.
        """
        tokens = halves.values.to_numpy()
        offsets = halves.offsets.to_numpy()
        byte_offsets = np.cumulative_sum(self._sizes[tokens], include_initial=True)
        lows = offsets[:-1:2]
        boundaries = offsets[1::2]
        highs = offsets[2::2]
        starts = boundaries.copy()
        ends = boundaries.copy()
        window_indices = np.zeros(len(boundaries), int)
        attempts, pending = [], np.arange(len(boundaries))
        while len(pending):
            radius = 1 << len(attempts)
            low = lows[pending]
            high = highs[pending]
            start = starts[pending] = np.maximum(boundaries[pending] - radius, low)
            end = ends[pending] = np.minimum(boundaries[pending] + radius, high)
            spans = _split_at_offsets(
                data, byte_offsets[np.column_stack([start, end]).ravel()]
            )
            windows = _encode_distinct(self._merger.encode, spans[::2])
            window_indices[pending] = sum(map(len, attempts)) + np.arange(len(windows))
            attempts.append(windows)

            new_tokens = windows.values.to_numpy()
            new_offsets = windows.offsets.to_numpy()
            left = np.flatnonzero(start > low)
            right = np.flatnonzero(end < high)
            edge_changed = np.zeros(len(windows), bool)
            edge_changed[left] = new_tokens[new_offsets[left]] != tokens[start[left]]
            edge_changed[right] |= (
                new_tokens[new_offsets[right + 1] - 1] != tokens[end[right] - 1]
            )
            pending = pending[edge_changed]

        segment_offsets = np.append(np.column_stack([lows, starts, ends]), len(tokens))
        order = np.arange(len(segment_offsets) - 1)
        order[1::3] = len(order) + window_indices
        segments = pa.concat_arrays(
            [pa.ListArray.from_arrays(segment_offsets, tokens), *attempts]
        )
        return _concat_list_groups(
            segments.take(order), np.arange(0, len(segment_offsets), 3)
        )


def _stand_ins() -> dict[int, str]:
    """Map letters and digits unknown to Arrow to placeholder symbols of the same UTF-8 length.

    `regex` adopts new Unicode versions long before tokenizers, which still treat these characters
    as unassigned. Arrow 23 uses Unicode 16, like tiktoken. Placeholders only affect split offsets.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    unknown_to_arrow = regex_alnum.filter(
        pc.invert(pc.utf8_is_alnum(regex_alnum))
    ).to_pylist()
    return {
        ord(char): _PLACEHOLDERS_BY_UTF8_LENGTH[len(char.encode())]
        for char in unknown_to_arrow
    }


def _encode_distinct(
    encode: Callable[[pa.Array], pa.ListArray], strings: pa.Array
) -> pa.ListArray:
    dict_array = strings.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` into strings at the sorted `offsets`, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_list_groups(parts: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets`."""
    return pa.ListArray.from_arrays(parts.offsets.take(group_offsets), parts.values)


def _pretokenize_ascii(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the split pattern boundaries that can be detected from ASCII bytes alone.

    These occur before a space adjacent to a visible character, and before a visible non-letter
    that follows a letter. No match looks across such a boundary. Returns the parts and the index
    of each text's first part, followed by the total number of parts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    visible_next_in_text = is_visible[2:] & ~is_boundary[2:-1]
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (
        is_visible[:-2] | visible_next_in_text
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    offsets = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, offsets), np.searchsorted(offsets, text_starts)
