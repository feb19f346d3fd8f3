"""Encode and decode text with a SentencePiece model, without a shuffle.

The ``sentencepiece`` package supplies the vocabulary and normaliser, and ``viterbi`` computes the
token ids. If two characters are never adjacent in any piece, every segmentation has a boundary
between them. Batches are split at these boundaries first, so each worker encodes a repeated segment
only once.
"""

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from wickline.llm.batches import (
    SegmentCache,
    to_byte_buffers,
    apply_in_slices,
    cache_per_worker,
)
from wickline.llm.viterbi import Segmenter

SPACE_MARK = "▁"
# Trailing bytes of a serialised piece record whose type is "user-defined".
_USER_DEFINED = b"\x18\x04"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map pieces to ids, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    text_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return {model.id_to_piece(i): i for i in text_ids}


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the package does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _iter_user_symbols(model: SentencePieceProcessor) -> Iterator[str]:
    """Yield user-defined pieces. The model protobuf starts with a tag, length and record per piece."""
    model_proto = model.serialized_model_proto()
    end = 0
    for i in range(len(model)):
        low, high = model_proto[end + 1 : end + 3]
        end += 2 + low if low < 128 else 3 + low % 128 + 128 * high
        if model_proto.endswith(_USER_DEFINED, 0, end):
            yield model.id_to_piece(i)


class _Encoder:
    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        ids = _get_text_piece_ids(model)
        scores = {piece: model.get_score(i) for piece, i in ids.items()}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        is_bpe = not _is_unigram(model)
        self._stream = Segmenter(ids, scores, self._fallback, is_bpe).stream
        # Unigram models already favour user-defined symbols by score, so only BPE splits on them.
        symbols = (
            sorted(_iter_user_symbols(model), key=len, reverse=True) if is_bpe else []
        )
        self._symbol = re.compile(f"({'|'.join(map(re.escape, symbols)) or '(?!)'})")
        self._cache = SegmentCache(lambda segments: map(self._packed_ids, segments))
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, 0x80:0xC0] = False
        for piece in map(str.encode, ids):
            self._never_joined[list(piece[:-1]), list(piece[1:])] = False

    def _fallback(self, character: str) -> list[int]:
        if self._model.is_byte(self._byte_ids[0]):
            return [self._byte_ids[byte] for byte in character.encode()]
        return [self._model.unk_id()]

    def _packed_ids(self, segment: str) -> bytes:
        ids = array("i")
        for i, part in enumerate(self._symbol.split(segment)):
            ids.extend([self._model.piece_to_id(part)] if i % 2 else self._stream(part))
        return ids.tobytes()

    def _as_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split ids into lists at the offsets, collapsing consecutive unknown ids in each list."""
        unk_positions = np.flatnonzero(ids == self._model.unk_id())
        duplicates = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], offsets
        )
        offsets = offsets - duplicates.searchsorted(offsets).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, duplicates))

    def encode(self, texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).to_pylist()
        normalised = [self._model.normalize(text) if text else b"" for text in raw]
        data, offsets = to_byte_buffers(pa.array(normalised, pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        ids, id_offsets = to_byte_buffers(
            self._cache.joined_ids(data, np.flatnonzero(is_boundary), offsets)
        )
        return self._as_lists(ids.view(np.int32), id_offsets // 4)


class _Decoder:
    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        pieces = [model.id_to_piece(i) for i in range(len(model))]

        def decode_piece(i: int) -> bytes:
            if model.is_byte(i):
                return bytes.fromhex(pieces[i][3:5])
            if model.is_control(i) or model.is_unknown(i):
                return model.decode([i]).encode()
            return pieces[i].replace(SPACE_MARK, " ").encode()

        self._surfaces = pa.array(map(decode_piece, range(len(model))), pa.binary())
        self._unknown = model.unk_id()
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._opens_with_space = np.array(
            [adds_space and p[0] == SPACE_MARK for p in pieces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = to_byte_buffers(self._surfaces.take(ids))
        offsets = piece_offsets[
            np.cumsum([0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()])
        ]
        first_nonempty = np.searchsorted(piece_offsets, offsets[:-1], side="right") - 1
        # Control tokens emit no bytes, but a multi-byte character cannot span one.
        control_offsets = piece_offsets[1:][np.diff(piece_offsets) == 0]
        texts = []
        for start, end, first in zip(offsets, offsets[1:], first_nonempty):
            bounds = [
                start,
                *control_offsets[slice(*control_offsets.searchsorted([start, end]))],
                end,
            ]
            text = "".join(
                str(data[a:b], "utf-8", "surrogateescape") for a, b in pairwise(bounds)
            )
            added_space = end > start and self._opens_with_space[ids[first]]
            texts.append(_ESCAPED_BYTE.sub("\ufffd", text[1:] if added_space else text))
        return pa.array(texts, pa.string())


def encode_pieces(text: Column, model_path: str) -> Column:
    """Encode text as an array of token ids, without BOS or EOS. Null or empty text yields no ids.

    Out-of-vocabulary characters use byte fallback. If the model has no byte pieces, each run of
    such characters becomes one unknown id. User-defined symbols are never split. Merge ties are
    broken leftmost first. Text is never truncated, and no other column is read.
    """
    encoder = cache_per_worker(_Encoder, Path(model_path).read_bytes())
    return apply_in_slices(lambda texts: encoder().encode(texts), text, "array<int>")


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text. A null or empty array yields an empty string.

    Control ids produce no output, and null or out-of-range ids are treated as the unknown id. Each
    invalid UTF-8 byte becomes U+FFFD. The whitespace marker U+2581 is decoded as a space.
    """
    decoder = cache_per_worker(_Decoder, Path(model_path).read_bytes())
    return apply_in_slices(lambda id_lists: decoder().decode(id_lists), ids, "string")


def encode_and_decode(text: Column, model_path: str) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text for round-trip validation.

    Selecting both via ``encode_pieces`` and ``decode_pieces`` would make Spark encode each text twice.
    """
    model_proto = Path(model_path).read_bytes()
    encoder = cache_per_worker(_Encoder, model_proto)
    decoder = cache_per_worker(_Decoder, model_proto)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder().decode(ids)], ["ids", "decoded"]
        )

    return apply_in_slices(round_trip, text, "ids array<int>, decoded string")
