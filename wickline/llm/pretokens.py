"""Batched byte-level BPE: split texts into pre-tokens and encode each distinct pre-token once.

The tokenizer's regex separates letters, digits, punctuation and whitespace. This module splits only
where the bytes guarantee that the regex would split too. Around apostrophes, whitespace runs and
non-ASCII characters, a few pre-tokens may stay joined, and the tokenizer splits them during
encoding. Token ids therefore never depend on this module matching the tokenizer's Unicode handling.
"""

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.batches import VectorizedSegmentCache, to_byte_buffers

ID_BYTES = 4

_UNSURE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _SPACE, _WIDE, _CONTINUATION = range(8)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_byte_level_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file as text. Raise ValueError unless it is plain byte-level BPE."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _UNSURE, np.uint8)
    byte_classes[list(string.ascii_letters.encode())] = _LETTER
    byte_classes[list(string.digits.encode())] = _DIGIT
    byte_classes[list(string.punctuation.encode())] = _SIGN
    byte_classes[list(string.whitespace.encode())] = _SPACE
    byte_classes[ord("'")] = _APOSTROPHE
    byte_classes[0x80:0xC0] = _CONTINUATION
    byte_classes[0xC0:] = _WIDE
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    byte_classes[[0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
    return byte_classes


def _build_boundary_table() -> np.ndarray:
    is_boundary = np.zeros((8, 8), bool)
    is_boundary[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]] = True
    is_boundary[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE]] = True
    is_boundary[_SIGN, [_LETTER, _DIGIT]] = True
    is_boundary[[_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _WIDE], _SPACE] = True
    return is_boundary.ravel()


def _build_byte_alphabet() -> str:
    """Build the byte-to-character mapping used by byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    extra_code_points = count(256)
    return "".join(
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    )


class ByteLevelEncoder:
    """Per-worker tokenizer with a pre-token cache."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._is_letter = lru_cache(2**16)(
            lambda char: len(pre_tokenize(f"a{char}")) == 1
        )
        self._has_special_words = any(
            self._is_word(token.content) for token in added_tokens
        )
        self._alphabet = _build_byte_alphabet()
        self._kinds = _build_byte_classes()
        self._cuts = _build_boundary_table()
        self.cache = VectorizedSegmentCache(self._encode)

    def _is_word(self, text: str) -> bool:
        """Return whether the text is a single pre-token of letters with an optional leading space."""
        return all(map(self._is_letter, text.removeprefix(" ")))

    def _encode(self, pretokens: Sequence[str]) -> Iterator[bytes]:
        """Encode pre-tokens. Words skip pre-tokenization, which costs more than their BPE merges."""
        apply_bpe = self._tokenizer.model.tokenize
        for pretoken in pretokens:
            if self._is_word(pretoken) and not self._has_special_words:
                byte_chars, _ = codecs.charmap_decode(
                    pretoken.encode(), "strict", self._alphabet
                )
                ids = [token.id for token in apply_bpe(byte_chars)]
            else:
                ids = self._tokenizer.encode(pretoken, add_special_tokens=False).ids
            yield array("I", ids).tobytes()

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pre-token boundary offsets in concatenated texts. Special tokens are not split."""
        byte_classes = self._kinds[data]
        continuation_indices = np.flatnonzero(byte_classes == _CONTINUATION)
        for _ in range(3):
            byte_classes[continuation_indices] = byte_classes[continuation_indices - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[byte_classes[:-1] * 8 + byte_classes[1:]]
        for pattern in self._special:
            for match in pattern.finditer(data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian uint32 token ids."""
        data, offsets = to_byte_buffers(texts)
        return self.cache.joined_ids(data, self.cuts(data, offsets), offsets)
