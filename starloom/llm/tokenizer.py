"""Tokenize text with a byte-level BPE file from the ``tokenizers`` library, encoding each distinct piece once.

A byte-level BPE tokenizer never merges across its pre-tokenizer's boundaries. Texts are therefore split
at a subset of those boundaries, and pieces that a worker has already encoded are served from a bounded
cache. The token ids are identical to encoding each full text with ``add_special_tokens=False``.
"""

import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.batches import to_binary_array, get_binary_buffers
from starloom.llm.corpus import select_texts
from starloom.llm.memo import DirectMappedCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MEMO_PIECES = 1 << 20
"""Number of slots in each worker's cache, at 48 bytes per slot."""

_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_LETTER, _PUNCTUATION, _NO_SPACE = 1, 2, 4
# Byte patterns for each character class. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_CLASS_PATTERNS = {
    _LETTER: rb"[A-Za-z]",
    _PUNCTUATION: rb"[!-/:-@\[-`{-~]",
    _NO_SPACE: rb"[!-~\xC3-\xE0\xE4-\xF4]",
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        flag
        for flag, pattern in _CLASS_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)


class PieceEncoder:
    """Batch text encoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if tokenizer.normalizer is not None or not is_supported:
            raise ValueError(
                "the tokenizer must be byte-level, with no normaliser and no added prefix space"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._merge = tokenizer.model.tokenize
        added_token_patterns = (
            re.escape(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._has_added = re.compile(b"|".join(added_token_patterns) or b"(?!)").search
        self.id_type = np.dtype(
            np.uint16 if max(tokenizer.get_vocab().values()) < 1 << 16 else np.uint32
        )
        self._recall = DirectMappedCache(self._ask, MEMO_PIECES)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        data, text_offsets = get_binary_buffers(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        id_bytes, piece_offsets = get_binary_buffers(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        offsets = (
            piece_offsets[np.searchsorted(split_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        return np.insert(
            id_bytes.view(self.id_type), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets where the input can be split without breaking a token.

        Splits fall before a space, or on both sides of a line feed, that directly precedes non-whitespace, and
        between a letter and punctuation. Texts that contain an added token are not split.
        """
        raw_bytes = data.tobytes()
        byte_classes = np.frombuffer(raw_bytes.translate(_BYTE_CLASS_TABLE), np.uint8)
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[text_offsets] = True
        precedes_non_space = (byte_classes[1:] >= _NO_SPACE) & ~split_mask[1:-1]
        is_last_line_feed = (data[:-1] == ord("\n")) & precedes_non_space
        split_mask[:-2] |= (
            data[:-1] == ord(" ")
        ) & precedes_non_space | is_last_line_feed
        split_mask[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
            byte_classes[1:] & _PUNCTUATION > 0
        ) | is_last_line_feed
        for start, end in pairwise(text_offsets.tolist()):
            if self._has_added(raw_bytes, start, end):
                split_mask[start + 1 : end] = False
        return np.flatnonzero(split_mask)

    def _ask(self, piece: bytes) -> bytes:
        """Encode one piece as packed token ids. Plain Latin words skip pre-tokenization, which halves the cost."""
        text = piece.decode()
        if _LATIN_WORD_PATTERN.fullmatch(text) and not self._has_added(piece):
            token_ids = [
                token.id
                for token in self._merge(
                    charmap_decode(piece, "strict", _BYTE_ALPHABET)[0]
                )
            ]
        else:
            token_ids = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        return array(self.id_type.char, token_ids).tobytes()


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> PieceEncoder:
    """Return the per-process encoder, so that its cache is reused across tasks."""
    # Disable tokenizer parallelism because Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(tokenizer_json)


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file to the workers, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


def to_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` to the documents after replacing invalid UTF-8 bytes with U+FFFD."""
    return select_texts(
        docs.selectExpr("doc_id", "make_valid_utf8(CAST(text AS STRING)) AS text")
    )
