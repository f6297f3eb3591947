"""Text tokenization on Spark executors."""

import json
import os
import re
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm.batches import to_binary_array, flatten_bytes
from forecourt.sources.files import FileSystem

END_ID = 0
ID_TYPE = np.dtype("<u4")

# Each Python worker caches the token ids of this many short pieces of text, using about 80 MB.
_REMEMBERED_PIECES = 500_000
_SHORT_PIECE_LENGTH = 40

# Byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")

# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_END_TABLE = bytes(
    byte not in _WHITESPACE_END_BYTES for byte in range(256)
)


def default_tokenizer() -> str:
    """Return the URI of the byte-level BPE tokenizer in the local TOKENIZER_DIR folder."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def _splits_at_words(config: dict) -> bool:
    """Return whether tokens are guaranteed not to cross the boundaries from ``_piece_offsets``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits where whitespace begins, and between a word and a single newline, comma or period.
    """
    is_non_whitespace_end = np.frombuffer(
        data.tobytes().translate(_NON_WHITESPACE_END_TABLE), bool
    ).copy()
    # No two-byte whitespace character has a lead byte above 0xC2.
    is_non_whitespace_end[1:] |= data[:-1] > 0xC2
    # Characters with lead byte 0xC3 are letters, except the symbols ending in 0x97 and 0xB7.
    lowercased = data | 0x20
    is_accent_lead = data == 0xC3
    is_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | is_accent_lead
    is_letter[1:] |= is_accent_lead[:-1] & (lowercased[1:] != 0xB7)
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_whitespace_end[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[1:-1] |= is_boundary[:-2] & is_newline[:-1] & is_letter[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Encoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, appending ``end_id``.

    A byte-level tokenizer encodes words independently, so each distinct word is encoded once and
    cached, which is several times faster. Other tokenizers receive the full texts.

    ``shared`` holds the tokenizer and the word cache. A Python worker keeps its copy of a
    broadcast variable, so the cache is reused across tasks.
    """

    shared: Broadcast
    by_word: bool
    end_id: int
    largest_id: int

    def _encode_pieces(self, pieces: np.ndarray) -> list[bytes]:
        tokenizer, cache = self.shared.value
        if len(cache) > _REMEMBERED_PIECES:
            # Evict the newer half: frequent pieces are cached early, so later entries are rare.
            for _ in range(len(cache) // 2):
                cache.popitem()
        tokenize_word = tokenizer.model.tokenize

        def encode_piece(piece: bytes) -> bytes:
            text = piece.decode()
            if self.by_word and _SINGLE_WORD_PATTERN.fullmatch(text):
                byte_level_text = piece.decode("latin-1").translate(_ALPHABET)
                ids = [token.id for token in tokenize_word(byte_level_text)]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= _SHORT_PIECE_LENGTH:
                cache[piece] = packed
            return packed

        return [cache.get(piece) or encode_piece(piece) for piece in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must not be null."""
        data, offsets = flatten_bytes(texts)
        piece_offsets = (
            _piece_offsets(data, offsets) if self.by_word else np.unique(offsets)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary.to_numpy(zero_copy_only=False))
        packed, bounds = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        starts = bounds[np.searchsorted(piece_offsets, offsets)] // ID_TYPE.itemsize
        return (
            np.insert(packed.view(ID_TYPE), starts[1:], self.end_id),
            np.diff(starts) + 1,
        )


def load_encoder(
    spark: SparkSession, path: str | None = None, end_id: int = END_ID
) -> Encoder:
    """Load and broadcast a ``tokenizers`` JSON file, so executors do not need access to it."""
    config_json = FileSystem(spark).read_text(path or default_tokenizer())
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(
        shared=spark.sparkContext.broadcast((tokenizer, {})),
        by_word=_splits_at_words(json.loads(config_json)),
        end_id=end_id,
        largest_id=max(end_id, *tokenizer.get_vocab().values()),
    )
