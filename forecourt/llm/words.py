"""Tokenize texts into lowercase words without punctuation."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import to_binary_array, flatten_bytes

# Matches a character from a script written without spaces, or a non-ASCII separator.
_WORD_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"


class Words(NamedTuple):
    """Dictionary-encoded tokens, so each distinct word only needs to be processed once.

    Text ``i`` has the words ``vocabulary[c]`` for ``c`` in ``codes[offsets[i]:offsets[i+1]]``.
    """

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_normalized(texts: pa.Array, also: bytes = b"") -> Words:
    """Split texts into lowercase, NFKC-normalized tokens.

    A token is a run of letters, digits and the ASCII characters in ``also``. Each Chinese or
    Japanese character is a separate token.
    """
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_BREAK_PATTERN, r" \1 ")
    )
    word_byte_table = bytes(
        byte > 127 or chr(byte).isalnum() or byte in also for byte in range(256)
    )
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]

    word_bytes = data[is_word_byte]
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.dictionary_encode()
    raw_vocabulary = encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    return Words(
        [unicodedata.normalize("NFKC", word) for word in raw_vocabulary],
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )
