"""Vectorized word tokenization and hashing for text batches. Words split on ASCII whitespace."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from couponworks.llm.batches import lengths_to_offsets, pack, unpack

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps letter and digit bytes to their word shape character, and all other bytes to 0.
_SHAPE_OF_BYTE = np.zeros(256, np.uint8)
_SHAPE_OF_BYTE[[*ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[[*ascii_uppercase.encode()]] = ord("A")
_SHAPE_OF_BYTE[[*digits.encode()]] = ord("0")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    ``codes`` holds each word's index into ``distinct``, and ``lengths`` each text's word count.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = True) -> "Words":
        """Split texts, which must be non-null, into words. ``lower`` lowercases ASCII only."""
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        words = parts.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        lengths = np.diff(lengths_to_offsets(non_empty)[parts.offsets.to_numpy()])
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy()[non_empty],
            lengths,
        )

    def with_ends(self) -> "Words":
        """Append an end marker to each text: the empty string, which is never a real word."""
        codes = np.insert(self.codes, np.cumsum(self.lengths), len(self.distinct))
        return Words(
            pa.concat_arrays([self.distinct, pa.array([b""])]), codes, self.lengths + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return _hash_values(self.distinct)

    def ending_hashes(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each distinct word's suffix of ``n_bytes`` bytes."""
        return _hash_with_dictionary_encoding(
            pc.binary_slice(self.distinct, -n_bytes, 2**31 - 1)
        )

    def shape_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word's shape, e.g. ``Aa0!!`` for ``Buy24!!``."""
        data, lengths = unpack(self.distinct, np.uint8)
        char_classes = _SHAPE_OF_BYTE[data]
        offsets = lengths_to_offsets(lengths)
        keep_mask = char_classes == 0
        keep_mask[1:] |= char_classes[1:] != char_classes[:-1]
        keep_mask[offsets[:-1][lengths > 0]] = True
        shapes = np.where(char_classes == 0, data, char_classes)[keep_mask]
        return _hash_with_dictionary_encoding(
            pack(shapes, np.diff(lengths_to_offsets(keep_mask)[offsets]))
        )


def ngram_hashes(
    word_hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and the n-gram count of each text.

    A text with fewer than ``n`` words yields one n-gram of all its words, or none if it is empty.
    """
    padded = np.insert(word_hashes, np.repeat(np.cumsum(lengths), n - 1), 0)
    rolling_hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for shift in range(n):
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        rolling_hashes *= _HASH_MULTIPLIER
    counts = np.maximum(lengths - n + 1, lengths > 0)
    n_skipped = (lengths_to_offsets(lengths + n - 1) - lengths_to_offsets(counts))[:-1]
    hashes = rolling_hashes[np.arange(counts.sum()) + np.repeat(n_skipped, counts)]
    return (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER, counts


def _hash_values(values: pa.Array) -> np.ndarray:
    digests = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values))


def _hash_with_dictionary_encoding(values: pa.Array) -> np.ndarray:
    encoded = values.dictionary_encode()
    return _hash_values(encoded.dictionary)[encoded.indices.to_numpy()]
