"""Compute 64-bit hashes of words and word n-grams directly from the bytes of an Arrow array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """Word hashes and positions for a batch of texts, flattened in input order."""

    hashes: np.ndarray
    text_no: np.ndarray  # index of the text containing each word
    starts: np.ndarray  # byte offset of each word within its text
    lengths: np.ndarray  # length of each word in bytes
    bounds: np.ndarray  # the words of text i are the slice bounds[i]:bounds[i + 1]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and a mask of those that do not cross a text boundary."""
        hashes = ngram_hashes(self.hashes, n)
        return hashes, self.text_no[: len(hashes)] == self.text_no[n - 1 :]


def split_exact_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = concat_text_bytes(texts)
    return _extract_words(data, offsets, (data != 32) & ((data < 9) | (data > 13)))


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase texts and split on whitespace and ASCII, Latin-1 or typographic punctuation."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    word_mask = (data > 127) | (data - ord("a") < 26) | (data - ord("0") < 10)
    latin = np.flatnonzero(data == 0xC2)
    typographic = np.flatnonzero(data == 0xE2)
    typographic = typographic[data[typographic + 1] == 0x80]
    word_mask[
        np.r_[latin, latin + 1, typographic, typographic + 1, typographic + 2]
    ] = False
    return _extract_words(data, offsets, word_mask)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with eight spaces around each; return the UTF-8 bytes and text offsets.

    ``texts`` must not contain nulls.
    """
    padding = b" " * 8
    encoded = texts.cast(pa.large_binary()).to_pylist()
    offsets = np.cumsum([len(padding), *[len(text) + len(padding) for text in encoded]])
    return np.frombuffer(padding.join([b"", *encoded, b""]), np.uint8), offsets


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into one hash."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, n):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer: a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    bounds = np.searchsorted(starts, offsets)
    text_no = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hashes = _hash_words(data, starts, lengths)
    return Words(hashes, text_no, starts - offsets[text_no], lengths, bounds)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to a per-word loop for rare long words."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
