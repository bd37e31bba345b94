"""Tokenize batches of text into hashed words and word n-grams."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagemill.llm.arrays import Lists, splitmix64, offsets, concat_ranges

# Sentinel for word separators. This byte never occurs in valid UTF-8.
SEPARATOR_BYTE = 0xFF

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to ``SEPARATOR_BYTE``."""
    return re.sub(separator_pattern, bytes([SEPARATOR_BYTE]), bytes(range(256)).lower())


NOT_SPACE = _build_translation_table(rb"[\x20\x09-\x0d]")
ALPHANUMERIC = _build_translation_table(rb"[^0-9a-z\x80-\xff]")


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )


def word_bytes(texts: pa.Array, translation_table: bytes) -> Lists:
    """Return the translated UTF-8 bytes of each text, with ``SEPARATOR_BYTE`` at both ends.

    Nulls are treated as empty strings.
    """
    delimited = [
        b"%c%b%c" % (SEPARATOR_BYTE, text or b"", SEPARATOR_BYTE)
        for text in texts.cast("binary").to_pylist()
    ]
    data = np.frombuffer(b"".join(delimited).translate(translation_table), np.uint8)
    return Lists(data, offsets(np.fromiter(map(len, delimited), np.int64)))


def word_hashes(texts: pa.Array, translation_table: bytes) -> Lists:
    """Return the 64-bit hashes of the words in each text, in order."""
    data = word_bytes(texts, translation_table)
    boundaries = np.flatnonzero(np.diff(data.values == SEPARATOR_BYTE)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Read each word in 8-byte chunks. The word hash is the sum of its chunk hashes.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, chunk_counts, 8)
    bytes_left = np.repeat(ends, chunk_counts) - chunk_starts
    padded = np.pad(data.values, (0, 8))
    chunks = np.ndarray(len(data.values), "<u8", padded, strides=(1,))[chunk_starts]
    chunk_hashes = splitmix64(
        splitmix64(chunks & _LOW_BYTE_MASKS[bytes_left.clip(max=8)])
        + bytes_left.view(np.uint64)
    )
    return Lists(
        np.diff(offsets(chunk_hashes)[offsets(chunk_counts)]),
        np.searchsorted(starts, data.bounds),
    )


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each position, zero-padding past the end."""
    padded = np.pad(words, (0, size))
    hashes = words.copy()
    for offset in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(words)]
    return splitmix64(hashes)


def distinct(lists: Lists) -> Lists:
    """Deduplicate each list and sort it in ascending order."""
    sorted_lists = Lists(lists.values.copy(), lists.bounds)
    for values in sorted_lists:
        values.sort()
    is_first = np.ones(len(sorted_lists.values) + 1, bool)
    is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
    is_first[sorted_lists.bounds] = True
    return sorted_lists.where(is_first[:-1])


def shingle_sets(texts: pa.Array, size: int) -> Lists:
    """Return the distinct hashes of the ``size``-word shingles in each text.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    words = word_hashes(texts, NOT_SPACE)
    shingles = ngram_hashes(words.values, size)
    is_valid = words.remaining() >= size
    for text_index in np.flatnonzero((words.sizes > 0) & (words.sizes < size)):
        start, end = words.bounds[text_index : text_index + 2]
        shingles[start] = ngram_hashes(words.values[start:end], size)[0]
        is_valid[start] = True
    return distinct(Lists(shingles, words.bounds).where(is_valid))
