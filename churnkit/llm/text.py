"""Words and word shingles of whole Arrow text columns, kept as flat arrays.

A word is a run of characters other than ASCII white space.  All functions
take a column of texts and treat a null text as an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20):
    """Cut a column into runs of texts of about ``max_bytes``, a longer text being a run of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    runs = (np.cumsum(sizes) - sizes) // max_bytes
    edges = np.flatnonzero(np.diff(runs, prepend=-1, append=-1))
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(start), int(end)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words end to end, and for text ``i`` the range ``starts[i]:starts[i + 1]`` of its words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    pieces, edges = lists.flatten(), np.append(0, np.cumsum(pc.list_value_length(lists)))
    full = np.asarray(pc.greater(pc.binary_length(pieces), 0))
    before = np.append(0, np.cumsum(full))
    return pieces.filter(pa.array(full)), before[edges]


def shingle_ranges(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each shingle, and where each text's shingles start.

    A text with fewer words than ``size`` has one shingle, its whole sequence;
    a text without words has none.
    """
    words = np.diff(starts)
    count = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    edges = np.append(0, np.cumsum(count))
    first = np.arange(edges[-1]) + np.repeat(starts[:-1] - edges[:-1], count)
    return first, first + np.repeat(np.minimum(words, size) - 1, count), edges


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    table = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return table[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed one-to-one scramble)."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every shingle of lower-cased words, and where each text's shingles start."""
    words, starts = split_words(pc.utf8_lower(texts))
    hashes = word_hashes(words)
    first, last, edges = shingle_ranges(starts, size)
    out = np.zeros(len(first), np.uint64)
    for step in range(size):
        at = first + step
        inside = at <= last
        out = np.where(inside, mix(out + hashes[np.minimum(at, last)] + np.uint64(step)), out)
    return out, edges


def run_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Cut each text's ``counts`` entries, which lie end to end, into runs of ``size``; where the runs start."""
    runs = -(-counts // size)
    first = np.cumsum(counts) - counts
    return np.repeat(first - size * (np.cumsum(runs) - runs), runs) + size * np.arange(runs.sum())


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, each text with one space before and two behind it, and where each starts."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "  ", "")
    sizes = np.asarray(pc.binary_length(padded), dtype=np.int64)
    edges = np.append(0, np.cumsum(sizes))
    offset = np.frombuffer(padded.buffers()[1], np.int32)[padded.offset] if len(padded) else 0
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)
    return data[offset:offset + edges[-1]], edges
