"""Passages of a text in which the same words repeat over and over.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are equal) that
holds the period at least ``MIN_REPEATS`` times and cannot be made longer.  Comparing a text
with itself at every distance would take the square of its length.  Instead, for each
dyadic scale ``t`` a string synchronising set picks positions by their content alone: a
position stays if the least hash among the ``t``-word windows that start up to ``t`` words
behind it belongs to the first or the last of them.  Equal contexts of ``2t`` words are
picked alike, so every run with a period from ``t`` to ``2t - 1`` holds two picked positions
with equal contexts one period apart, and the nearest equal context is never nearer.  Such
pairs propose a period, and comparing words from there in both directions gives the run.

Windows inside a run of a period of at most ``t / 4`` are left out of the set of scale
``t``: all their hashes tie.  Those small periods are supplied by the scales below, and the
smallest ones, up to 3, by direct comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.llm.text import mix, split_words, text_slices

MIN_REPEATS = 4
MIN_WORDS = 6
FIRST_SCALE = 4
_LAST = np.uint64(2 ** 64 - 1)
_RESULT = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _small_periods(words: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of the periods below ``FIRST_SCALE``."""
    found = []
    for period in range(1, FIRST_SCALE):
        same = np.zeros(len(words) + 2, np.int8)
        same[1:len(words) - period + 1] = words[:-period] == words[period:]
        turns = np.flatnonzero(np.diff(same))
        first, length = turns[::2], np.diff(turns)[::2] + period
        whole = length >= MIN_REPEATS * period
        if period > 1:  # all words equal: the period is 1
            whole &= ~np.all([words[first] == words[np.minimum(first + i, len(words) - 1)] for i in range(1, period)], axis=0)
        found.append(np.column_stack([first[whole], length[whole], np.full(whole.sum(), period)]))
    return np.concatenate(found)


def _windows_inside(runs: np.ndarray, scale: int, size: int) -> np.ndarray:
    """Which windows of ``scale`` words lie in a run with a period of at most a quarter of it."""
    runs = runs[(4 * runs[:, 2] <= scale) & (runs[:, 1] >= scale)]
    steps = np.bincount(runs[:, 0], minlength=size + 1) - np.bincount(runs[:, 0] + runs[:, 1] - scale + 1, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _synchronising(hashes: np.ndarray, scale: int, left_out: np.ndarray) -> np.ndarray:
    """The positions picked at ``scale``, given the hash of the window that starts at each."""
    order = np.where(left_out, _LAST, mix(hashes))
    low, width = order, 1
    while width < scale:
        low = np.minimum(low, np.roll(low, -width))
        width *= 2
    end = np.roll(order, -scale)
    low = np.minimum(low, end)
    return np.flatnonzero((low != _LAST) & ((low == order) | (low == end)))


def _reach(same_from, limit: int) -> int:
    """How many comparisons hold in a row, looking at ever larger pieces."""
    at, piece = 0, 64
    while at < limit:
        same = same_from(at, min(at + piece, limit))
        if not same.all():
            return at + int(same.argmin())
        at, piece = at + piece, piece * 2
    return limit


def _run_at(words: np.ndarray, at: int, period: int) -> tuple[int, int, int]:
    """The longest stretch around ``at`` whose words equal those ``period`` later."""
    ahead = _reach(lambda a, b: words[at + a:at + b] == words[at + period + a:at + period + b], len(words) - at - period)
    back = _reach(lambda a, b: (words[at - b:at - a] == words[at + period - b:at + period - a])[::-1], at)
    return at - back, back + ahead + period, period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, length, period) in numbered words of texts of up to ``longest`` words.

    The texts lie end to end, with a number of its own behind each, so no run crosses them.
    """
    runs = _small_periods(words)
    hashes = mix(words.astype(np.uint64) + np.uint64(1))
    for width in (1, 2):
        hashes = mix(hashes) + np.roll(hashes, -width)
    scale = FIRST_SCALE
    while MIN_REPEATS * scale <= longest:
        picked = _synchronising(hashes, scale, _windows_inside(runs, scale, len(words)))
        hashes = mix(hashes) + np.roll(hashes, -scale)  # from here on of the contexts
        picked = picked[np.argsort(hashes[picked], kind="stable")]
        apart = np.diff(picked)
        near = (hashes[picked[1:]] == hashes[picked[:-1]]) & (apart >= scale) & (apart < 2 * scale)
        found = []
        for period in np.unique(apart[near]).tolist():
            places, next_place = np.sort(picked[:-1][near & (apart == period)]), 0
            while next_place < len(places):
                found.append(_run_at(words, int(places[next_place]), period))
                next_place = np.searchsorted(places, sum(found[-1][:2]) - period)
        if found:
            found = np.array(found)
            runs = np.concatenate([runs, found[found[:, 1] >= MIN_REPEATS * found[:, 2]]])
        scale *= 2
    return runs


def _size_classes(sizes: np.ndarray):
    """Texts of like length together, so that short ones are not searched for long periods."""
    classes = np.frexp(sizes)[1]
    for each in np.unique(classes[sizes >= MIN_WORDS]):
        yield np.flatnonzero(classes == each)


def text_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Runs (text, start, length, period) of numbered words, text ``i`` having ``starts[i]:starts[i + 1]``."""
    sizes, found = np.diff(starts), [np.zeros((0, 4), np.int64)]
    for texts in _size_classes(sizes):
        size = sizes[texts]
        ends = np.cumsum(size + 1)
        own = np.empty(ends[-1], np.int64)
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        own[inside] = words[np.arange(size.sum()) + np.repeat(starts[texts] - (np.cumsum(size) - size), size)]
        own[~inside] = words.max() + 1 + np.arange(len(texts))
        runs = find_runs(own, int(size.max()))
        text = np.searchsorted(ends, runs[:, 0], "right")
        found.append(np.column_stack([texts[text], runs[:, 0] - (ends - size - 1)[text], runs[:, 1:]]))
    runs = np.concatenate(found)
    runs = runs[runs[:, 2] >= MIN_WORDS]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: pa.Array, starts: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts with one period left of each run, words joined by single spaces."""
    first = starts[runs[:, 0]] + runs[:, 1]
    steps = np.bincount(first + runs[:, 3], minlength=len(words) + 1) - np.bincount(first + runs[:, 2], minlength=len(words) + 1)
    kept = np.cumsum(steps)[:len(words)] == 0
    edges = np.append(0, np.cumsum(kept))[starts]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words.filter(pa.array(kept))), " ")


def _of_texts(texts: pa.Array) -> pa.Array:
    parts = []
    for low, high in text_slices(texts):
        words, starts = split_words(texts.slice(low, high - low))
        runs = text_runs(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), starts)
        edges = np.searchsorted(runs[:, 0], np.arange(high - low + 1))
        items = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(_RUN))
        parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(edges, pa.int32()), items), _collapsed(words, starts, runs)],
                                                names=["runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())]))


def periodic_runs(text: Column) -> Column:
    """A struct of a text's ``runs`` and of the text ``collapsed`` to one period of each.

    Words are runs of characters other than ASCII white space, numbered from 0; ``runs`` come by
    start, then period, and have at least ``MIN_WORDS`` words.  A word goes if any run holds it
    behind that run's first period.  Null and blank texts have no runs and collapse to an empty
    string.  A text is searched whole in one task, in about 200 bytes a word.
    """
    return F.arrow_udf(_of_texts, _RESULT)(text)
