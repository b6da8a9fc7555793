"""Find and collapse stretches of text that repeat themselves word for word.

A run is a longest stretch whose words recur after a fixed number of words, its
period: "buy now buy now buy now buy now".  Runs are found without trying
periods, in an enhanced suffix array (suffix array, ranks, and lengths of common
prefixes) over the word numbers of many texts:

* Suffixes that share a prefix of ``depth`` words are neighbours, an interval.
  If suffixes ``i`` and ``i + depth`` both belong to it, the prefix stands
  twice in a row at ``i``.
* Only suffixes outside an interval's largest child are looked up, forwards and
  backwards, so that all lookups together take n log n steps.
* A pair whose suffixes lie in different children can't be moved to the right,
  so each run has one such pair.  Moved to the left as far as it goes, it
  gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiwatch.llm.words import in_parts, join_words, split_words

#: Bytes of text that share one suffix array.
TOGETHER = 4 << 20
#: Words compared for all pairs at once, before those that still agree are compared one by one.
STEPS = 64

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _suffix_array(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in ascending order, and each one's place in that order.

    The order by the first words is refined by that of the words behind them,
    twice as many in each step, where suffixes still agree.
    """
    order = np.argsort(keys)
    opens = np.diff(keys[order], prepend=-2) != 0
    slots = np.arange(len(keys))
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, slots, 0))
    tied, words = slots[~(opens & np.append(opens[1:], True))], 1
    while len(tied):
        at = order[tied]
        both = rank[at] * len(keys) + rank[at + words]
        best = np.argsort(both)
        order[tied] = at = at[best]
        opens = np.diff(both[best], prepend=-1) != 0
        rank[at] = np.maximum.accumulate(np.where(opens, tied, 0))
        tied = tied[~(opens & np.append(opens[1:], True))]
        words *= 2
    return order, rank


def _agreement(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, for each pair of positions."""
    length = np.zeros(len(a), np.int64)
    same = np.arange(len(a))
    for n in range(STEPS):
        same = same[keys[a[same] + n] == keys[b[same] + n]]
        if not len(same):
            return length
        length[same] = n + 1
    for pair in same.tolist():
        i, j, size = int(a[pair]) + STEPS, int(b[pair]) + STEPS, STEPS
        while True:
            size = min(size * 4, len(keys) - max(i, j))
            differs = keys[i:i + size] != keys[j:j + size]
            first = int(differs.argmax())
            if differs[first]:
                length[pair] = i + first - int(a[pair])
                break
            i, j = i + size, j + size
    return length


def _common_prefixes(keys: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many words each suffix in the order shares with the one before it.

    Only suffixes whose preceding word differs are compared.  Others share one
    word less than the suffix that starts a word earlier.
    """
    before = order[rank - 1]
    compared = keys[np.arange(len(keys)) - 1] != keys[before - 1]
    compared[0] = True
    at = np.flatnonzero(compared)
    length = np.zeros(len(keys), np.int64)
    length[at] = _agreement(keys, at, before[at])
    last = at[np.cumsum(compared) - 1]
    return (length[last] - (np.arange(len(keys)) - last))[order]


def _nearest_lower(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the last one before it that is lower, and the first one after it that isn't higher."""
    values = depth.tolist()
    left, right, stack = [0] * len(values), [len(values)] * len(values), []
    # slots of depth 0 count only beside deeper ones
    for slot in np.flatnonzero(np.convolve(depth > 0, [1, 1, 1], "same")).tolist():
        value = values[slot]
        while stack and values[stack[-1]] >= value:
            right[stack.pop()] = slot
        if value:
            left[slot] = stack[-1]
        stack.append(slot)
    return np.array(left), np.array(right)


def _children(depth: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """First and last suffix of each child but the largest, with those of its interval, and the shared words.

    Intervals of fewer than ``least`` suffixes are left out.
    """
    left, right = _nearest_lower(depth)
    border = np.flatnonzero(depth)
    border = border[np.lexsort((border, depth[border], left[border]))]
    first, shared = left[border], depth[border]
    opens = (np.diff(first, prepend=-1) != 0) | (np.diff(shared, prepend=-1) != 0)
    starts = np.flatnonzero(opens)
    if not len(starts):
        return (border,) * 5
    interval = np.cumsum(opens) - 1
    end = np.maximum.reduceat(right[border], starts)
    # each border starts a child, and one more begins with the interval
    child_end = np.where(np.append(opens[1:], True), end[interval], np.append(border[1:], 0))
    of = np.concatenate([interval, np.arange(len(starts))])
    start, stop = np.concatenate([border, first[starts]]), np.concatenate([child_end, border[starts]])
    by_size = np.lexsort((stop - start, of))
    smaller = by_size[np.append(np.diff(of[by_size]) == 0, False)]
    smaller = smaller[(end - first[starts])[of[smaller]] >= least]
    of = of[smaller]
    return start[smaller], stop[smaller], first[starts][of], end[of], shared[starts][of]


def find_runs(words: np.ndarray, sizes: np.ndarray, min_periods: int, min_words: int) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of every run, in ascending order.

    ``words`` are the texts' word numbers (0 and up) one after another,
    ``sizes`` their numbers of words.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Words of different texts differ, and so does what ends each text.
    width = int(words.max(initial=0)) + 2
    keys = np.full(len(words) + len(sizes) + 1, -1)
    ends = np.cumsum(sizes + 1)
    keys[ends] = np.arange(len(sizes)) * width
    keys[np.arange(len(words)) + text + 1] = text * width + words + 1

    order, rank = _suffix_array(keys)
    start, stop, first, end, depth = _children(_common_prefixes(keys, order, rank), min_periods)
    n = stop - start
    child = np.repeat(np.arange(len(n)), n)
    at = order[np.arange(len(child)) + np.repeat(start - (np.cumsum(n) - n), n)]

    def together(i: np.ndarray, of: np.ndarray) -> np.ndarray:
        place = rank[np.maximum(i, 0)]
        return (i > 0) & (place >= first[of]) & (place < end[of])

    found = []
    for other, square in ((at + depth[child], at), (at - depth[child], at - depth[child])):
        place = rank[np.maximum(other, 0)]
        hit = together(other, child) & ((place < start[child]) | (place >= stop[child]))
        found.append((square[hit], child[hit]))
    at, child = map(np.concatenate, zip(*found))
    for k in range(1, min_periods - 1):
        stays = together(at - k * depth[child], child)
        at, child = at[stays], child[stays]
    period = depth[child]
    last = len(keys) - 1
    begin = at - _agreement(keys[::-1], last - (at - 1), last - (at + period - 1))
    stop = at + 2 * period
    # the same stretch is found for each multiple of its period
    best = np.lexsort((period, stop, begin))
    best = best[(np.diff(begin[best], prepend=-1) != 0) | (np.diff(stop[best], prepend=-1) != 0)]
    best = best[(stop - begin)[best] >= min_words]
    begin, stop, period = begin[best], stop[best], period[best]
    of = np.searchsorted(ends, begin)
    found = of, begin - (ends[of] - sizes[of]), stop - begin, period
    return tuple(x[np.lexsort((period, begin))] for x in found)


def _collapse(texts: pa.Array, min_periods: int, min_words: int) -> pa.StructArray:
    words, sizes = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text, start, length, period = find_runs(numbers, sizes, min_periods, min_words)
    # mark where repeats begin and end, and keep the words outside all of them
    before = np.cumsum(sizes) - sizes
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, before[text] + start + period, 1)
    np.add.at(depth, before[text] + start + length, -1)
    kept = np.cumsum(depth)[:-1] == 0
    n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[np.cumsum(sizes)], prepend=0)
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"]))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), runs, join_words(words.filter(pa.array(kept)), n_kept)], ["n_words", "runs", "text"])


def collapse_runs(text: Column, min_periods: int = 4, min_words: int = 6) -> Column:
    """A struct of ``n_words``, ``runs`` and the collapsed ``text``.

    ``runs`` lists every run of at least ``min_periods`` periods (2 or more)
    and ``min_words`` words as (start, length, period), counted in words from
    0, by start and then period.  The period is the smallest that fits.  Runs
    may overlap.  A word goes if it lies in a run behind its first period; the
    others are joined by a space.

    Whole texts are searched, each on its own, in memory that grows with the
    longest text.  Words compare as they are written.  A null text has no
    words and becomes the empty text.
    """
    if min_periods < 2:
        raise ValueError("min_periods must be 2 or more")

    @F.arrow_udf(f"struct<n_words: bigint, runs: {RUNS}, text: string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_collapse(part, min_periods, min_words) for part in in_parts(texts, TOGETHER)]
            yield pa.concat_arrays(parts) if parts else _collapse(texts, min_periods, min_words)

    return collapse(text)
