"""Periodic runs of words, found with an enhanced suffix array and no suffix tree.

A run is a stretch in which words ``period`` apart are equal and that cannot be extended. Its last square, a passage
twice in a row, branches: the word after it differs from the one a period earlier. So the two copies lie in different
children of one interval of suffixes that share exactly ``period`` words. For every such interval, each suffix of its
smaller child asks the inverse suffix array whether the suffix ``period`` words before or after it lies in the other
child. A square found this way is rotated to the left as far as it goes, which gives the run.

All texts of a batch share one suffix array: a word has a number of its own in every text, so texts never match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tokenizer import text_slices

LEAST_WORDS, LEAST_PERIODS = 6, 4
BATCH_CHARS = 500_000
CHECKED_SUFFIXES = 1_000_000


def prefix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for k = 0, 1, ... the rank of every position by its next 2^k words.

    The number of words doubles until all ranks differ; a suffix that ends early comes first.
    """
    size = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    step = 1
    while True:
        after = np.zeros(size, np.int64)
        after[:max(0, size - step)] = ranks[-1][step:].astype(np.int64) + 1
        both = ranks[-1].astype(np.int64) * (size + 1) + after
        order = np.argsort(both, kind="stable")
        found = np.empty(size, np.int32)
        found[order] = np.cumsum(np.append(0, np.diff(both[order]) != 0)[:size])
        if found[order[-1]] == size - 1:
            return order, ranks
        ranks.append(found)
        step *= 2


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from each position ``a`` on equal those from ``b`` on, or those before them ``backwards``."""
    a, b, size = a.astype(np.int64), b.astype(np.int64), len(ranks[0])
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        step = 1 << k
        if backwards:
            inside = np.minimum(a, b) - length >= step
            at_a, at_b = a - length - step, b - length - step
        else:
            inside = np.maximum(a, b) + length + step <= size
            at_a, at_b = a + length, b + length
        near = np.flatnonzero(inside)
        length[near[ranks[k][at_a[near]] == ranks[k][at_b[near]]]] += step
    return length


def _nearest_below(depth: np.ndarray, at: np.ndarray, bound: np.ndarray, step: int) -> np.ndarray:
    """From each position ``at``, the nearest one in the direction ``step`` (1 or -1) with a depth below ``bound``.

    Both ends of ``depth`` are 0, and ``bound`` is 1 or more.
    """
    longest = np.diff(np.flatnonzero(depth == 0)).max(initial=1)
    # lows[k][i] is the least depth of the 2^k positions from i on.
    lows = [depth]
    while 1 << len(lows) <= longest:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    place = at + step
    for k in range(len(lows) - 1, -1, -1):
        begin = place if step > 0 else place - (1 << k) + 1
        held = np.flatnonzero((begin >= 0) & (begin < len(lows[k])))
        passed = held[lows[k][begin[held]] >= bound[held]]
        place[passed] += step << k
    return place


def branching_squares(order: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue.

    ``depth[i]`` is the number of words that the suffixes ``order[i - 1]`` and ``order[i]`` share; 0 at both ends.
    """
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    # Each place where the shared depth is lowest parts its interval into two children.
    at = np.flatnonzero(depth)
    low = _nearest_below(depth, at, depth[at] + 1, -1)
    high = _nearest_below(depth, at, depth[at], 1)
    left_smaller = at - low <= high - at
    begin, end = np.where(left_smaller, low, at), np.where(left_smaller, at, high)
    other_begin, other_end = np.where(left_smaller, at, low), np.where(left_smaller, high, at)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    batch = np.cumsum(end - begin) // CHECKED_SUFFIXES
    for mine in np.split(np.arange(len(at)), np.flatnonzero(np.diff(batch)) + 1):
        size = end[mine] - begin[mine]
        child = np.repeat(mine, size)
        suffix = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[child]]
        apart = depth[at[child]]
        for other in (suffix - apart, suffix + apart):
            held = np.flatnonzero((other >= 0) & (other < len(order)))
            place = inverse[other[held]]
            held = held[(place >= other_begin[child[held]]) & (place < other_end[child[held]])]
            starts.append(np.minimum(suffix[held], other[held]))
            periods.append(apart[held])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows of start, length and smallest period of all runs of word numbers, by start and then period.

    A run has at least ``least_words`` words and ``least_periods`` periods (2 or more).
    """
    if not len(words):
        return np.empty((0, 3), np.int64)
    order, ranks = prefix_ranks(words)
    depth = np.concatenate(([0], common_words(ranks, order[:-1], order[1:]), [0]))
    start, period = branching_squares(order, depth)
    end = start + 2 * period
    start = start - common_words(ranks, start, start + period, backwards=True)
    # A run is found once for each multiple of its period; the smallest comes first.
    runs = np.unique(np.stack([start, end, period], axis=1), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    length = runs[:, 1] - runs[:, 0]
    runs = np.stack([runs[:, 0], length, runs[:, 2]], axis=1)[length >= np.maximum(least_words, least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[str], least_words: int, least_periods: int) -> tuple[list[np.ndarray], list[str]]:
    """The runs of each text, and its words without those that repeat a run's first period."""
    split, numbers = [text.encode("utf-8", "surrogatepass").split() for text in texts], []
    for words in split:
        own, base = {}, len(numbers)
        numbers += [own.setdefault(word, base + len(own)) for word in words]
    runs = find_runs(np.asarray(numbers, np.int64), least_words, least_periods)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.cumsum([0, *map(len, split)])
    found, collapsed = [], []
    for words, low, high, first, last in zip(split, ends, ends[1:], *(
            np.searchsorted(runs[:, 0], edge) for edge in (ends[:-1], ends[1:]))):
        found.append(runs[first:last] - [low, 0, 0])
        left = words if first == last else [words[i] for i in np.flatnonzero(kept[low:high])]
        collapsed.append(b" ".join(left).decode("utf-8", "surrogatepass"))
    return found, collapsed


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
                     least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The id column, ``runs`` and ``collapsed`` for every row.

    ``runs`` holds ``start`` (word number from 0), ``length`` and ``period`` of every run of at least ``least_words``
    words and ``least_periods`` periods, by start and then period. ``collapsed`` is the text without the words that only
    repeat a run's first period, joined by one space. Words are separated by ASCII white space; case counts.

    A null, empty or blank text has no runs and collapses to an empty text. Repeated rows get equal results, and an
    empty table gives an empty one. Memory grows with the longest text, by a few hundred bytes a word.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def collapse(batches):
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), BATCH_CHARS):
                found, collapsed = _runs_of_texts(texts, least_words, least_periods)
                values = np.concatenate(found)
                runs = pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], ["start", "length", "period"])
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(ends, runs), pa.array(collapsed, pa.string())],
                    [id_col, "runs", "collapsed"])
                at += len(texts)

    return rows.mapInArrow(collapse, T.StructType([rows.schema[0], *T._parse_datatype_string(
        "runs array<struct<start:long,length:long,period:long>>, collapsed string").fields]))
