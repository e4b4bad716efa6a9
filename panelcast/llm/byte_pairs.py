"""Byte-level BPE by merge ranks, with a two-tier lookup: encoding whole texts and decoding their ids.

A text is split into words by the vocabulary's pattern. A minimal perfect hash then looks up all words of a stretch of
text at once: most are tokens as they stand. The others are merged byte by byte, lowest rank first, with a heap of
neighbouring parts kept as a linked list, so that even a word of millions of bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tokenizer import text_slices

# The split pattern of byte-level vocabularies, with its most frequent case, words of letters, put first.
WORD_PATTERN = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH_CHARS = 1_000_000
LOOKUP_WORDS = 100_000
REMEMBERED_WORDS = 500_000
# No alternative of the pattern looks further than this beyond the end of its match.
LOOK_AHEAD = 4

HASH_BASE = 0x9E3779B97F4A7C15
BUCKET_KEYS = 2


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``raw[start:end]``, from running sums, so that its cost is one pass over ``raw``."""
    size = 1 << max(16, int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(HASH_BASE, size)[:len(raw)], out=sums[1:])
    back = _powers(pow(HASH_BASE, -1, 2**64), size)
    return _mixed((sums[ends] - sums[starts]) * back[starts])


class PerfectHash:
    """Gives each of n distinct hashes its own slot from 0 to n - 1; other hashes get any slot.

    Keys are dealt to buckets. For each bucket, the largest first, a shift is found that sends all its keys to free
    slots, trying all buckets of one size together; a bucket with one key names its slot outright, as a negative number.
    """

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.shift = np.zeros(self.size // BUCKET_KEYS + 1, np.int64)
        order = np.argsort(self._bucket(hashes), kind="stable")
        buckets, first, count = np.unique(self._bucket(hashes)[order], return_index=True, return_counts=True)
        taken = np.zeros(self.size, bool)
        for keys in range(count.max(initial=1), 1, -1):
            left = np.flatnonzero(count == keys)
            shift = 0
            while len(left):
                slots = np.sort(self._shifted(hashes[order[first[left, None] + np.arange(keys)]], np.array([shift])), axis=1)
                # Where two buckets want one slot, the earlier one gets it.
                claimed = np.full(self.size, len(left))
                np.minimum.at(claimed, slots, np.arange(len(left))[:, None])
                fits = (~taken[slots] & (claimed[slots] == np.arange(len(left))[:, None])).all(axis=1)
                fits &= (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                self.shift[buckets[left[fits]]] = shift
                taken[slots[fits]] = True
                left, shift = left[~fits], shift + 1
        self.shift[buckets[count == 1]] = -1 - np.flatnonzero(~taken)

    def _bucket(self, hashes):
        return (hashes >> np.uint64(32)) % np.uint64(len(self.shift))

    def _shifted(self, hashes, shift):
        return (_mixed(hashes + shift.astype(np.uint64) * np.uint64(HASH_BASE)) % np.uint64(max(1, self.size))).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        shift = self.shift[self._bucket(hashes)]
        return np.where(shift < 0, -1 - shift, self._shifted(hashes, np.maximum(shift, 0)))


class BytePairs:
    """Encodes and decodes with the merge ranks of a vocabulary, which are also its ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        self._ranks, self._pattern = ranks, regex.compile(pattern)
        by_id = {i: token for token, i in ranks.items()}
        self._tokens = pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.binary())
        tokens = list(ranks)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum([len(t) for t in tokens])
        hashes = span_hashes(self._bytes, ends - [len(t) for t in tokens], ends)
        if len(np.unique(hashes)) < len(tokens):
            raise ValueError("two tokens of the vocabulary have one hash")
        self._hash = PerfectHash(hashes)
        at = np.argsort(self._hash.slots(hashes))
        # What each slot holds: a token's id, and where its bytes lie.
        self._id = np.fromiter(ranks.values(), np.int64)[at]
        self._length = np.fromiter(map(len, tokens), np.int64)[at]
        self._begin = ends[at] - self._length
        self._merged: dict[bytes, list[int]] = {}

    def words(self, text: str, stretch: int = STRETCH_CHARS) -> Iterator[list[str]]:
        """The text's words, in lists that cover about ``stretch`` characters each."""
        at, size = 0, stretch
        while len(text) - at > size:
            found = self._pattern.findall(text, at, at + size)
            # The last words may go on, or be split otherwise, beyond the end of the stretch.
            left = 0
            while found and left < LOOK_AHEAD:
                left += len(found.pop())
            if found:
                yield found
                at, size = at + size - left, stretch
            else:
                size *= 2
        yield self._pattern.findall(text, at)

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word's parts after merging the neighbours of lowest rank, leftmost first, until none is a token."""
        size, rank_of = len(word), self._ranks.get
        # Parts are linked by where they end and where the one before them starts; 0 as an end marks a part merged away.
        end, before = [*range(1, size + 1), 0], list(range(-1, size))
        # Rank, start and end of a pair of neighbours in one number, which is quicker to compare than three.
        bits = size.bit_length()
        mask = (1 << bits) - 1
        heap = [(rank << bits | i) << bits | i + 2 for i in range(size - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            i, until = pair >> bits & mask, pair & mask
            middle = end[i]
            if not middle or middle == until or end[middle] != until:
                continue
            end[i], end[middle], before[until] = until, 0, i
            left, right = before[i], end[until]
            if left >= 0 and (rank := rank_of(word[left:until])) is not None:
                heappush(heap, (rank << bits | left) << bits | until)
            if right and (rank := rank_of(word[i:right])) is not None:
                heappush(heap, (rank << bits | i) << bits | right)
        parts, i = [], 0
        while i < size:
            parts.append(self._ranks[word[i:end[i]]])
            i = end[i]
        return parts

    def _merge_once(self, word: bytes) -> list[int]:
        """Merge a word and remember its parts, as most words come again."""
        parts = self.merge(word)
        if len(word) < 256:
            if len(self._merged) >= REMEMBERED_WORDS:
                self._merged.clear()
            self._merged[word] = parts
        return parts

    def _whole_tokens(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The id of every span that is a token, -1 for others."""
        slot = self._hash.slots(span_hashes(raw, starts, ends))
        size = ends - starts
        same = np.flatnonzero(self._length[slot] == size)
        size = size[same]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        differs = raw[np.repeat(starts[same], size) + within] != self._bytes[np.repeat(self._begin[slot[same]], size) + within]
        found = np.full(len(starts), -1, np.int64)
        found[same] = self._id[slot[same]]
        found[np.repeat(same, size)[differs]] = -1
        return found

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        text = "".join(words).encode()
        raw, ends = np.frombuffer(text, np.uint8), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        if len(ends) and ends[-1] < len(raw):
            ends = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[ends]
        starts = np.append(0, ends)[:-1].astype(np.int64)
        whole = self._whole_tokens(raw, starts, ends)
        missed = np.flatnonzero(whole < 0)
        others = [text[a:b] for a, b in zip(starts[missed].tolist(), ends[missed].tolist())]
        merged = [self._merged.get(word) or self._merge_once(word) for word in others]
        count = np.ones(len(words), np.int64)
        count[missed] = np.fromiter(map(len, merged), np.int64, len(merged))
        ids = np.repeat(whole, count)
        ids[ids < 0] = np.fromiter(chain.from_iterable(merged), np.int64)
        return ids, count

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        ids: list[list[np.ndarray]] = [[] for _ in texts]
        waiting, owners, size = [], [], 0

        def look_up():
            found, count = self.word_ids(list(chain.from_iterable(waiting)))
            ends = np.append(0, np.cumsum(count))[np.cumsum([0, *map(len, waiting)])]
            for owner, low, high in zip(owners, ends, ends[1:]):
                ids[owner].append(found[low:high])

        for owner, text in enumerate(texts):
            for words in self.words(text):
                waiting.append(words)
                owners.append(owner)
                size += len(words)
                if size >= LOOKUP_WORDS:
                    look_up()
                    waiting, owners, size = [], [], 0
        if waiting:
            look_up()
        return [np.concatenate(parts) for parts in ids]

    def decode(self, ids: list[int]) -> bytes:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids; none for null."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise KeyError("an id is not in the vocabulary")
        # The tokens' bytes lie in a row, so that only the places where each text begins are left to find.
        texts = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        ends = np.frombuffer(tokens.buffers()[1], np.int32)[texts + tokens.offset] if len(tokens) else np.zeros(len(texts), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), tokens.buffers()[2]])


@functools.lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    """The encoder for a file with a base64 token and its rank on each line, kept per worker process."""
    with open(path, "rb") as file:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ids``, the token ids of the whole text, for every row.

    Text that looks like a special token is ordinary text. A null or empty text has no ids. Repeated rows get equal
    results, and an empty table gives an empty one. ``ranks_path`` is read on every machine.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def encode(batches):
        pairs = load_byte_pairs(ranks_path)
        for batch in batches:
            at = 0
            for run in text_slices(batch.column(1)):
                ids = pairs.encode(run)
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(run)), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))], [id_col, "ids"])
                at += len(run)

    return rows.mapInArrow(encode, T.StructType([rows.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id column, ``ids`` and ``decoded``, the bytes that the ids stand for; null ids decode to no bytes."""
    rows = encoded.select(F.col(id_col), F.col(ids_col).alias("ids"))

    def decode(batches):
        pairs = load_byte_pairs(ranks_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pairs.decode_all(batch.column(1))], [id_col, "ids", "decoded"])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))
