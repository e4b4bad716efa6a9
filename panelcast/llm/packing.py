"""Packing documents into fixed-length training sequences whose windows hold target source proportions.

Deficit round-robin in closed form. Every source is a queue of tokens. In each
mixing window a source earns its quantum, the window's tokens times its
target weight, and serves what it has earned in portions of 16 tokens; the rest is
carried on, so small sources save up for a readable passage instead of serving single tokens. As the deficits are a
function of how many tokens of the source have gone before, a token's window follows from its
running position in its source's queue. Positions are running counts within
each task plus the totals of earlier tasks, so deficits carry across windows and
partitions without any sequential pass, and token ids are never shuffled.

The windows are laid end to end and cut into sequences, so only the very last
sequence can need padding. Documents are cut only where a quantum or a
sequence ends.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.shared import written
from panelcast.llm.tokenizer import encode_whole, load_tokenizer, text_slices

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 16
PIECE_ROWS = 2_000
PORTION = 16
# The largest sources have queues of their own. All others are dealt to shared queues with a common target each.
OWN_QUEUES, SHARED_QUEUES = 5_000, 500


def tokenize_queues(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str,
                    source_col: str) -> DataFrame:
    """Write every document's ids once, with its place in its source's queue within the writing task."""
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.col(text_col).alias("text"))

    def encode(batches):
        encoder, part, queued = load_tokenizer(tokenizer_path), TaskContext.get().partitionId(), {}
        for batch in batches:
            at = 0
            for run in text_slices(batch.column(2)):
                ids, before, count = [], [], []
                sources = batch.column(1).slice(at, len(run))
                for source, text in zip(sources.to_pylist(), run):
                    tokens = np.append(encode_whole(encoder, text), end_id)
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(tokens)
                    count.append(len(tokens))
                    ids.append(tokens.astype("<u2" if tokens.max() < 2**16 else "<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(run)), sources, pa.array([part] * len(run), pa.int32()),
                     pa.array(before, pa.int64()), pa.array(count, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc", "source", "part", "before", "tokens", "ids"])
                at += len(run)

    schema = T.StructType([rows.schema["doc"], *T._parse_datatype_string(
        "source string, part int, before long, tokens long, ids binary").fields])
    return written(rows.mapInArrow(encode, schema), compression="zstd", **{"parquet.enable.dictionary": "false"})


class _Schedule:
    """Where each queue's tokens lie once the windows are laid end to end."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window_tokens: int):
        self.totals, self.quantum = totals, weights / max(weights.sum(), 1e-300) * window_tokens
        # Queues that earn equally serve in different windows.
        self.ahead = PORTION * (np.arange(len(totals)) * 0.6180339887498949 % 1)
        # Queues without a target are served in a window after all others.
        earning = self.quantum > 0
        self.last = int(((totals + PORTION)[earning] / self.quantum[earning]).max(initial=0)) + 1

    def earned(self, windows: np.ndarray, queues) -> np.ndarray:
        """Tokens, in whole portions, that queues may have served before each window."""
        return PORTION * np.floor((windows * self.quantum[queues] + self.ahead[queues]) / PORTION).astype(np.int64)

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has served before each window (row)."""
        earned = self.earned(windows[:, None], np.arange(len(self.totals)))
        return np.minimum(self.totals, np.where(self.quantum > 0, earned, np.where(windows[:, None] > self.last, self.totals, 0)))

    def cuts(self, queue: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Queue positions where [begin, end) is cut between windows, and the window of each part."""
        if not self.quantum[queue] > 0:
            return np.array([begin]), np.array([self.last])
        portions = np.arange(begin // PORTION, (end - 1) // PORTION + 1)
        window = np.floor((PORTION * (portions + 1) - self.ahead[queue]) / self.quantum[queue]).astype(np.int64)
        # Rounding may put a portion one window off.
        for _ in range(2):
            window -= self.earned(window, queue) > PORTION * portions
            window += self.earned(window + 1, queue) <= PORTION * portions
        first = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        return np.maximum(PORTION * portions[first], begin), window[first]

    def positions(self, sources: np.ndarray, windows: np.ndarray, queued: np.ndarray) -> np.ndarray:
        """Place in the whole stream of position ``queued`` of a queue, which a given window serves."""
        distinct, row = np.unique(windows, return_inverse=True)
        place = np.empty(len(windows), np.int64)
        for low in range(0, len(distinct), 256):
            now, after = self.served(distinct[low:low + 256]), self.served(distinct[low:low + 256] + 1)
            ahead = now.sum(1)[:, None] + np.cumsum(after - now, axis=1) - (after - now)
            mine = (row >= low) & (row < low + 256)
            r, s = row[mine] - low, sources[mine]
            place[mine] = ahead[r, s] + queued[mine] - now[r, s]
        return place


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", weights: dict[str, float] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences; one row per piece of a document.

    Columns: id, ``start`` (the document's ids before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id``, ``offset``. ``weights`` are the target token proportions by source; a
    missing one, or all by default, is the source's own share, at which all sources run dry together.

    A null or empty text is one piece with the end id alone. A null source is a queue of its own, named "".
    Repeated rows are packed once each. The driver and every task hold one row for each of the ``OWN_QUEUES`` largest
    sources, those with a given weight, and the shared queues of all smaller ones.
    """
    spark = docs.sparkSession
    queues = tokenize_queues(docs, tokenizer_path, end_id, id_col, text_col, source_col)
    per_task = queues.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    totals = per_task.groupBy("source").agg(F.sum("n").alias("n"))
    own = {r["source"] for r in totals.orderBy(F.desc("n"), "source").limit(OWN_QUEUES).collect()}
    own = {source: i for i, source in enumerate(sorted(own | set(weights or {})))}
    named = spark.createDataFrame(list(own.items()), "own string, number int")
    queue = F.coalesce("number", len(own) + F.pmod(F.xxhash64("source"), F.lit(SHARED_QUEUES)).cast("int"))
    per_task = written(per_task.join(named, F.col("source") == F.col("own"), "left").select("source", "part", "n", queue.alias("queue")))
    count = np.zeros(len(own) + SHARED_QUEUES, np.int64)
    for r in per_task.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        count[r["queue"]] = r["n"]
    target = count / max(1, count.sum())
    for source, weight in (weights or {}).items():
        target[own[source]] = weight
    schedule = _Schedule(count, target, sequence_tokens * window_sequences)

    earlier = written(per_task.selectExpr(
        "source AS s", "part AS p", "queue", "sum(n) OVER (PARTITION BY queue ORDER BY source, part) - n AS earlier"))
    placed = queues.join(earlier, (F.col("source") == F.col("s")) & (F.col("part") == F.col("p")))
    placed = placed.select("doc", "queue", (F.col("before") + F.col("earlier")).alias("begin"), "tokens", "ids")

    def cut(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, PIECE_ROWS):
                yield from _pieces(batch.slice(low, PIECE_ROWS), schedule, sequence_tokens, id_col)

    schema = T.StructType([T.StructField(id_col, placed.schema["doc"].dataType), *T._parse_datatype_string(
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").fields])
    return placed.mapInArrow(cut, schema)


def _pieces(batch: pa.RecordBatch, schedule: _Schedule, sequence_tokens: int, id_col: str):
    """Cut the documents of one batch at quanta, place the parts, and cut those at sequence ends."""
    row, source, window, queued, until = [], [], [], [], []
    begins, sizes = batch.column(2).to_pylist(), batch.column(3).to_pylist()
    for i, (queue, begin, size) in enumerate(zip(batch.column(1).to_pylist(), begins, sizes)):
        at, windows = schedule.cuts(queue, begin, begin + size)
        row.append(np.full(len(at), i))
        source.append(np.full(len(at), queue))
        window.append(windows)
        queued.append(at)
        until.append(np.append(at[1:], begin + size))
    if not row:
        return
    row, source, window, queued, until = map(np.concatenate, (row, source, window, queued, until))
    place, size = schedule.positions(source, window, queued), until - queued
    # A part that crosses the ends of k sequences becomes k + 1 pieces.
    more = (place + size - 1) // sequence_tokens - place // sequence_tokens + 1
    part = np.repeat(np.arange(len(row)), more)
    nth = np.arange(len(part)) - np.repeat(np.cumsum(more) - more, more)
    first = np.where(nth == 0, place[part], (place[part] // sequence_tokens + nth) * sequence_tokens)
    last = np.minimum((first // sequence_tokens + 1) * sequence_tokens, (place + size)[part])
    start = queued[part] + first - place[part] - np.asarray(begins, np.int64)[row[part]]
    ids = batch.column(4)
    held = [np.frombuffer(ids[i].as_buffer(), "<u2" if len(ids[i].as_buffer()) == 2 * n else "<u4").astype("<u4")
            for i, n in enumerate(sizes)]
    yield pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(row[part])), pa.array(start), pa.array(last - first),
         pa.array([held[i][a:a + n].tobytes() for i, a, n in zip(row[part], start, last - first)], pa.binary()),
         pa.array(np.asarray(sizes, np.int64)[row[part]]), pa.array(first // sequence_tokens),
         pa.array(first % sequence_tokens)],
        [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def assemble_sequences(pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Join pieces into whole sequences: ``sequence_id`` and ``ids``, the last sequence padded with ``pad_id``."""
    def join(key, rows):
        import pandas as pd

        ids = b"".join(rows.sort_values("offset")["ids"])
        ids += np.full(sequence_tokens - len(ids) // 4, pad_id, "<u4").tobytes()
        return pd.DataFrame({"sequence_id": [key[0]], "ids": [ids]})

    return pieces.select("sequence_id", "offset", "ids").groupBy("sequence_id").applyInPandas(
        join, "sequence_id long, ids binary")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids (``ids_crc32``) in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def crc32_of_ids(ids) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())
