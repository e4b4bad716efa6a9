"""Token ids of whole texts, exactly as the tokenizer's own library gives them.

A text of up to ``chunk_chars`` characters is encoded at once. A longer one is
encoded in overlapping chunks with token offsets, so that memory and the time
of one call stay bounded. Two neighbouring chunks are spliced at a boundary
that is proven stable: both encodings start a token there, the character is a
space or line break after a visible character (no supported tokenizer has a
token that reaches across such a place) or, for byte-level tokenizers, a letter after an ideographic
full stop or comma, and the tokens after it agree. Where
the overlap holds no such place it is doubled, up to encoding the rest at once.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
AGREEING_TOKENS = 8
BATCH_CHARS = 4_000_000

# The split pattern that "ByteLevel" pre-tokenizers of tokenizer files apply.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _BytePairs:
    """Byte-level BPE through tiktoken: the same ids as the tokenizers library, several times faster."""

    # Signs that never share a token with the letter after them.
    stops = "\u3002\u3001"

    def __init__(self, model: dict, added: dict[str, int]):
        import tiktoken

        to_byte = _byte_alphabet()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self._encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=added)
        self._added = set(added)
        self._length = np.zeros(max(model["vocab"].values(), default=0) + len(added) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self._length[i] = len(token)

    def ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special=self._added, disallowed_special=())

    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids(text).astype(np.int64)
        at_byte = np.concatenate(([0], np.cumsum(self._length[ids])[:-1])) if len(ids) else ids
        return ids, _characters(text, at_byte)


class _TokenizersFile:
    """Any other tokenizer file of the tokenizers library."""

    stops = ""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        out = self._tokenizer.encode(text, add_special_tokens=False)
        return np.asarray(out.ids, np.int64), np.asarray([a for a, _ in out.offsets], np.int64)


class _SentencePieces:
    """A sentencepiece model; its pieces mark spaces at their front, so a word's piece starts at the space."""

    stops = ""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)

    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._model.encode(text, return_type="proto").pieces
        return np.asarray([p.id for p in pieces], np.int64), _characters(
            text, np.asarray([p.begin for p in pieces], np.int64))


def _characters(text: str, at_byte: np.ndarray) -> np.ndarray:
    """The character that holds each byte position of the UTF-8 text; the text's length for its end."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.append(np.cumsum((raw & 0xC0) != 0x80) - 1, len(text))[at_byte]


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary of a byte-level tokenizer file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _plain_byte_level(spec: dict) -> bool:
    """Whether ids rise with merge ranks and nothing but byte-level splitting and merging shapes the ids."""
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or spec.get("normalizer") or pre.get("type") != "ByteLevel"
            or pre.get("add_prefix_space") or not pre.get("use_regex", True) or model.get("dropout")
            or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])):
        return False
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"].get(a + b, -1) for a, b in merges]
    return all(a < b for a, b in zip(ids, ids[1:])) and len(ids) + 256 + len(spec["added_tokens"]) == len(
        set(model["vocab"]) | {t["content"] for t in spec["added_tokens"]})


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The encoder for a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file, kept per worker process."""
    if path.endswith(".model"):
        return _SentencePieces(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if _plain_byte_level(spec):
        return _BytePairs(spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]})
    return _TokenizersFile(path)


def _splice_point(text: str, left: tuple, right: tuple, start: int, stops: str) -> tuple[int, int] | None:
    """Token counts (of left, of right) before the last stable common boundary, or None.

    Both sides are (ids, starts) with starts counted in ``text``; the overlap begins at ``start``.
    """
    (ids_a, at_a), (ids_b, at_b) = left, right
    common, in_a, in_b = np.intersect1d(at_a, at_b, return_indices=True)
    for p, i, j in zip(common[::-1], in_a[::-1], in_b[::-1]):
        if p <= start:
            return None
        after_word = text[p] in " \n" and not text[p - 1].isspace()
        if not after_word and not (text[p - 1] in stops and text[p].isalpha()):
            continue
        n = AGREEING_TOKENS
        if i + n < len(ids_a) and j + n <= len(ids_b) and (ids_a[i:i + n] == ids_b[j:j + n]).all():
            return int(i), int(j)
    return None


def encode_whole(encoder, text: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> np.ndarray:
    """All token ids of ``text``, equal to encoding it in one call."""
    if len(text) <= chunk_chars:
        return np.asarray(encoder.ids(text))
    done: list[np.ndarray] = []
    # The current chunk was encoded from ``context`` on; its tokens before ``begin`` belong to earlier chunks.
    context, begin, end = 0, 0, chunk_chars
    ids, starts = encoder.ids_and_starts(text[begin:end])
    starts = starts + begin
    while end < len(text):
        overlap = overlap_chars
        while True:
            next_begin = max(begin, end - overlap)
            next_end = min(len(text), end + max(chunk_chars, overlap))
            next_ids, next_starts = encoder.ids_and_starts(text[next_begin:next_end])
            next_starts = next_starts + next_begin
            cut = _splice_point(text, (ids, starts), (next_ids, next_starts), next_begin, encoder.stops)
            if cut:
                done.append(ids[:cut[0]])
                ids, starts = next_ids[cut[1]:], next_starts[cut[1]:]
                context, begin = next_begin, int(starts[0])
                break
            if next_begin == begin:
                # No stable place in the whole chunk: encode it again together with what follows.
                ids, starts = encoder.ids_and_starts(text[context:next_end])
                own = starts + context >= begin
                ids, starts = ids[own], starts[own] + context
                break
            overlap *= 2
        end = next_end
    return np.concatenate([*done, ids])


def text_slices(texts: pa.Array, chars: int = BATCH_CHARS):
    """Python strings of an Arrow column in runs of bounded total size; null becomes the empty text."""
    run, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 token_limit: int = 1024) -> DataFrame:
    """Tokens of every whole text: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``token_limit``).

    One row per input row, repeated rows included. A null or empty text has no
    bytes and no tokens; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col), F.octet_length(text_col).alias("_bytes"), F.col(text_col).alias("_text"))

    def count(batches):
        encoder = load_tokenizer(tokenizer_path)
        for batch in batches:
            counts = [len(encode_whole(encoder, t)) for run in text_slices(batch.column(2)) for t in run]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.IntegerType()),
                           T.StructField("n_tokens", T.LongType())])
    counted = rows.mapInArrow(count, schema)
    return counted.select(id_col, F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > token_limit).alias("over_limit"))
