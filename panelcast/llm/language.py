"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams, most frequent first. A document's own list is
compared with each profile: every n-gram adds the difference of its two ranks (its out-of-place distance), or the
profile's length where the profile lacks it. The language at the smallest distance wins.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tokenizer import text_slices

UNKNOWN = "und"
MAX_GRAM = 3
PROFILE_GRAMS = 400
MAX_TRAINING_DOCS = 4_000
GRAM_BITS = 21
COUNTED_CHARS = 500_000


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of 1 to ``MAX_GRAM`` characters, as packed code points, with their counts.

    Case is ignored; anything between two words counts as one space, as do both ends of the text.
    """
    found = []
    # What comes before a stretch of text: up to two letters, after a space where there was anything else.
    before = np.array([32])
    for low in range(0, len(text) + 1, COUNTED_CHARS):
        part = text[low:low + COUNTED_CHARS].lower() + " " * (low + COUNTED_CHARS > len(text))
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        letter = _letters()[points]
        points = np.concatenate([before, np.where(letter, points, 32)])
        points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
        new = len(before)
        grams = []
        for n in range(MAX_GRAM):
            longer = points if n == 0 else (longer[:-1] << GRAM_BITS) | points[n:]
            # Those that end in what came before are counted already.
            grams.append(longer[max(0, new - n):])
        grams[0] = grams[0][grams[0] != 32]
        found.append(np.unique(np.concatenate(grams), return_counts=True))
        before = points[-MAX_GRAM + 1:]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)


def _ranked(grams: np.ndarray, counts: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` most frequent n-grams, ties in the order of their code points."""
    if len(grams) > top:
        held = counts >= np.partition(counts, -top)[-top]
        grams, counts = grams[held], counts[held]
    return grams[np.argsort(-counts, kind="stable")][:top]


def learn_profiles(labelled: DataFrame, id_col: str, text_col: str, lang_col: str,
                   max_docs: int = MAX_TRAINING_DOCS, top: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """Profiles from about ``max_docs`` documents of each language, chosen by a hash of their ids.

    Rows without a text or a language teach nothing. The driver receives ``top`` n-grams a language.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    size = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not size:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in size.items() for x in (lang, min(1.0, max_docs / n))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in batches:
            by_lang: dict[str, list] = {}
            langs = iter(batch.column(0).to_pylist())
            for run in text_slices(batch.column(1)):
                for text in run:
                    by_lang.setdefault(next(langs), []).append(gram_counts(text))
            for lang, found in by_lang.items():
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                total = np.bincount(place, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total)], ["lang", "gram", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counted.withColumn("rank", rank).where(F.col("rank") <= top).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in best:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Identifier:
    """Compares texts with a set of profiles."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.top = max((len(p) for p in profiles.values()), default=0)
        self.grams = np.unique(np.concatenate([np.asarray(p, np.int64) for p in profiles.values()] or [np.empty(0, np.int64)]))
        self.rank = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for j, lang in enumerate(self.langs):
            self.rank[np.searchsorted(self.grams, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and one minus its share of the largest possible distance."""
        own = _ranked(*gram_counts(text), self.top) if self.langs else ()
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        rank = self.rank[at]
        distance = np.where(rank < 0, self.top, np.abs(rank - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (self.top * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` (0 to 1) for every row, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there are no profiles.
    Equal distances go to the language that sorts first.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def predict(batches):
        identifier = Identifier(profiles)
        for batch in batches:
            found = [identifier.predict(t) for run in text_slices(batch.column(1)) for t in run]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], [id_col, "lang_pred", "score"])

    return rows.mapInArrow(predict, T.StructType([
        rows.schema[0], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents, chosen by a checksum of the id, that never teach a profile."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
