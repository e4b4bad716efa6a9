"""SimHash near-duplicates through a grid of per-segment bit counts.

A 64-bit fingerprint is cut into 32 segments of two bits, and each segment is
mapped to its number of set bits. The Manhattan distance between two such count
vectors never exceeds the number of differing bits, so it is a safe first
test. Within the distance limit 2k + 1, one half of the vector differs by at
most k, so the grid join looks only at cells within distance k in either
half. Whatever it finds is checked on the vectors and then on the bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import connected_components
from panelcast.llm.tokenizer import text_slices
from panelcast.session import cut_lineage

HASH_SEED = 42
HALF_SEGMENTS = 16
EVEN_BITS = 0x5555555555555555


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 of all word shingles, repeats included; 0 without words.

    A-Z is lower-cased and words are separated by ASCII white space.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
    total = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[low:low + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Id and ``fp``, the fingerprint's 64 bits as a signed long, for every row."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def compute(batches):
        for batch in batches:
            found = [fingerprint(t, shingle_words) for run in text_slices(batch.column(1)) for t in run]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], [id_col, "fp"])

    return rows.mapInArrow(compute, T.StructType([rows.schema[0], T.StructField("fp", T.LongType())]))


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, 0 to 2, in the same two bits."""
    lower, upper = fp.bitwiseAND(F.lit(EVEN_BITS)), F.shiftright(fp, 1).bitwiseAND(F.lit(EVEN_BITS))
    return lower.bitwiseXOR(upper).bitwiseOR(F.shiftleft(lower.bitwiseAND(upper), 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed count vectors: written as 00, 01 and 11, counts differ in as many bits."""
    def unary(v):
        return v.bitwiseOR(F.shiftright(v, 1).bitwiseAND(F.lit(EVEN_BITS)))

    return F.bit_count(unary(a).bitwiseXOR(unary(b)))


def _near_cells(cell: Column, radius: int) -> Column:
    """The cell and all cells above it, up to ``radius`` steps of one count each."""
    def steps(c):
        return F.filter(F.transform(F.sequence(F.lit(0), F.lit(HALF_SEGMENTS - 1)), lambda i: F.when(
            F.call_function("shiftright", c, 2 * i).bitwiseAND(F.lit(3)) < 2,
            c + F.call_function("shiftleft", F.lit(1).cast("long"), 2 * i))), lambda x: x.isNotNull())

    cells = F.array(cell)
    for _ in range(radius):
        cells = F.array_distinct(F.concat(cells, F.flatten(F.transform(cells, steps))))
    return cells


def near_pairs(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints (column ``fp``, distinct) at ``max_bits`` or fewer."""
    # One half differs by at most max_bits // 2 counts. Steps go up on either side: two cells at distance d
    # meet in the cell of their larger counts, which both reach with d steps or fewer.
    radius = max_bits // 2
    counts = segment_counts(F.col("fp"))
    low = F.lit(0xFFFFFFFF)
    halves = fps.select("fp", F.posexplode(F.array(
        counts.bitwiseAND(low), F.shiftrightunsigned(counts, 32).bitwiseAND(low))).alias("half", "cell"))
    near = halves.select("half", "fp", F.explode(_near_cells(F.col("cell"), radius)).alias("cell"))
    home = near if radius > 1 else halves
    x, y = home.alias("x"), near.alias("y")
    exact = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    bound = _manhattan(segment_counts(F.col("x.fp")), segment_counts(F.col("y.fp"))) <= max_bits
    pairs = x.join(y, (F.col("x.half") == F.col("y.half")) & (F.col("x.cell") == F.col("y.cell"))
                   & (F.col("x.fp") != F.col("y.fp")) & bound & exact)
    return pairs.select(F.least("x.fp", "y.fp").alias("a"), F.greatest("x.fp", "y.fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Id, ``fingerprint`` (16 lower-case hex digits) and ``component_id`` for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component is the smallest id that
    links reach, the document's own included. Equal fingerprints are handled as one, however many documents
    share them. A null, empty or blank text has fingerprint zero and is linked like any other.
    Repeated rows get equal results; an empty table gives an empty one.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    classes = prints.groupBy("fp").agg(F.min(id_col).alias("first"))
    groups = connected_components(near_pairs(classes.select("fp"), max_bits))
    # The smallest document of a component, not its smallest fingerprint.
    named = classes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = named.join(smallest, "component").select(F.col("fp").alias("_fp"), "component_id")
    return prints.join(by_print, F.col("fp") == F.col("_fp")).select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
