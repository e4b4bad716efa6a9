"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Vectors are projected on random directions and each projection is sorted. A pair collides on a direction when one
vector lies in the window around the other. Near pairs collide on most directions, others on few, so only pairs
with enough collisions are compared exactly. Window and count follow from the similarity limit: a pair exactly
at the limit is passed on with probability ``RECALL``, nearer ones more often.

Vectors are compared only within their label. A label's vectors are dealt to blocks of bounded size, and every two
blocks meet in one task, which returns sums and a few links per vector instead of pairs.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.session import cut_lineage

MIN_COSINE = 0.93
DIRECTIONS = 24
WINDOW = 1.6
RECALL = 0.9999
BLOCK_VECTORS = 4_096
QUERY_ROWS = 256
SEED = 11


@functools.lru_cache(maxsize=8)
def needed_collisions(directions: int = DIRECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a pair at the limit reaches with probability ``recall``.

    On a random direction the difference of such a pair is normal; ``window`` is in its standard deviations.
    """
    hit = math.erf(window / math.sqrt(2))
    missed = 0.0
    for count in range(directions + 1):
        missed += math.comb(directions, count) * hit**count * (1 - hit) ** (directions - count)
        if missed > 1 - recall:
            return count
    return directions


def near_in_blocks(left: np.ndarray, right: np.ndarray, min_cosine: float = MIN_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (of left, of right) of unit vectors whose cosine is at least ``min_cosine``."""
    directions = np.random.default_rng(SEED).standard_normal((left.shape[1], DIRECTIONS))
    reach = WINDOW * math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    at_left, at_right = left @ directions, right @ directions
    order = np.argsort(at_right, axis=0)
    needed, found = needed_collisions(), []
    for low in range(0, len(left), QUERY_ROWS):
        query = at_left[low:low + QUERY_ROWS]
        count = np.zeros((len(right), len(query)), np.int8)
        for j in range(DIRECTIONS):
            line = at_right[order[:, j], j]
            begin, end = np.searchsorted(line, query[:, j] - reach), np.searchsorted(line, query[:, j] + reach, "right")
            for k in range(len(query)):
                count[order[begin[k]:end[k], j], k] += 1
        b, a = np.nonzero(count >= needed)
        near = np.einsum("ij,ij->i", left[low + a], right[b]) >= min_cosine
        found.append((low + a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _tile(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within one block, or between two: for each linked vector its weighted count and its group's smallest number."""
    own = rows["block"].to_numpy() == rows["low"].iloc[0]
    ids, copies = rows["number"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
    vectors = np.stack([np.asarray(v, np.float64) for v in rows["vector"]])
    # Scaled first, so that the squares of very large or small components stay in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left = np.flatnonzero(own)
    right = left if own.all() else np.flatnonzero(~own)
    if rows["low"].iloc[0] != rows["high"].iloc[0] and own.all() or not len(left):
        return pd.DataFrame({"node": [], "group": [], "links": []}, dtype=np.int64)
    a, b = near_in_blocks(vectors[left], vectors[right], min_cosine)
    a, b = left[a], right[b]
    if right is left:
        a, b = a[a < b], b[a < b]
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    group = ids.copy()
    while True:
        least = np.minimum(group[a], group[b])
        before = group.copy()
        np.minimum.at(group, a, least)
        np.minimum.at(group, b, least)
        if (group == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": ids[linked], "group": group[linked], "links": links[linked]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (smallest id that links reach) and ``kept``.

    Vectors of equal labels are linked at a cosine of ``min_cosine`` or more, in double precision. A vector that is
    null, empty or zero, holds null or non-finite components, or has no label, links with nothing. Vectors of different
    lengths never link. Equal vectors are handled as one, however many there are. Ids are whole numbers; rows
    that repeat an id count as vectors of their own. A vector without an id counts as well, but no component is named after
    it: alone, its component is null. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & ~unusable, F.lit(False))
    key = F.when(sound, F.xxhash64("vector"))
    rows = rows.withColumn("key", key)
    # Each distinct vector gets a number of its own, as ids may be missing or repeat.
    classes = cut_lineage(rows.where("key IS NOT NULL").groupBy("label", "key", "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).withColumn("number", F.monotonically_increasing_id()))
    width = F.size("vector")
    sizes = classes.groupBy("label", width.alias("width")).agg(
        F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"))
    dealt = classes.withColumn("width", width).join(sizes, ["label", "width"]).withColumn(
        "block", F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "number", "copies", "vector")
    found = cut_lineage(tiles.groupBy("label", "width", "low", "high").applyInPandas(
        lambda tile: _tile(tile, min_cosine), "node long, group long, links long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "group"), "node", "group")
    named = classes.select(F.col("label").alias("l"), F.col("key").alias("k"), F.col("vector").alias("v"), "number", "first", "copies")
    named = named.join(links, F.col("number") == F.col("node"), "left").drop("node")
    named = named.join(groups, F.col("number") == F.col("node"), "left").drop("node")
    # A component is named after its smallest id; a vector without links is its own.
    smallest = named.where("component IS NOT NULL").groupBy(F.col("component").alias("c")).agg(F.min("first").alias("smallest"))
    named = named.join(smallest, F.col("component") == F.col("c"), "left").withColumn(
        "component", F.when(F.col("c").isNotNull(), F.col("smallest")).otherwise(F.col("first")))
    joined = rows.join(named, (F.col("label") == F.col("l")) & (F.col("key") == F.col("k"))
                       & (F.col("vector") == F.col("v")), "left")
    component = F.when(F.col("k").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
