"""Clustering vectors around centroids, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve, so that neighbours in the table are near each other in space, and cut into
blocks that keep the smallest and largest value of every component. From this box follows how near and how far any of
its vectors can be from a centroid. Only centroids that may be nearest to some vector of the block are compared, all of
its vectors at once. The blocks are written once and read in every round; only sums by centroid leave the tasks.

Components are whole numbers, so distances, sums and ties are exact and do not depend on how the data are dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.shared import written

CLUSTERS, ROUNDS = 40, 5
SCALE = 256
BLOCK_VECTORS = 256
CURVE_BITS = 4
# Sums of squares of smaller numbers are exact in double precision, and of those up to the second bound in 64 bits.
EXACT_DOUBLE, LARGEST = 2**21, 2**27


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places along the Hilbert curve of cells (rows of coordinates from 0 to 2^bits - 1), as sortable bytes.

    Bit by bit from the highest, the remaining coordinates are reflected or exchanged so that each subcube is entered
    where the one before it was left (Skilling, 2004).
    """
    x = cells.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = np.uint8((1 << bit) - 1)
        for row in x:
            far = (row >> bit) & 1
            swap = np.where(far, 0, (x[0] ^ row) & lower).astype(np.uint8)
            x[0] ^= np.where(far, lower, swap).astype(np.uint8)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1, np.uint8((1 << bit) - 1), 0).astype(np.uint8)
    x ^= flip
    # The highest bits of all coordinates come first.
    planes = np.stack([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]).reshape(-1, x.shape[1])
    return [row.tobytes() for row in np.packbits(planes, axis=0).T.copy()]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, each component the floor of ``scale`` times its value, of the vectors that can be used."""
    value = F.col(vector_col).cast("array<double>")
    sound = (F.size(value) == width) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(sound, value).alias("vector")).where("vector IS NOT NULL")
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def zone_blocks(rows: DataFrame, width: int, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Write ``id`` and ``vector`` in blocks along the curve: ``ids``, ``values`` and the box ``low`` and ``high``.

    Vectors with equal places on the curve are spread by a hash of their ids, however many there are.
    """
    ends = rows.select(F.explode("vector").alias("x")).agg(F.min("x"), F.max("x")).first()
    least, cell = ends[0] or 0, ((ends[1] or 0) - (ends[0] or 0)) // 2**CURVE_BITS + 1

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                keys = hilbert_keys((_matrix(batch.column(1), width) - least) // cell)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["id", "vector", "place"])

    def cut(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, block_vectors):
                values = _matrix(batch.column(1).slice(low, block_vectors), width)
                ids = batch.column(0).slice(low, block_vectors)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([values.astype("<i4").tobytes()]),
                     pa.array([values.min(0).tolist()], pa.list_(pa.int64())), pa.array([values.max(0).tolist()], pa.list_(pa.int64()))],
                    ["ids", "values", "low", "high"])

    placed = rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("place", T.BinaryType())]))
    ordered = placed.repartitionByRange("place", F.xxhash64("id")).sortWithinPartitions("place").select("id", "vector")
    return written(ordered.mapInArrow(cut, T.StructType([T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
                                                         *T._parse_datatype_string(
        "values binary, low array<long>, high array<long>").fields])))


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector of the box from ``low`` to ``high``."""
    outside = np.maximum(0, np.maximum(low - centroids, centroids - high))
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside * outside).sum(1) <= (across * across).sum(1).min())


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    largest = max(np.abs(values).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < EXACT_DOUBLE else np.int64
    v, c = values.astype(kind), centroids.astype(kind)
    if kind is np.float64:
        distance = (v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)
    else:
        distance = np.stack([((v - one) ** 2).sum(1) for one in c], axis=1)
    best = distance.argmin(1)
    return best, distance[np.arange(len(v)), best].astype(np.int64)


def _assigned(batches, centroids: np.ndarray):
    """Ids, vectors, nearest centroid and distance, block by block."""
    for batch in batches:
        for ids, raw, low, high in zip(*batch.columns):
            values = np.frombuffer(raw.as_buffer(), "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            near = possible_centroids(np.asarray(low.as_py()), np.asarray(high.as_py()), centroids)
            best, distance = nearest(values, centroids[near])
            yield ids.values, values, near[best], distance


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid with vectors at the floor of their mean, the others where they were."""
    def add(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, values, cluster, _ in _assigned(batches, centroids):
            np.add.at(sums, cluster, values)
            np.add.at(counts, cluster, 1)
        held = np.flatnonzero(counts)
        if len(held):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(held, centroids.shape[1] + 1)), pa.array(np.tile(np.arange(-1, centroids.shape[1]), len(held))),
                 pa.array(np.column_stack([counts, sums])[held].ravel())], ["cluster", "component", "total"])

    # One row for each centroid and component reaches the driver.
    totals = blocks.mapInArrow(add, "cluster long, component long, total long").groupBy("cluster", "component").agg(
        F.sum("total").alias("total")).collect()
    table = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for cluster, component, total in totals:
        table[cluster, component + 1] = total
    return np.where(table[:, :1] > 0, table[:, 1:] // np.maximum(table[:, :1], 1), centroids)


def first_centroids(rows: DataFrame, clusters: int, order: Column) -> np.ndarray:
    """The ``clusters`` vectors that come first by ``order``; equal ones in the order of their values."""
    return np.array([r["vector"] for r in rows.orderBy(order, "vector").limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, scale: int = SCALE,
                    block_vectors: int = BLOCK_VECTORS) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Returns the assignments (id, ``cluster``, squared ``distance``) and the centroids (``cluster``, ``centroid``), all in
    whole units of 1 / ``scale``. The first centroids are the vectors whose ids have the smallest SHA-256 with ``seed``.
    Equal distances go to the smaller cluster number; a centroid without vectors stays.

    Vectors that are null, of another length than ``width``, or that hold null, non-finite or huge components (beyond
    2^27 units) are left out. Repeated rows count one by one. With fewer vectors than ``clusters`` each one starts a
    cluster; without any, both tables are empty.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector_col, width, scale)
    centroids = first_centroids(rows, clusters, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    id_field = T.StructField(id_col, rows.schema["id"].dataType)
    schema = T.StructType([id_field, *T._parse_datatype_string("cluster int, distance long").fields])
    places = "cluster int, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], schema), spark.createDataFrame([], places)
    blocks = zone_blocks(rows, width, block_vectors)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches):
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], schema.names)

    return blocks.mapInArrow(assign, schema), spark.createDataFrame(list(enumerate(centroids.tolist())), places)
