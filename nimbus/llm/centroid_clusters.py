"""Clusters of vectors around centroids, with zone maps over a space-filling curve.

Vectors are laid out once along a Hilbert curve, so that neighbours on disk are
neighbours in space, and cut into blocks that record the smallest and largest
value of every component. The distance from a centroid to such a box bounds its
distance to all vectors inside, which leaves few centroids for each block;
those are compared with its vectors exactly.

All values are whole numbers, so sums, distances and ties do not depend on how
Spark deals out the rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import RunTables

# Vectors in one block.
BLOCK_VECTORS = 256
# The curve runs through this many random directions, each cut into 2**CURVE_BITS steps.
CURVE_AXES, CURVE_BITS = 7, 9
# Components up to this size keep squared distances of long vectors within 64 bits.
LARGEST = 1 << 26
STORED = np.int32
# Below this size, double-precision products and their sums are exact too, and faster.
EXACT_IN_DOUBLES = 1 << 20


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits``-bit coordinates.

    ``axes`` has one row for each point. Each bit plane, from the highest, turns
    or mirrors the planes below it (Skilling 2004); the planes' bits in turn,
    read as a Gray code, are the position.
    """
    x = axes.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(len(x)):
            mirrored = (x[k] >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[k] ^= swap
    position, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(len(x)):
            parity ^= x[k] >> bit & 1
            position = position << 1 | parity
    return position


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Where each vector lies on the curve, by its direction alone."""
    axes = np.random.default_rng(3).standard_normal((vectors.shape[1], CURVE_AXES))
    lengths = np.maximum(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1, keepdims=True)), 1.0)
    # Projections of unit vectors onto these axes are spread like a standard normal.
    spread = vectors @ axes / lengths * np.sqrt(vectors.shape[1]) / np.linalg.norm(axes, axis=0)
    steps = np.clip((spread + 4) / 8 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_index(steps.astype(np.int64), CURVE_BITS)


def _usable(column: pa.ListArray, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has ``size`` finite components, and those as whole numbers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.floor(values * scale)
        fits = (np.abs(whole) <= LARGEST).all(axis=1)
    return rows[fits], whole[fits].astype(np.int64)


def _place(size: int, scale: float):
    def run(batches):
        for batch in batches:
            rows, vectors = _usable(batch.column(1), size, scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(curve_keys(vectors) if len(rows) else np.zeros(0, np.int64)),
                 pa.array([v.tobytes() for v in vectors.astype(STORED)], pa.binary())], ["id", "place", "vector"])
    return run


def _cut(size: int):
    """Blocks of neighbouring vectors with their boxes."""
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), STORED).reshape(-1, size)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(vectors)], pa.int32()), rows["id"].chunk(0)),
             *[pa.array([x.tobytes()], pa.binary()) for x in (vectors, vectors.min(axis=0), vectors.max(axis=0))]],
            ["ids", "vectors", "low", "high"])

    def run(batches):
        held, count = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_VECTORS - count)
                held, count, batch = [*held, part], count + part.num_rows, batch.slice(part.num_rows)
                if count == BLOCK_VECTORS:
                    yield block(held)
                    held, count = [], 0
        if count:
            yield block(held)
    return run


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block and its squared distance.

    A centroid that is farther from the whole box than another is from its
    farthest corner is nearest to none of the vectors. Ties go to the first.
    """
    below, above = low - centroids, centroids - high
    gap, reach = np.maximum(np.maximum(below, above), 0), np.maximum(np.abs(below), np.abs(above))
    candidates = np.flatnonzero((gap * gap).sum(axis=1) <= (reach * reach).sum(axis=1).min())
    kind = np.float64 if max(np.abs(vectors).max(), np.abs(centroids).max()) <= EXACT_IN_DOUBLES else np.int64
    x, c = vectors.astype(kind), centroids[candidates].astype(kind)
    distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    best = distances.argmin(axis=1)
    return candidates[best], distances[np.arange(len(best)), best].astype(np.int64)


def _blocks(batches, size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, vectors and box of every block."""
    for batch in batches:
        for row in range(batch.num_rows):
            vectors, low, high = (np.frombuffer(batch.column(k)[row].as_py(), STORED).astype(np.int64) for k in (0, 1, 2))
            yield batch.column(3)[row].values if batch.num_columns > 3 else None, vectors.reshape(-1, size), low, high


def _sums(centroids: np.ndarray):
    """Each task's number of vectors and sum of components for every cluster."""
    def run(batches):
        k, size = centroids.shape
        counts, totals = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, vectors, low, high in _blocks(batches, size):
            cluster, _ = nearest(vectors, low, high, centroids)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(totals, cluster, vectors)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
             pa.array(np.repeat(counts[used], size)), pa.array(totals[used].ravel())], ["cluster", "component", "count", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches):
        for ids, *block in _blocks(batches, centroids.shape[1]):
            cluster, distance = nearest(*block, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Group vectors around ``clusters`` centroids by Lloyd's iteration.

    Components become the whole numbers ``floor(scale * x)``. The first
    centroids are the vectors whose ``seed:id`` has the smallest SHA-256, in
    that order. Each of ``rounds`` rounds assigns every vector to its nearest
    centroid and moves the centroids to the rounded-down means of their
    vectors; then vectors are assigned once more. Of equally near centroids the
    first counts, and a centroid without vectors stays where it is.

    Returns two tables: ``id_col``, ``cluster`` and ``distance`` (squared) for
    every vector, and ``cluster`` and ``centroid`` for every centroid.

    Vectors are left out if they are null, have another number of components
    than ``size``, or hold one that is null, not finite, or beyond 2**26 once
    scaled. Repeated rows count each; rows without an id are clustered, but
    start a cluster only where others are too few. With fewer vectors than ``clusters`` there are as many
    centroids as vectors; an empty table gives none. Other columns are not read.
    """
    tables, kind = RunTables(vectors.sparkSession, "clusters"), vectors.schema[id_col].dataType.simpleString()
    placed = tables.write(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                          .mapInArrow(_place(size, scale), f"id {kind}, place bigint, vector binary"), "placed")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = placed.orderBy(chance.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r.vector, STORED) for r in first], np.int64).reshape(-1, size)

    # Many vectors may share one place, so ties are dealt out by a hash.
    curve = ["place", F.xxhash64("id", "vector")]
    blocks = tables.write(placed.repartitionByRange(*curve).sortWithinPartitions(*curve).select("id", "vector")
                          .mapInArrow(_cut(size), f"ids array<{kind}>, vectors binary, low binary, high binary"), "blocks")
    tables.drop(placed)
    for _ in range(rounds):
        sums = (blocks.select("vectors", "low", "high").mapInArrow(_sums(centroids), "cluster bigint, component bigint, count bigint, total bigint")
                .groupBy("cluster", "component").agg(F.sum("count").alias("count"), F.sum("total").alias("total")))
        centroids = centroids.copy()
        for row in sums.collect():  # one row for each component of each centroid
            centroids[row["cluster"], row["component"]] = row["total"] // row["count"]
    assigned = tables.write(blocks.select("vectors", "low", "high", "ids")
                            .mapInArrow(_assign(centroids), f"id {kind}, cluster int, distance bigint"), "assigned")
    tables.drop(blocks)
    middle = vectors.sparkSession.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return assigned.withColumnRenamed("id", id_col), middle
