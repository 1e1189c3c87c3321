"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Vectors are brought to length one, so a cosine is a Euclidean distance. A
table's bucket key joins several random projections, each cut into steps of one
width; near vectors mostly fall into the same steps. Vectors that share a
bucket are compared by cosine in double precision. Equal vectors are one item,
and all pairs within a component are counted in blocks, each pair once.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.bucket_search import in_blocks, similar_components, split_block
from nimbus.llm.tables import RunTables
from nimbus.llm.texthash import mix

# Width of a projection's steps, for vectors of length one.
STEP = 2.0
# Projections in one bucket key: more make chance meetings rarer and need more tables.
PROJECTIONS = 20
# Chance that a pair of vectors just at the threshold never shares a bucket.
MISS_CHANCE = 1e-4


def same_step_chance(distance: float, step: float = STEP) -> float:
    """Chance that one projection puts two vectors into the same step."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_count(cosine: float) -> int:
    """Tables needed so that a pair at the threshold is missed with ``MISS_CHANCE``."""
    hit = same_step_chance(math.sqrt(max(2 - 2 * cosine, 1e-6))) ** PROJECTIONS
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-hit))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision and safe for any finite scale."""
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def bucket_keys(vectors: np.ndarray, tables: int) -> np.ndarray:
    """One key for each row and table."""
    random = np.random.default_rng(vectors.shape[1])
    keys = np.empty((len(vectors), tables), np.int64)
    unit = _unit(vectors)
    for t in range(tables):
        steps = np.floor(unit @ random.standard_normal((vectors.shape[1], PROJECTIONS)) / STEP + random.random(PROJECTIONS))
        key = np.full(len(vectors), t * 65_536 + vectors.shape[1], np.uint64)
        for k in range(PROJECTIONS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + steps[:, k].astype(np.int64).view(np.uint64))
        keys[:, t] = key.view(np.int64)
    return keys


def _hash_vectors(tables: int):
    names, kinds = ["id", "content", "same", "bands"], [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def run(batches):
        for batch in batches:
            ids, vectors = batch.column(0), batch.column(1)
            sizes = np.array([len(v) if v.is_valid else 0 for v in vectors], np.int64)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                # A null component becomes NaN, which is not finite.
                flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
                matrix = flat.reshape(len(rows), size)
                usable = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
                rows, matrix = rows[usable], np.ascontiguousarray(matrix[usable])
                if not len(rows):
                    continue
                with np.errstate(over="ignore"):
                    keys = bucket_keys(matrix, tables)
                contents = [v.astype(np.float64).tobytes() for v in matrix]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(rows)), pa.array(contents, kinds[1]),
                    pa.array([hashlib.blake2b(c, digest_size=16).digest() for c in contents], kinds[2]),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables), pa.array(keys.ravel()))], names)
    return run


def _near(cosine: float):
    """Compares vectors that share a bucket, and so have equal lengths."""
    def near(queries: list[bytes], members: list[bytes]) -> np.ndarray:
        unit = lambda rows: _unit(np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1))
        return unit(queries) @ unit(members).T >= cosine
    return near


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    Returns, for every row, ``id_col``, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (smallest id that links lead to, its own
    included) and ``kept`` (whether that is the row's own id).

    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, and so do vectors of different lengths. Rows
    without an id are kept, with a null component, and count for nobody. Rows
    that repeat an id each count as a vector. Other columns are not read.
    """
    spark = vectors.sparkSession
    tables = RunTables(spark, "near-vectors")
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    hashed = tables.write(source.where("id is not null").mapInArrow(
        _hash_vectors(table_count(cosine)), "id bigint, content binary, same binary, bands array<bigint>"), "hashed")
    items = tables.write(hashed.groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                    F.first("content").alias("content"), F.first("bands").alias("bands")), "items")
    fetch = lambda wanted: items.select("id", "content").join(wanted.select("id").distinct(), "id", "left_semi")
    near = _near(cosine)
    found = similar_components(items.select("id", "bands"), fetch, near, tables)

    # Linked vectors are in one component, so its pairs give all link counts.
    grouped = items.join(found, "id").select(F.col("component").alias("group"), "id", "same", "copies", "content")
    roles = grouped.withColumn("query", F.explode(F.array(F.lit(True), F.lit(False))))

    def count(block: pa.Table) -> pa.Table:
        asked, members, queries, others = split_block(block)
        links = np.zeros(len(asked), np.int64)
        if len(asked) and len(members):
            same, copies = np.array(block["same"].to_pylist(), object), block["copies"].to_numpy()
            linked = near(queries, others) & (same[asked][:, None] != same[members])
            links = linked @ copies[members]
        return pa.table({"same": block["same"].take(pa.array(asked)), "links": links})

    counted = (in_blocks(roles).select("group", "row", "column", "same", "copies", "query", "content")
               .groupBy("group", "row", "column").applyInArrow(count, "same binary, links bigint")
               .groupBy("same").agg(F.sum("links").alias("links")))
    known = (items.join(found, "id", "left").join(counted, "same", "left").where("copies > 1 or component is not null")
             .select("same", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = hashed.select("id", "same").join(known, "same").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    own = F.coalesce("component", "id")
    return source.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), own.alias("component_id"),
        own.eqNullSafe(F.col("id")).alias("kept"))
