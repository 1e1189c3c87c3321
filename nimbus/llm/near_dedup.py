"""Near-duplicate documents by min-max hashing of word shingles.

One multiplication permutes a document's shingle hashes; both the smallest and
the largest permuted value are kept, so a signature needs half as many
permutations. Bands of the signature are bucket keys, and documents that share
a bucket are compared on their full shingle sets.

Documents with equal sets count as one item of that search.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.bucket_search import similar_components
from nimbus.llm.tables import RunTables
from nimbus.llm.texthash import mix, shingle_sets

# Signature values in one bucket key: more make chance meetings rarer and need more bands.
BAND_ROWS = 5
# Chance that a pair of documents just at the threshold never shares a bucket.
MISS_CHANCE = 1e-6


def band_count(percent: int, rows: int = BAND_ROWS, miss: float = MISS_CHANCE) -> int:
    """Bands needed so that a pair at the threshold is missed with chance ``miss``."""
    hit = (percent / 100) ** rows
    return 1 if hit >= 1 else math.ceil(math.log(miss) / math.log1p(-hit))


def min_max_bands(sets: list, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """Bucket keys, ``bands`` for each of the non-empty sets."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, -(-bands * rows // 2), np.uint64) * np.uint64(2) + np.uint64(1)
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    signature = np.empty((len(sets), 2 * len(factors)), np.uint64)
    for k, factor in enumerate(factors):
        permuted = values * factor
        signature[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        signature[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    grouped = signature[:, :bands * rows].reshape(len(sets), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands))
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return keys.view(np.int64)


def _sketch(width: int, bands: int):
    def run(batches):
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                with np.errstate(over="ignore"):
                    keys = min_max_bands([sets[i] for i in filled], bands) if len(filled) else np.zeros(0, np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array(sizes),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                    ["id", "n_shingles", "set_key", "bands"])
    return run


def _shingle_rows(width: int):
    def run(batches):
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "content"])
    return run


def _near(percent: int):
    """Compares full shingle sets."""
    def near(queries: list[bytes], members: list[bytes]) -> np.ndarray:
        values = np.frombuffer(b"".join(members), np.uint64)
        sizes = np.array([len(m) // 8 for m in members])
        starts, found = np.cumsum(sizes) - sizes, np.empty((len(queries), len(members)), bool)
        for row, query in enumerate(queries):
            own = np.frombuffer(query, np.uint64)
            hits = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.add.reduceat(hits.astype(np.int64), starts)
            found[row] = 100 * shared >= percent * (len(own) + sizes - shared)
        return found
    return near


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap enough.

    Two documents are linked when ``100 * intersection >= percent * union``.
    Returns, for every row, ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id that links lead to, its own included) and
    ``kept`` (whether that is the row's own id).

    Words ignore the case of A-Z. A text with fewer words than ``width`` has
    its whole sequence as one shingle; an empty, blank or null text has none
    and stays alone. Rows without an id are kept, with a null component. Rows
    that repeat an id are judged each by its own text. Other columns are not
    read.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = tables.write(source.mapInArrow(
        _sketch(width, band_count(percent)), "id bigint, n_shingles bigint, set_key binary, bands array<bigint>"), "sketches")

    nodes = tables.write(sketches.where("id is not null and set_key is not null").groupBy("set_key")
                         .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "nodes")

    def sets_of(wanted: DataFrame) -> DataFrame:
        return (source.join(wanted.select("id").distinct(), "id", "left_semi")
                .mapInArrow(_shingle_rows(width), "id bigint, content binary").where("length(content) > 0"))

    found = similar_components(nodes.select(F.col("node").alias("id"), "bands"), sets_of, _near(percent), tables)

    # Only sets with copies or links need a lookup; every other row is its own component.
    known = (nodes.select("set_key", "node", "copies").join(found.withColumnRenamed("id", "node"), "node", "left")
             .where("copies > 1 or component is not null")
             .select("set_key", F.coalesce("component", "node").alias("component")))
    ids = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.select("id", "n_shingles", "set_key").join(known, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", ids.alias("component_id"), ids.eqNullSafe(F.col("id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """The documents that stay when each group keeps the one with the smallest id.

    Takes and returns all columns of ``docs``. An id that several rows share
    goes only if each of its rows would.
    """
    gone = (near_duplicates(docs, id_col, text_col, width, percent).groupBy(id_col)
            .agg(F.max("kept").alias("kept")).where("not kept"))
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
