"""Even shards from a consistent-hash ring with bounded loads.

Each shard owns many points on a ring of 64-bit positions. A document belongs
to the first point clockwise from the hash of its id. Shards have a fixed
capacity; documents that find their shard full continue clockwise to the next
shard with room. When documents or shards are added, most documents stay.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Points of each shard on the ring. An arc between two points is ranked in one
# task, so raise this with the number of documents per shard.
RING_POINTS = 256


def ring(shards: int, points: int = RING_POINTS) -> tuple[np.ndarray, list]:
    """Sorted point positions and the shard that owns each."""
    place = lambda s, p: int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "big", signed=True)
    placed = sorted((place(s, p), s) for s in range(shards) for p in range(points))
    return np.array([p for p, _ in placed]), [s for _, s in placed]


def capacities(rows: int, shards: int, slack: float = 0.0) -> list:
    """Rows each shard may hold; without slack they add up to ``rows`` exactly."""
    if slack:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def place_arcs(counts: list, owners: list, room: list) -> list:
    """Pieces ``(arc, from_rank, to_rank, shard, first_slot)`` of each arc.

    Every arc first fills its own shard; then what is left over moves on
    clockwise. The work depends on the size of the ring only.
    """
    pieces, done, filled = [], [0] * len(counts), [0] * len(room)

    def put(arc: int, shard: int) -> None:
        n = min(counts[arc] - done[arc], room[shard] - filled[shard])
        if n > 0:
            pieces.append((arc, done[arc], done[arc] + n, shard, filled[shard]))
            done[arc] += n
            filled[shard] += n

    for arc, shard in enumerate(owners):
        put(arc, shard)
    for arc in range(len(counts)):
        step = arc
        while done[arc] < counts[arc]:
            step += 1
            put(arc, owners[step % len(owners)])
    return pieces


def shard_documents(docs: DataFrame, shards: int = 16, points: int = RING_POINTS, slack: float = 0.0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` shards.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``home_shard`` (the shard if none were ever full), ``shard`` and ``slot``
    (position in the shard, from 0 without gaps). Without ``slack`` the numbers
    of rows of any two shards differ by one at most; with it, no shard exceeds
    its even share by more than that fraction and fewer rows leave home.

    A null text counts as empty. Rows without an id are placed by their text.
    Repeated rows each take a slot of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, position.to_numpy()) % len(positions)).astype("int32")

    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col)).alias("position")
                        ).withColumn("arc", arc_of("position"))
    # At most one count for each point of the ring reaches the driver.
    counts = [0] * len(owners)
    for arc, n in keyed.groupBy("arc").count().collect():
        counts[arc] = n
    pieces = spark.createDataFrame(place_arcs(counts, owners, capacities(sum(counts), shards, slack)),
                                   "arc int, first bigint, end bigint, shard int, first_slot bigint")
    homes = spark.createDataFrame(list(enumerate(owners)), "arc int, home_shard int")
    along = Window.partitionBy("arc").orderBy("position", "id", "text_crc32", "size")
    return (keyed.withColumn("rank", F.row_number().over(along) - 1)
            # As many rows as the ring has points, and one more for each shard change.
            .join(F.broadcast(pieces.join(homes, "arc")), "arc").where("rank >= first and rank < end")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "home_shard", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))
