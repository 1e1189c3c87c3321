"""Groups of similar items that share hash buckets, without expanding buckets
into pairs.

Each item is first compared with a few members of its buckets, which joins most
of a group of near copies whatever its size. Items that stay apart are then
compared with one member of the largest component in each of their buckets.
Only buckets that still hold several components are searched in full, in
blocks: members outside the bucket's main component against all members.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.components import components
from nimbus.llm.tables import RunTables

# Bucket members each item is compared with before any bucket is searched in full.
FIRST_PARTNERS = 3
# Bands of bucket keys from which those members are taken.
FIRST_BANDS = 12
# Rounds in which items that stayed apart try the main component of each bucket.
STRAGGLER_ROUNDS = 2
# Items held together by one comparison, and bytes of their contents on each side.
BLOCK_QUERIES, BLOCK_MEMBERS, BLOCK_BYTES = 128, 512, 8 << 20

# Which of the members (columns) are similar to which of the queries (rows).
Near = Callable[[list[bytes], list[bytes]], np.ndarray]


def in_blocks(roles: DataFrame, content_bytes: str = "0") -> DataFrame:
    """Cut groups into blocks ``(group, row, column)`` of bounded size.

    ``roles`` has ``group``, ``id`` and ``query``; the expression
    ``content_bytes`` gives the size of a row's content. Every query of a group
    meets every member in exactly one block.
    """
    def blocks(side: Column, most: int) -> Column:
        return F.ceil(F.greatest(F.count_if(side) / most, F.sum(F.when(side, F.expr(content_bytes))) / BLOCK_BYTES))

    sizes = roles.groupBy("group").agg(blocks(F.col("query"), BLOCK_QUERIES).alias("rows"),
                                       blocks(~F.col("query"), BLOCK_MEMBERS).alias("columns"))
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    return (roles.join(sizes.where("rows > 0 and columns > 0"), "group")
            .withColumn("row", F.explode(F.when(F.col("query"), own("rows")).otherwise(every("rows"))))
            .withColumn("column", F.explode(F.when(F.col("query"), every("columns")).otherwise(own("columns"))))
            .drop("rows", "columns"))


def split_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
    """Positions and contents of a block's queries and of its members."""
    query, contents = block["query"].to_numpy(), block["content"].to_pylist()
    asked, members = np.flatnonzero(query), np.flatnonzero(~query)
    return asked, members, [contents[i] for i in asked], [contents[i] for i in members]


def _links(roles: DataFrame, contents: DataFrame, near: Near) -> DataFrame:
    """Links ``(a, b)`` between the labels of similar queries and members."""
    def compare(block: pa.Table) -> pa.Table:
        asked, members, queries, others = split_block(block)
        pairs = np.zeros((0, 2), np.int64)
        if len(asked) and len(members):
            labels = block["label"].to_numpy()
            q, m = np.nonzero(near(queries, others) & (labels[asked][:, None] != labels[members]))
            pairs = np.unique(np.column_stack([labels[asked[q]], labels[members[m]]]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    weighed = roles.join(contents.select("id", "bytes"), "id")
    return (in_blocks(weighed, "bytes").drop("bytes").join(contents, "id")
            .select("group", "row", "column", "label", "query", "content")
            .groupBy("group", "row", "column").applyInArrow(compare, "a bigint, b bigint"))


def _stars(pairs: DataFrame) -> DataFrame:
    """Roles in which each ``centre`` is compared with the ids it is paired with."""
    centres = pairs.select(F.col("centre").alias("group"), F.col("centre").alias("id"), F.lit(True).alias("query")).distinct()
    members = pairs.select(F.col("centre").alias("group"), "id", F.lit(False).alias("query"))
    return centres.union(members).withColumn("label", F.col("id"))


def _unsettled(shared: DataFrame, joined: DataFrame, tables: RunTables) -> DataFrame:
    """``(id, bucket, label, size)`` for the members of buckets that hold
    several components: each item's component and the number of items in it."""
    sizes = joined.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    labelled = shared.select("id", "bucket").join(joined.join(sizes, "component"), "id", "left").select(
        "id", "bucket", F.coalesce("component", "id").alias("label"), F.coalesce("size", F.lit(1)).alias("size"))
    several = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return tables.write(labelled.join(several.select("bucket"), "bucket"), "unsettled")


def _stragglers(labelled: DataFrame) -> DataFrame:
    """``(id, centre)``: items outside the largest component in a bucket, with
    a member of that component, which differs from bucket to bucket."""
    # Larger components first, then one of them, then one of its members.
    order = (F.shiftleft(F.least("size", F.lit((1 << 20) - 1)).cast("bigint"), 42)
             + F.shiftleft(F.pmod(F.xxhash64("label"), F.lit(1 << 20)), 22) + F.pmod(F.xxhash64("id", "bucket"), F.lit(1 << 22)))
    mains = (labelled.withColumn("order", order).groupBy("bucket")
             .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max_by("label", "order").alias("main"),
                  F.max_by("id", "order").alias("centre"))
             .where("low < high").select(F.col("bucket").alias("at"), "main", "centre"))
    return labelled.join(mains, (F.col("bucket") == F.col("at")) & (F.col("label") != F.col("main"))).select("id", "centre").distinct()


def similar_components(items: DataFrame, fetch: Callable[[DataFrame], DataFrame], near: Near, tables: RunTables) -> DataFrame:
    """``(id, component)`` for every item that is similar to another.

    ``items`` has ``id`` and ``bands``, an array of bucket keys that differ
    from band to band. ``fetch`` gives ``(id, content)`` for the ids of a table
    and ``near`` compares contents. ``component`` is the smallest id reachable.
    """
    # Most buckets hold one item and are never looked at again. Of the others,
    # the member nearest to the bucket's key is the centre, so centres differ
    # from band to band.
    meetings = items.select("id", F.posexplode("bands").alias("band", "bucket"))
    crowded = (meetings.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("id").bitwiseXOR(F.col("bucket"))).alias("nearest"))
               .where("n > 1").select("bucket", F.col("nearest").bitwiseXOR(F.col("bucket")).alias("centre")))
    shared = tables.write(meetings.join(crowded, "bucket"), "shared")
    first = tables.write(
        shared.where((F.col("band") < FIRST_BANDS) & (F.col("id") != F.col("centre"))).groupBy("id", "centre").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "centre")))
        .where(F.col("rank") <= FIRST_PARTNERS).select("id", "centre"), "partners")
    # Contents are fetched once, for every item that any round may compare. The
    # list of ids has no bound, so both sides are shuffled at every size.
    contents = tables.write(fetch(shared.hint("merge")).withColumn("bytes", F.octet_length("content").cast("bigint")), "contents")

    def join_more(joined: DataFrame, links: DataFrame) -> DataFrame:
        more = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links), tables)
        tables.drop(joined)
        return more

    joined = components(_links(_stars(first), contents, near), tables)
    unsettled = _unsettled(shared, joined, tables)
    tables.drop(first, shared)
    for _ in range(STRAGGLER_ROUNDS):
        if unsettled.isEmpty():
            break
        pairs = tables.write(_stragglers(unsettled), "stragglers")
        joined = join_more(joined, _links(_stars(pairs), contents, near))
        before, unsettled = unsettled, _unsettled(unsettled, joined, tables)
        tables.drop(pairs, before)
    if unsettled.isEmpty():
        tables.drop(unsettled, contents)
        return joined

    # Then every bucket of every band that still holds several components.
    # Buckets with the same members are searched once.
    once = (unsettled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.sum("id").alias("s"))
            .groupBy("n", "x", "s").agg(F.min("bucket").alias("bucket")).select("bucket"))
    main = (unsettled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("main")).join(once, "bucket"))
    members = unsettled.join(main, "bucket").withColumnRenamed("bucket", "group")
    roles = (members.select("group", "id", "label", F.lit(False).alias("query"))
             .union(members.where("label <> main").select("group", "id", "label", F.lit(True))))
    found = join_more(joined, _links(roles, contents, near))
    tables.drop(unsettled, contents)
    return found
