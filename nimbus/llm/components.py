"""Connected components of a link table, by alternating star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import RunTables


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """``(node, low)``: the smallest of a node and its neighbours ``other``."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    return (both.join(_neighbour_minimum(both), "node").where("other > node")
            .select(F.col("other").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    low = _neighbour_minimum(down)
    return (down.join(low, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(low.select(F.col("node").alias("a"), F.col("low").alias("b")))
            .where("a > b").distinct())


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(edges: DataFrame, tables: RunTables) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``.

    ``component`` is the smallest id that links lead to. Each pass rewires the
    links towards smaller ids and ends when nothing changes; the number of
    passes grows with the logarithm of the longest chain. Self-links and
    repeated links are ignored; no links give no rows.
    """
    now = tables.write(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    before, state = None, _state(now)
    while state != before and state[0]:
        then, before = now, state
        now = tables.write(_small_star(_large_star(then)), "links")
        state = _state(now)
        tables.drop(then)
    found = tables.write(now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()), "components")
    tables.drop(now)
    return found
