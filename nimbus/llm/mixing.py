"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight, so the
order of keys is a random order that favours good documents. A source whose
target exceeds its size is taken whole as often as it fits; the rest of the
target is filled in key order. Everything is DataFrame expressions.

Running totals need no sort of a whole source: keys fall into fine bins, whose
totals are summed first, and only rows within a bin are ordered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.columns import WORD
from nimbus.llm.tables import RunTables

# Source weights, dealt out in order of the source names and repeated.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# Key bins for each doubling of the key: a bin holds about a thousandth of a source.
BINS_PER_DOUBLING = 256
# Marks that make a text noisy and lower its weight.
NOISE_MARKS = "#*$%&|<>!"


def text_quality(text: Column) -> Column:
    """A weight between 0.1 and 1 that falls with the share of noise marks."""
    share = 1 - F.length(F.translate(text, NOISE_MARKS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * share), F.lit(1.0))


def source_targets(sources: DataFrame, share: float, most_epochs: float, weights: tuple = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``.

    Targets follow the weights and add up to ``share`` of all sizes. None
    exceeds ``most_epochs`` times its source; the excess goes to the others by
    weight. All targets are ``min(limit, level * weight)`` for one level. With
    sources ordered by limit over weight, the level that fits if the sources
    before one are at their limits rises until it is right and then falls, so
    the right level is the largest. Works on one row for each source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.get(cycle, F.col("rank") % len(weights)))
              .withColumn("limit", F.col("source_size") * float(most_epochs)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0.0))
    level = ((share * total("source_size", everything) - total("limit", before))
             / (total("weight", everything) - total("weight", before)))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mix_sources(docs: DataFrame, share: float = 1.5, most_epochs: float = 2.0, weights: tuple = SOURCE_WEIGHTS,
                quality=text_quality, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns, for every row, ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``taken`` (words taken, repeats
    counted), ``copies`` and ``draw`` (a hash that names the row's id and text).
    A source's ``taken`` misses its target by at most half a document.

    ``quality`` maps the text column to a positive weight. A null or blank text
    has size 0 and takes no words. Documents without a source form one of their
    own, last in order. Reruns with one ``seed`` agree; rows equal in id and
    text draw the same key. An empty table gives no rows.
    """
    text = F.col(text_col)
    chance = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    sized = RunTables(docs.sparkSession, "mix").write(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                    F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                    _draw(id_col, text_col, seed).alias("draw"), quality(text).alias("weight"))
        .withColumn("key", -F.log(chance) / F.col("weight"))
        .withColumn("bin", F.floor(F.log2("key") * BINS_PER_DOUBLING)).drop("weight"), "sized")

    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), share, most_epochs, weights)
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    summed = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    plan = (summed.join(targets, same(summed, targets)).drop(targets["source"])
            .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    inside = Window.partitionBy("source", "bin").orderBy("key", "draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    middle = F.col("before") + F.col("within") + F.col("size") / 2
    return (ordered.join(plan, same(ordered, plan) & (ordered["bin"] == plan["bin"]))
            .withColumn("copies", F.col("epochs") + F.when((F.col("size") > 0) & (middle <= F.col("rest")), 1).otherwise(0))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies", "draw"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often
    as :func:`mix_sources` takes it. Rows equal in id and text count alike."""
    taken = (mix_sources(docs, id_col=id_col, text_col=text_col, seed=seed, **options)
             .groupBy("draw").agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = docs.select(_draw(id_col, text_col, seed).alias("draw"), F.struct(*docs.columns).alias("row"))
    return (rows.join(taken, "draw").select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select("row.*"))
