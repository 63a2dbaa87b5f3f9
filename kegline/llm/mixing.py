"""Mix sources of documents to target weights by capped water-filling.

Every source gets a share of the total words in proportion to its weight, but
no more than ``max_epochs`` times the words it has; what a capped source can't
take goes to the others in proportion to their weights. A source's target is
then met by whole repetitions of all its documents, plus one more copy of a
seeded random selection for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.llm.text import word_count
from kegline.operators.joins import join_small
from kegline.sources.lake import stored

CYCLE = (5.0, 2.0, 1.0)


def _key(source: Column) -> Column:
    """A join key that is never NULL, apart for a NULL source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Weights (source, weight): the sources in code point order, NULL last, take ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn(
        "weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle))
    )


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to sources (source_size, weight): weights share the sum of
    all sizes, each target is at most ``max_epochs`` times its size.

    Clamping the sources in the order in which a rising level reaches their caps
    leaves a level for the rest; it is highest where no further source has to be
    clamped, which is where repeated clamping and sharing ends. A source with no
    positive weight gets 0."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    rising = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "key")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(F.when(weight > 0, cap)).over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum(weight).over(onwards))
    return sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(Window.partitionBy())).withColumn(
        "target", F.when(weight > 0, F.least(cap, F.col("_level") * weight)).otherwise(0.0)
    ).drop("_level")


def _slice(spot: str) -> Column:
    """One of 4096 slices of the pseudo-random order."""
    return F.shiftright(spot, 52)


def _magnitude(size: Column) -> Column:
    """Binary digits of a size."""
    return F.length(F.bin(size))


def _selection(sized: DataFrame, slices: DataFrame, plan: DataFrame) -> DataFrame:
    """Which documents get one more copy, so that their words come near to ``rest``
    of ``plan``: the long ones of all slices up to ``long_slice``, and the others
    before ``slice`` and in it up to ``end``. Long documents are settled first, so
    the others make up what is still missing; only those of one slice are ordered."""
    place = Window.partitionBy("key").orderBy("slice")
    words = lambda which: F.coalesce(F.sum(F.when(F.expr(which), F.col("words"))), F.lit(0))
    parts = join_small(slices, plan.select("key", "typical", "rest", "source_size"), "key").groupBy("key", "slice").agg(
        words("magnitude > typical").alias("long"), words("magnitude <= typical").alias("short"), F.first("rest").alias("rest"), F.first("source_size").alias("source_size")
    )
    long_rest = F.col("rest") * F.coalesce(F.try_divide(F.sum("long").over(Window.partitionBy("key")), "source_size"), F.lit(0.0))
    parts = parts.withColumn("long_upto", F.sum("long").over(place)).withColumn("upto", F.sum("short").over(place))
    parts = parts.withColumn("taken", (F.col("long") > 0) & (F.col("long_upto") - F.col("long") / 2 <= long_rest))
    whole = Window.partitionBy("key")
    missing = F.col("rest") - F.coalesce(F.max(F.when(F.col("taken"), F.col("long_upto"))).over(whole), F.lit(0))
    cut = parts.withColumn("missing", missing).groupBy("key").agg(
        F.max(F.when(F.col("taken"), F.col("slice"))).alias("long_slice"),
        F.min(F.when(F.col("upto") > F.col("missing"), F.col("slice"))).alias("slice"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("missing"), F.col("upto"))), F.lit(0)).alias("before"),
        F.first("missing").alias("missing"),
    )
    cut = stored(cut.join(plan.select("key", "typical"), "key"), "mix")
    inside = join_small(sized.withColumn("slice", _slice("spot")), cut, ["key", "slice"]).where(_magnitude("size") <= F.col("typical"))
    inside = inside.groupBy("key", "before", "missing", "spot").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("spot"))
    ends = inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("missing")).groupBy("key").agg(F.max("spot").alias("end"))
    return cut.join(ends, "key", "left").select("key", "long_slice", F.coalesce("slice", F.lit(1 << 12)).alias("slice"), "end")


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """How often to take each document so that sources come near their targets.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``weights`` (source,
    weight). Returns every row and column of ``docs`` plus one struct ``mix``
    (size: words; source_size; target: words of the source; copies; taken:
    words), which replaces a column of that name. NULL is a source like any
    other; one without a weight is taken 0 times. A NULL or blank text has size
    0. Equal rows are taken equally often. The same seed gives the same mix."""
    size = word_count(F.col("text"))
    spot = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = stored(docs.select(_key(F.col("source")).alias("key"), size.alias("size"), spot.alias("spot")), "mix")
    slices = stored(sized.groupBy("key", _magnitude("size").alias("magnitude"), _slice("spot").alias("slice")).agg(
        F.sum("size").alias("words"), F.count("*").alias("documents")
    ), "mix")
    weighed = weights.groupBy(_key(F.col("source")).alias("key")).agg(F.max("weight").alias("weight"))
    mean = F.floor(F.sum("words") / F.sum("documents"))
    sources = slices.groupBy("key").agg(F.sum("words").alias("source_size"), _magnitude(mean).alias("typical")).join(weighed, "key", "left")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = water_fill(sources, max_epochs).withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    plan = stored(plan.select("key", "source_size", "typical", "target", "epochs", "rest"), "mix")
    plan = stored(plan.join(_selection(sized, slices, plan), "key", "left"), "mix")

    columns = [c for c in docs.columns if c.lower() != "mix"]
    plan = plan.select(F.col("key").alias("_key"), F.struct(*(c for c in plan.columns if c != "key")).alias("_plan"))
    # The row travels as one value, so its columns may have any names.
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_doc"), _key(F.col("source")).alias("_key"), size.alias("_size"), spot.alias("_spot"))
    part = lambda name: F.col(f"_plan.{name}")
    slice_ = _slice("_spot")
    extra = F.when(_magnitude("_size") > part("typical"), slice_ <= part("long_slice")).otherwise(
        (slice_ < part("slice")) | ((slice_ == part("slice")) & (F.col("_spot") <= part("end")))
    )
    copies = part("epochs") + F.coalesce(extra & (F.col("_size") > 0), F.lit(False)).cast("long")
    return join_small(marked, plan, "_key").select(
        *(F.col("_doc").getField(c).alias(c) for c in columns),
        F.struct(
            F.col("_size").alias("size"), part("source_size").alias("source_size"), part("target").alias("target"),
            copies.alias("copies"), (copies * F.col("_size")).alias("taken"),
        ).alias("mix"),
    )
