"""Mix text sources to target weights, in whole documents.

Every document gets a pseudo-random key. Within a source, documents are ordered
by that key and taken until the source's budget of words is used up; a budget
above the source's own size takes the whole source once, twice, ... first.

The order is never materialised for a whole source. Keys are spread evenly, so
equal-width key ranges hold equal shares of a source however large it is: sizes
are summed per range, a running total over those sums finds the range in which
the budget ends, and only the documents of that one range are sorted. What comes
out is one small row per source -- full passes, and the last key of the partial
pass -- that selects documents as they are read, without moving their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.sources.tables import read_table

#: Equal-width key ranges per source: the top ten bits of the key.
RANGE_SHIFT = 54
#: Sources in code point order take these weights in turn.
WEIGHTS = (1, 2, 3)
#: A source is repeated at most this often.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_key(id_col: str, text_col: str) -> Column:
    """The pseudo-random key that orders a source: the same on every run, and the
    same for rows equal in id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix"))


def source_targets(
    totals: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The targets share the sum of all sizes in proportion to the weights. None
    exceeds ``max_repeats`` times its source; what that cuts off goes to the other
    sources by weight. So every target is ``min(cap, level * weight)`` for one
    common level. With sources in order of ``cap / weight``, treating the first k
    as capped gives a level for every k, and the largest of those is the one."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _cuts(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Per source: size, target, full passes, and where the partial pass ends."""
    key_range = F.shiftright("key", RANGE_SHIFT)
    ranges = sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("range_size"))
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = (
        source_targets(totals, weights, max_repeats)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    targets = staged(targets, "mix-targets")
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    last_range = (
        ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), same)
        .where((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("range_size")))
        .select("r.source", "key_range", "start", "rest")
    )
    last_range = staged(last_range, "mix-last-ranges")
    # Rows with equal keys go together; the unit that straddles the budget is
    # taken if that comes closer to it than leaving it.
    so_far = Window.partitionBy("source").orderBy("key")
    last_key = (
        sized.alias("r")
        .join(last_range.alias("t"), same & (F.shiftright("r.key", RANGE_SHIFT) == F.col("t.key_range")))
        .groupBy("r.source", "r.key", "start", "rest")
        .agg(F.sum("size").alias("unit"))
        .withColumn("end", F.col("start") + F.sum("unit").over(so_far))
        .where(2 * F.col("end") - F.col("unit") <= 2 * F.col("rest"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    # Two joins on small tables, both by source.
    out = targets.alias("r").join(last_range.drop("start", "rest").alias("t"), same, "left").select("r.*", "t.key_range")
    out = out.alias("r").join(last_key.alias("t"), same, "left").select("r.*", "t.last_key")
    return staged(out, "mix-cuts")


def _times_taken(key: Column) -> Column:
    """How often the mix takes a row, given its key and its source's cut."""
    here = F.shiftright(key, RANGE_SHIFT)
    in_part = (here < F.col("cut.key_range")) | ((here == F.col("cut.key_range")) & (key <= F.col("cut.last_key")))
    return (F.col("cut.passes") + F.when(in_part, 1).otherwise(0)).cast("int")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        mixing_key(id_col, text_col).alias("key"),
        word_count(F.col(text_col)).alias("size"),
    )


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of every document, without its text: ``id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``repeats`` and ``taken`` (``size * repeats``). One row per row of ``docs``.

    Null is a source of its own and sorts last; a null or empty text has size 0.
    A source without any words has target 0 and is not taken. Rows equal in id and
    text are taken together. An empty table gives an empty plan."""
    sized = staged(_sized(docs, id_col, text_col, source_col), "mix-sizes")
    cut = _cuts(sized, weights, max_repeats)
    times = _times_taken(F.col("r.key"))
    return sized.alias("r").join(cut.alias("cut"), F.col("r.source").eqNullSafe(F.col("cut.source"))).select(
        "r.id", "r.source", "r.size", "cut.source_size", "cut.target", times.alias("repeats"), (F.col("r.size") * times).alias("taken")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` with all their columns, each as often
    as ``mix_plan`` takes it."""
    sized = staged(_sized(docs, id_col, text_col, source_col), "mix-sizes")
    cut = _cuts(sized, weights, max_repeats)
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    times = _times_taken(mixing_key(f"d.`{id_col}`", f"d.`{text_col}`"))
    taken = docs.alias("d").join(cut.alias("cut"), F.col(f"d.`{source_col}`").eqNullSafe(F.col("cut.source"))).where(times > 0)
    return taken.select(*columns, F.explode(F.array_repeat(F.lit(True), times)).alias("__pass")).drop("__pass")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source: what it takes of every document."""
    return mix_plan(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
