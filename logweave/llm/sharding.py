"""Deal documents into shards of equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie side by side.
A sample in which a document's chance grows with its size gives quantiles of that
order, weighted by bytes. They split it into many more ranges than shards. The
bytes of every range are then counted, a range that holds much more than its share
(one text with very many copies) is divided further, and each shard is a run of
neighbouring ranges that ends where the running total of bytes says.

Only ids, sizes and hashes move between machines, never texts, and no task sorts
more than one (divided) range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.sources.tables import read_table

#: Keys have 52 bits, which the quantile sketch holds without rounding.
KEY_BITS = 52
#: Ranges are looked up by the top twelve bits of a key.
CELL_SHIFT = KEY_BITS - 12
RANGES = 1024
SAMPLES_PER_RANGE = 32
SHARDS = 16


def _share(value: Column) -> Column:
    """A reproducible pseudo-random number from 0 to 1 (exclusive) per row."""
    return F.shiftrightunsigned(F.xxhash64(value, F.lit("shard")), 12) / F.lit(float(2**KEY_BITS))


def _splitters(measured: DataFrame, total_bytes: int, ranges: int) -> DataFrame:
    """Rows (``low``, ``high``, ``key_range``, ``cell``): a key with ``cell`` as top
    bits and ``low <= key < high`` is in ``key_range``. At most 2 * ``ranges`` rows
    plus one per cell, whatever the input. A key that fills a range gets one of its own."""
    step = max(total_bytes / (ranges * SAMPLES_PER_RANGE), 1.0)
    draws = F.floor(F.col("size") / step + _share(F.col("id"))).cast("int")
    sample = measured.where(draws > 0).select("key", F.explode(F.array_repeat(F.lit(1), draws)))
    cuts = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)
    bounds = F.expr(
        f"""array_sort(array_distinct(concat(
              array(0L, {2**KEY_BITS}L), cuts,
              transform(filter(cuts, (c, i) -> i > 0 AND c = cuts[i - 1]), c -> c + 1))))"""
    )
    rows = (
        sample.agg(F.coalesce(cuts, F.array().cast("array<bigint>")).alias("cuts"))
        .select(bounds.alias("bounds"))
        .select("bounds", F.posexplode("bounds").alias("key_range", "low"))
        .withColumn("high", F.expr("try_element_at(bounds, key_range + 2)"))
        .where("high IS NOT NULL")
    )
    cells = F.sequence(F.shiftright("low", CELL_SHIFT), F.shiftright(F.col("high") - 1, CELL_SHIFT))
    return rows.select("key_range", "low", "high", F.explode(cells).alias("cell"))


def shard_by_bytes(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", ranges: int = RANGES
) -> DataFrame:
    """Assign every row of ``docs`` to a shard: ``id``, ``size`` (UTF-8 bytes of the
    text plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard,
    without gaps from 0).

    Shards differ by about one range, ``1 / ranges`` of all bytes. Equal texts share a
    shard unless their copies fill more than two ranges; then the copies are dealt out
    by id. A null text counts as empty. A row larger than a shard fills one alone, and
    shards can stay empty when there are fewer rows than shards. Rows equal in id and
    text are interchangeable."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("key"),
        ),
        "shard-sizes",
    )
    total = measured.agg(F.sum("size")).first()[0] or 1
    splitters = staged(_splitters(measured, total, ranges), "shard-splitters")
    # At most 2 * ranges + 4096 short rows: small by construction.
    ranged = measured.join(
        F.broadcast(splitters),
        (F.shiftright("key", CELL_SHIFT) == F.col("cell")) & (F.col("key") >= F.col("low")) & (F.col("key") < F.col("high")),
    ).drop("cell", "low", "high")

    share = max(total // ranges, 1)
    parts = ranged.groupBy("key_range").agg(F.sum("size").alias("range_size")).select(
        "key_range", F.when(F.col("range_size") > 2 * share, F.ceil(F.col("range_size") / share)).otherwise(1).alias("parts")
    )
    parts = staged(parts, "shard-parts")  # one row per range
    divided = ranged.join(F.broadcast(parts), "key_range").withColumn("part", F.floor(_share(F.col("id")) * F.col("parts")))
    block = ["key_range", "part"]
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = divided.groupBy(*block).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        *block,
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    blocks = staged(blocks, "shard-blocks")  # at most 3 * ranges rows

    in_block = Window.partitionBy(*block).orderBy("key")
    up_to = F.sum("size").over(in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    below = F.coalesce(F.sum("size").over(in_block.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("key", "id")) - 1
    # A shard is decided by the middle of a text's copies, so they stay together.
    middle = 2 * F.col("bytes_before") + below + up_to
    placed = staged(
        divided.join(F.broadcast(blocks), block).select(
            "id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / (2 * total)), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + place).alias("place"),
        ),
        "shard-places",
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
