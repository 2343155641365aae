"""Find passages of benchmark items in documents: a prefix-filtered set join.

An item is cut into windows of ten consecutive words, and a window into shingles of three
words. A document can only hold a window if it holds all of its shingles, so one of them
is enough to look for, and the rarest is met least often. In short:

* One pass over the texts keeps the places of shingles that items have as well. They are
  recognised by a table of fixed size, however many items there are. A window leaves a row
  of neighbouring places, so shorter rows go at once.
* The kept shingles are counted, and each window joins the documents by its rarest one.
* That shingle's place says where the window would begin. It must fit into the document
  there, and the document must have every shingle of it in its place.

Documents are known by their text from the first pass on, so thousands of copies of a text
are searched once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.staging import staged
from logweave.sources.tables import read_table

#: Words in a window and in a shingle. A shorter item is one window, and one of fewer words
#: than a shingle has is one shingle.
WINDOW, SHINGLE = 10, 3
#: Slots in the table of shingles, one byte each.
SLOTS = 1 << 23

_WINDOWS = "array<struct<length:int,shingles:array<bigint>>>"
_FOUND = "struct<n_words:bigint,places:array<struct<place:int,shingle:bigint>>>"


def _windows(window: int) -> Callable[[pa.Array], pa.Array]:
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for block in words.blocks(texts, True, words.PUNCTUATION):
            runs = {k: block.runs(k)[0].view(np.int64) for k in range(1, SHINGLE + 1)}
            for first, end in zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True):
                length = min(window, end - first)
                k = min(SHINGLE, length)
                starts = range(first, end - length + 1) if length else []
                out.append([{"length": length, "shingles": runs[k][i : i + length - k + 1]} for i in starts])
        return pa.array(out, pa.list_(pa.struct([("length", pa.int32()), ("shingles", pa.list_(pa.int64()))])))

    return cut


def _finder(needed: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """``needed`` has for every slot the neighbouring shingles that the shortest window
    with a shingle of that slot has, 0 if there is none."""

    def find(texts: pa.Array) -> pa.Array:
        n_words, counts, places, shingles = [], [], [], []
        for block in words.blocks(texts, True, words.PUNCTUATION):
            at, hashes = [], []
            for k in range(1, SHINGLE + 1):
                runs, whole = block.runs(k)
                need = np.where(whole, needed[(runs & np.uint64(SLOTS - 1)).astype(np.int64)], 0)
                on = np.flatnonzero(need)
                # Shingles of one text have neighbouring places; the last of a text has none after it.
                row = np.cumsum(np.diff(on, prepend=-2) > 1) - 1
                kept = on[np.bincount(row, minlength=1)[row] >= need[on]]
                at.append(kept)
                hashes.append(runs[kept])
            at, hashes = np.concatenate(at), np.concatenate(hashes)
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            owner = np.searchsorted(block.first, at, "right") - 1
            n_words.append(np.diff(block.first))
            counts.append(np.bincount(owner, minlength=len(block.first) - 1))
            places.append(at - block.first[owner])
            shingles.append(hashes.view(np.int64))
        joined = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        ends = np.concatenate([[0], *counts]).cumsum()
        pairs = pa.StructArray.from_arrays([joined(places, pa.int32()), joined(shingles, pa.int64())], ["place", "shingle"])
        return pa.StructArray.from_arrays([joined(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["n_words", "places"])

    return find


def _slot_table(windows: DataFrame) -> np.ndarray:
    """What ``_finder`` needs. At most ``SLOTS`` small rows reach the driver."""
    slot = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")
    need = F.least(F.size("shingles"), F.lit(255)).alias("need")
    used = windows.select(F.explode("shingles").alias("shingle"), need).groupBy(slot).agg(F.min("need").alias("need")).toArrow()
    table = np.zeros(SLOTS, np.uint8)
    table[used["slot"].to_numpy()] = used["need"].to_numpy()
    return table


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """For every row of ``docs``: ``id``; ``n_words``, the words of the text; ``n_hit``, those
    of them inside any occurrence of a window of an item; ``items``, the sorted ids of the
    items with such windows, as strings.

    A word is a run of letters, digits and characters beyond ASCII; A-Z equal a-z. Shingles
    are compared by 64-bit hashes. A null text has no words, an item without words no window.
    Items without an id take no part, and rows of items with the same id are one item.
    Repeated rows and rows without an id have results as well. An empty table gives no rows."""
    spark = docs.sparkSession
    cut = F.arrow_udf(_windows(window), _WINDOWS)
    named = items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).cast("string").alias("item"), F.inline(cut(item_text_col)))
    named = staged(named.select("item", F.xxhash64("length", "shingles").alias("window"), "length", "shingles").distinct(), "benchmark-windows")
    windows = named.select("window", "length", "shingles").distinct()
    table = spark.sparkContext.broadcast(_slot_table(windows))
    find = F.arrow_udf(lambda texts: _finder(table.value)(texts), _FOUND)

    text = F.col(text_col)
    same_text = F.struct(F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"))
    found = staged(docs.select(F.col(id_col).alias("id"), same_text.alias("doc"), find(text).alias("f")).select("id", "doc", "f.*"), "benchmark-shingles")
    seen = found.where(F.size("places") > 0).dropDuplicates(["doc"]).select("doc", "n_words", F.inline("places"))

    parts = windows.select("window", "length", F.size("shingles").alias("n"), F.posexplode("shingles").alias("nth", "shingle"))
    counts = seen.groupBy("shingle").agg(F.count("*").alias("count"))
    rarity = F.struct(F.coalesce("count", F.lit(0)), "shingle", "nth")
    prefixes = parts.join(counts, "shingle", "left").groupBy("window", "length", "n").agg(F.min_by(F.struct("shingle", "nth"), rarity).alias("rarest"))
    begins = F.col("place") - F.col("nth")
    candidates = (
        seen.join(staged(prefixes.select("window", "length", "n", "rarest.*"), "benchmark-prefixes"), "shingle")
        .where((begins >= 0) & (begins + F.col("length") <= F.col("n_words")))
        .select("doc", "window", "length", "n", begins.alias("begins"))
    )
    expected = candidates.join(parts.select("window", "nth", "shingle"), "window").withColumn("place", F.col("begins") + F.col("nth"))
    present = expected.join(seen.select("doc", "place", "shingle"), ["doc", "place", "shingle"])
    whole = present.groupBy("doc", "window", "length", "n", "begins").agg(F.count("*").alias("present")).where("present = n")
    whole = staged(whole.select("doc", "window", "length", "begins"), "benchmark-passages")

    covered = whole.select("doc", F.explode(F.sequence("begins", F.col("begins") + F.col("length") - 1)).alias("place")).distinct()
    hits = covered.groupBy("doc").agg(F.count("*").alias("n_hit"))
    held = whole.select("doc", "window").distinct().join(named.select("window", "item"), "window")
    held = held.groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    results = staged(hits.join(held, "doc"), "benchmark-hits")
    none = F.array().cast("array<string>")
    return found.join(results, "doc", "left").select("id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in passages of the benchmark, and the items they are from."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
