"""Near-duplicate documents by a multi-index over MinHash signatures.

A document is the set of its five-word shingles. Of each of many random orders of all
shingles, its signature keeps 16 bits of the first shingle; two documents agree in about
as many symbols as their sets overlap. The signature is cut into chunks of 7 symbols, and
every document is listed under each chunk with any one symbol left out. If some chunk of
two signatures differs in at most one symbol, both documents have a key in common. The
lower the overlap that links documents, the more chunks there are (8 for 85 %, 12 for
80 %), so that linked documents have no common key in at most one case of 20,000.

Keys only say where to look. Documents joined by common keys form neighbourhoods, and
within each the full sets are compared:

* documents with equal sets are one entry, however many copies there are;
* under a key with n entries, each is tied to the first one: n ties, not n * n pairs;
* a large neighbourhood is cut into blocks, and every pair of blocks is a task of its
  own that returns at most one link per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.components import connected_components
from logweave.llm.staging import staged
from logweave.sources.tables import read_table

SHINGLE = 5
CHUNK = 7
SYMBOL_BITS = 16
#: Share of the documents with just the least overlap that may have no common key.
MISSED = 1 / 20_000
#: Least overlap of linked documents, in percent of the union of their shingles.
PERCENT = 85
#: A block of a neighbourhood has about so many documents and shingles at most.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 20


def _odd(random: np.random.Generator, *shape: int) -> np.ndarray:
    return random.integers(1, 2**63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_WORD_FACTORS = _odd(np.random.default_rng(977), SHINGLE - 1)


def chunks_for(percent: int) -> int:
    """The chunks that documents of ``percent`` overlap need for a common key."""
    same = percent / 100
    differs = 1 - same**CHUNK - CHUNK * same ** (CHUNK - 1) * (1 - same)
    return math.ceil(math.log(MISSED) / math.log(differs)) if differs > MISSED else 1


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's shingles. A text of fewer than five words is one
    shingle; one without words has none."""
    for block in words.blocks(texts, fold_case=True):
        runs, _ = block.runs(SHINGLE)
        for first, end in zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True):
            if end - first >= SHINGLE:
                yield np.unique(runs[first : end - SHINGLE + 1])
            elif end > first:
                few = block.hashes[first:end]
                yield words.mixed(np.array([np.sum(few * _WORD_FACTORS[: len(few)], dtype=np.uint64) + np.uint64(len(few))], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * factors).min(axis=0), out=least)
    return least


def _prints(chunks: int) -> Callable[[pa.Array], pa.Array]:
    random = np.random.default_rng(977)
    factors, places = _odd(random, chunks * CHUNK), _odd(random, chunks, CHUNK)
    omitted = random.integers(1, 2**63, (chunks, CHUNK), dtype=np.uint64)

    def keys_of(signatures: np.ndarray) -> np.ndarray:
        """For each signature, the key of every chunk with every symbol left out."""
        symbols = (words.mixed(signatures) & np.uint64(2**SYMBOL_BITS - 1)).reshape(-1, chunks, CHUNK)
        parts = (symbols + np.uint64(1)) * places
        return words.mixed(parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts + omitted).reshape(len(signatures), -1)

    def prints(texts: pa.Array) -> pa.Array:
        """Size, a 128-bit digest and the keys of each text's shingle set."""
        n, d1, d2 = (np.zeros(len(texts), t) for t in (np.int64, np.uint64, np.uint64))
        signatures = np.zeros((len(texts), len(factors)), np.uint64)
        for i, shingles in enumerate(shingle_sets(texts)):
            n[i] = len(shingles)
            d1[i] = shingles.sum(dtype=np.uint64)
            d2[i] = words.mixed(shingles).sum(dtype=np.uint64)
            signatures[i] = _signature(shingles, factors)
        keys = keys_of(signatures).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.reshape(-1)))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(d1.view(np.int64)), pa.array(d2.view(np.int64)), lists], ["n", "d1", "d2", "keys"])

    return prints


def _packed_sets(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common shingles of every two sets. Shingles that only one set has don't count, the
    others are the columns of a 0-1 matrix that is multiplied with itself, part by part."""
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new, dtype=np.int32) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared], dtype=np.int32) - 1
    del values, order, new, shared
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = np.zeros((len(sets), min(width, column[-1] + 1 - k * width)), np.float32)
        part[owner[i:j], column[i:j] - k * width] = 1
        common += part @ part.T
    return common


def _linked(percent: int):
    def links(rows: pa.Table) -> pa.Table:
        """Tie every document to the first one of those that links connect here."""
        ids = rows["node"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        size = np.array([len(s) for s in sets])
        common = _overlaps(sets)
        linked = np.zeros(common.shape, bool)
        for i in range(len(ids)):  # row by row, as the whole matrix in 64 bits is large
            both = common[i].astype(np.int64)
            linked[i] = 100 * both >= percent * (size[i] + size - both)
        np.fill_diagonal(linked, True)
        label = np.arange(len(ids))
        while True:
            least = np.array([label[row].min() for row in linked])
            least = least[least]
            if (least == label).all():
                break
            label = least
        tied = label != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[label[tied]]})

    return links


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if the shingles they have in common are at least ``percent``
    of all that either has. Words are compared with A-Z in lower case. ``component_id`` is
    the smallest id that links lead to, itself included, and ``kept`` marks that document.

    Null texts and texts without words have no shingles and link with nothing. Rows with
    the same id count as one document; a row without an id has no component and is kept.
    Ids are whole numbers. An empty table gives no rows."""
    fingerprint = F.arrow_udf(_prints(chunks_for(percent)), "struct<n:bigint,d1:bigint,d2:bigint,keys:array<bigint>>")
    packed_set = F.arrow_udf(_packed_sets, "binary")
    prints = staged(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(text_col).alias("p")).select("id", "p.*"), "near-prints")
    digest = ["n", "d1", "d2"]
    entries = prints.where("n > 0 AND id IS NOT NULL").groupBy(*digest).agg(F.min("id").alias("node"), F.first("keys").alias("keys"))
    entries = staged(entries, "near-entries")

    listed = entries.select("node", F.explode("keys").alias("key"))
    firsts = listed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("entries")).where("entries > 1")
    ties = listed.join(firsts, "key").where("node != first").select("node", "first")
    areas = staged(connected_components(ties, "node", "first").join(entries.select("node", "n"), "node"), "near-areas")

    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    areas = areas.join(areas.groupBy("component").agg(blocks.alias("blocks")), "component")
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # The areas grow with the corpus, so they are never broadcast.
    sets = areas.join(texts.hint("merge"), "node").select("node", "component", "blocks", block.alias("block"), packed_set("text").alias("shingles"))
    pairs = sets.select("node", "shingles", "component", "block", other).select(
        "node", "shingles", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    links = pairs.groupBy("component", "i", "j").applyInArrow(_linked(percent), "a long, b long")
    joined = staged(connected_components(links, "a", "b"), "near-components")

    found = entries.select(*digest, "node").join(joined, "node", "left").select(*digest, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        prints.select("id", *digest)
        .join(found, digest, "left")
        .select("id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that ``near_duplicates`` does not keep."""
    dropped = near_duplicates(docs, percent, id_col, text_col).where("NOT kept").select(F.col("id").alias("dropped_id")).distinct()
    return docs.join(staged(dropped, "near-dropped"), F.col(id_col).cast("long") == F.col("dropped_id"), "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
