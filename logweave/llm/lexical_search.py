"""Ranked search for words with bit-sliced Bloom signatures.

The index keeps a signature for every document: a Bloom filter of its terms. Signatures of
a group of documents stand side by side, so that the bits at one position of all of them
are a row of bits, a slice. The slices of a term's positions, combined by AND, mark every
document of the group that has the term, and a few that don't. A term that occurs more
often is entered again for each of several counts, so slices also tell about how often.

Presence times weight, summed over the terms of an item, is therefore never less than a
document's score. A search reads the index twice:

* First it takes the documents with the highest bounds and scores them exactly. The last
  of the best ``k`` is a score to reach.
* Then it scores every document whose bound reaches it. No other can be among the best.

Groups hold documents of about the same number of terms, and the signatures of a group are
as wide as its longest document needs, so long texts don't fill theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.staging import staged
from logweave.sources.tables import read_table

K = 10
#: Bits for each term of a signature, and bits that a term sets.
BITS, HASHES = 12, 4
#: Counts from which on a term is entered again.
COUNTS = (1, 2, 3, 4, 6, 9, 14)
#: Documents and bits in a group, at most. A document that needs more has a group of few.
GROUP, GROUP_BITS = 1024, 1 << 25
#: Terms of items that are searched for together, about.
ITEM_TERMS = 200_000
#: Terms of items whose slices are added up at a time.
STEP = 4096

_INDEX = "ids array<bigint>, lengths array<bigint>, width int, slices binary, terms array<bigint>, holders array<bigint>"
_INDEX_TYPE = pa.schema(
    [("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int32()), ("slices", pa.binary()), ("terms", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))]
)


def _positions(terms: np.ndarray, count: int, width: int) -> np.ndarray:
    """The bits of a signature that terms set which occur at least ``count`` times."""
    hashes = words.mixed(terms + np.uint64(count))
    first, step = hashes >> np.uint64(32), hashes & np.uint64(2**32 - 1) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def _term_counts(block: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text: the text, the term and how often it occurs there."""
    owner = block.owner()
    order = np.lexsort((block.hashes, owner))
    owner, terms = owner[order], block.hashes[order]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
    return owner[new], terms[new], np.diff(new, append=len(terms))


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of signatures, and for each batch how many of its documents hold a term."""
    for batch in batches:
        lengths, found, start = np.zeros(batch.num_rows, np.int64), [], 0
        for block in words.blocks(batch.column(1), True, words.PUNCTUATION):
            owner, terms, counts = _term_counts(block)
            lengths[block.rows] = np.diff(block.first)
            found.append((owner + block.rows.start, terms, counts))
        if not found:
            continue
        owner, terms, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        entries = sum(np.bincount(owner[counts >= c], minlength=len(lengths)) for c in COUNTS)
        order = np.argsort(entries, kind="stable")
        order = order[entries[order] > 0]
        while start < len(order):
            # Neighbours in this order, as long as the last one has at most half as many again as the first.
            similar = int(np.searchsorted(entries[order], entries[order[start]] * 1.5, "right")) - start
            size = min(similar, GROUP, max(8, GROUP_BITS // int(entries[order[start]] * 1.5 * BITS)))
            group = order[start : start + size]
            start += size
            width = int(entries[group[-1]]) * BITS
            place = np.full(len(lengths), -1)
            place[group] = np.arange(size)
            bits = np.zeros((width, -(-size // 8) * 8), bool)
            for c in COUNTS:
                some = (place[owner] >= 0) & (counts >= c)
                bits[_positions(terms[some], c, width), place[owner[some]][:, None]] = True
            yield _index_row(ids=batch.column(0).take(pa.array(group)), lengths=lengths[group], width=width, slices=np.packbits(bits, axis=1).tobytes())
        terms, holders = np.unique(terms, return_counts=True)
        yield _index_row(terms=terms.view(np.int64), holders=holders)


def _index_row(**values: object) -> pa.RecordBatch:
    columns = [pa.array([values.get(field.name)], field.type) for field in _INDEX_TYPE]
    return pa.RecordBatch.from_arrays(columns, schema=_INDEX_TYPE)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all rows of ``docs`` with an id, written to the shared folder. It serves
    any number of searches."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    return staged(rows.mapInArrow(_indexed, _INDEX), "search-index")


class Items(NamedTuple):
    """Items that are searched for together. The terms of item i are ``first[i]`` to
    ``first[i + 1]``; ``terms`` holds each one's place among the sorted ``distinct`` ones."""

    names: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    distinct: np.ndarray

    @staticmethod
    def of(rows: pa.Table) -> Items:
        """Rows of (item, term, weight), one for each distinct term of an item."""
        names, terms, weights = (rows[c].to_numpy() for c in ("item", "term", "weight"))
        order = np.lexsort((terms, names))
        names, first = np.unique(names[order], return_index=True)
        distinct, places = np.unique(terms[order].view(np.uint64), return_inverse=True)
        return Items(names, np.append(first, len(order)), places, weights[order], distinct)


class Norm(NamedTuple):
    """How a document's length changes its score: ``documents`` have ``words`` in all."""

    documents: int
    words: int

    def gain(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term is worth that occurs ``count`` times, as a share of 1,000,000."""
        norm = 10 + 90 * length * self.documents // self.words
        return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _bounds(items: Items, norm: Norm, group: dict) -> np.ndarray:
    """For every item and document of a group, a number not below the score."""
    lengths, width = np.array(group["lengths"]), group["width"]
    slices = np.frombuffer(group["slices"], np.uint8).reshape(width, -1)
    out = np.zeros((len(items.names), len(lengths)), np.int64)
    gain_before = np.zeros(len(lengths), np.int64)
    for c, after in zip(COUNTS, [*COUNTS[1:], None], strict=True):
        gain = norm.gain(np.minimum(after - 1, lengths), lengths) if after else norm.gain(lengths, lengths)
        present = np.bitwise_and.reduce(slices[_positions(items.distinct, c, width)], axis=1)
        start = 0
        while start < len(items.names):
            end = max(start + 1, int(np.searchsorted(items.first, items.first[start] + STEP, "right")) - 1)
            some = slice(items.first[start], items.first[end])
            has = np.unpackbits(present[items.terms[some]], axis=1, count=len(lengths))
            weight = np.add.reduceat(has * items.weights[some, None], items.first[start:end] - items.first[start], axis=0)
            out[start:end] += weight * (gain - gain_before)
            start = end
        gain_before = gain
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _highest(items: Items, norm: Norm, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` documents of a partition with the highest bounds for every item."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(items.names), k), np.int64)
        who = np.zeros((len(items.names), k), np.int64)
        for group in _groups(batches):
            bounds = np.hstack([best, _bounds(items, norm, group)])
            ids = np.hstack([who, np.broadcast_to(np.array(group["ids"], np.int64), (len(who), len(group["ids"])))])
            top = np.argpartition(-bounds, k - 1, axis=1)[:, :k]
            best, who = np.take_along_axis(bounds, top, 1), np.take_along_axis(ids, top, 1)
        item, place = np.nonzero(best)
        yield _pairs(items.names[item], who[item, place], best[item, place])

    return find


def _reaching(items: Items, norm: Norm, floors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All documents whose bound reaches the floor of an item."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            bounds = _bounds(items, norm, group)
            item, place = np.nonzero(bounds >= floors[:, None])
            yield _pairs(items.names[item], np.array(group["ids"], np.int64)[place], bounds[item, place])

    return find


def _pairs(item: np.ndarray, ids: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, ids, bound)], ["item", "id", "bound"])


def _scores(items: Items, norm: Norm) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """The exact scores of texts for the items listed with each."""

    def score(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        wanted, out = wanted.to_pylist(), []
        for block in words.blocks(texts, True, words.PUNCTUATION):
            owner, terms, counts = _term_counts(block)
            edges = np.searchsorted(owner, np.arange(len(block.first)))
            for i, row in enumerate(range(block.rows.start, block.rows.stop)):
                own = slice(edges[i], edges[i + 1])
                length = block.first[i + 1] - block.first[i]
                gains = np.zeros(len(items.distinct), np.int64)
                at = np.minimum(np.searchsorted(items.distinct, terms[own]), len(items.distinct) - 1)
                same = items.distinct[at] == terms[own]
                gains[at[same]] = norm.gain(counts[own][same], length)
                places = np.searchsorted(items.names, wanted[row])
                parts = (slice(items.first[p], items.first[p + 1]) for p in places)
                out.append([int(items.weights[p] @ gains[items.terms[p]]) for p in parts])
        return pa.array(out, pa.list_(pa.int64()))

    return score


def _terms(texts: pa.Array) -> pa.Array:
    found = (np.split(b.hashes.view(np.int64), b.first[1:-1]) for b in words.blocks(texts, True, words.PUNCTUATION))
    return pa.array([terms for block in found for terms in block], pa.list_(pa.int64()))


def search(
    index: DataFrame,
    docs: DataFrame,
    items: DataFrame,
    k: int = K,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: ``item``, ``rank``
    (from 1), ``id``, ``score``; equal scores go by the smaller id. ``index`` is that of
    ``docs``. Ids are whole numbers.

    A term is a run of letters, digits and characters beyond ASCII; A-Z equal a-z. Terms are
    told apart by 64-bit hashes. A rare term weighs more, and a term counts for more the
    more often it occurs in a document and the shorter that is:

    * weight: ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for ``df`` of ``N`` documents;
    * norm: ``10 + 90 n N / L`` for a document with ``n`` of all ``L`` words;
    * score: the sum of ``weight * (10^9 tf / (1000 tf + 8 norm))``, each quotient rounded down.

    Only documents with a term count. Rows without an id take no part, nor do null and empty
    texts. Rows of items with the same id are one item. Rows of ``docs`` with the same id are
    ranked one by one."""
    groups = index.where("width IS NOT NULL").select("ids", "lengths", "width", "slices")
    n_words = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = groups.agg(F.sum(F.size("ids")).alias("documents"), F.sum(n_words).alias("words")).first()
    norm = Norm(sizes.documents or 0, sizes.words or 0)

    terms = F.explode(F.arrow_udf(_terms, "array<bigint>")(item_text_col)).alias("term")
    asked = items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).cast("long").alias("item"), terms).distinct()
    holders = index.where("terms IS NOT NULL").select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
    holders = holders.groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.holders").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * norm.documents + 2) / (2 * F.col("df") + 1)))
    asked = staged(asked.join(holders, "term").select("item", "term", weight.alias("weight")).where("weight > 0"), "search-terms")

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = max(1, -(-asked.count() // ITEM_TERMS))
    out = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        found = _best(groups, texts, Items.of(rows), norm, k)
        out = out.union(found) if out else found
    return out


def _best(groups: DataFrame, texts: DataFrame, items: Items, norm: Norm, k: int) -> DataFrame:
    """The best ``k`` documents for items that fit a task."""
    score = F.arrow_udf(_scores(items, norm), "array<bigint>")

    def first(rows: DataFrame, by: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc(by), "id"))
        return rows.withColumn("rank", place).where(F.col("rank") <= k)

    def scored(pairs: DataFrame) -> DataFrame:
        wanted = staged(pairs.groupBy("id").agg(F.collect_set("item").alias("items")), "search-candidates")
        scores = texts.join(wanted, "id").select("id", "items", score("text", "items").alias("scores"))
        pairs = scores.select("id", F.explode(F.arrays_zip("items", "scores")).alias("p"))
        return first(pairs.select(F.col("p.items").alias("item"), "id", F.col("p.scores").alias("score")).where("score > 0"), "score")

    pair = "item bigint, id bigint, bound bigint"
    likely = scored(first(groups.mapInArrow(_highest(items, norm, k), pair), "bound"))
    last = likely.where(F.col("rank") == k).select("item", "score").toArrow()
    floors = np.ones(len(items.names), np.int64)
    floors[np.searchsorted(items.names, last["item"].to_numpy())] = last["score"].to_numpy()
    return scored(groups.mapInArrow(_reaching(items, norm, floors), pair)).select("item", "rank", "id", "score")


def lexical_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, tables_dir, "documents")
    found = search(build_index(docs), docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
