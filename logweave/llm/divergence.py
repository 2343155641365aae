"""How far the sources of a language differ in their words.

Sources of a language are compared pair by pair over all of its usual terms. The work is a
cube: sources by sources by terms. It is cut into cells of one block of sources, another
one and a block of terms, and each cell is a task of its own. It receives the slices of the
table of term frequencies that belong to its blocks, so a slice is copied once for each
block of sources, not for each source. A cell adds up the differences of its terms for each
of its pairs, and the sums of the cells that only differ in their terms are added up.

Blocks are as large at every size of the corpus; there are only more of them. Frequencies
are whole billionths, so all sums are exact in any order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.sources.tables import read_table

#: Documents of a language that a term needs.
MIN_DOCUMENTS = 30
#: Terms reported for each source, at most.
TOP_TERMS = 50
#: Sources and terms in a block, about.
SOURCES, TERMS = 64, 4096
#: What is added to the count of every term.
SMOOTHING = 5
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 1 << 20

#: Letters as they count, everything else in ASCII as a space.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("holders", pa.int64())])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source. The term '' says
    that the source occurs."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    holders: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = pa.array([b"", *found], pa.binary()).cast(pa.string())
            n = pa.array([0, *found.values()], pa.int64())
            documents = pa.array([0, *map(holders[lang, source].__getitem__, found)], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([x] * len(terms), pa.string()) for x in (lang, source)] + [terms, n, documents], schema=_COUNTS)
        counts.clear()
        holders.clear()

    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True)
        for lang, source, text in rows:
            terms = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(_FOLDED).split()
            counts[lang, source].update(terms)
            holders[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from handed_on()
    yield from handed_on()


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``holders``, the documents that hold it.
    Each source of a language also has the term '', which has no occurrences."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(filled(lang_col), filled(source_col), F.col(text_col).cast("binary"))
    parts = rows.mapInArrow(_counted, "lang string, source string, term string, count bigint, holders bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("holders").alias("holders"))


def _frequency(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed frequency in whole billionths, rounded down, and one more. Decimals hold
    the product however large the corpus."""
    share = F.lit(10**9).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", share, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _cell(cell: pa.Table) -> pa.Table:
    """The differences of a cell's pairs, summed over its terms. Rows without a term name a
    source of the cell, with the frequency of terms it lacks and the terms of the block."""
    column = {c: cell[c].to_numpy() for c in ("side", "source", "p")}
    term = cell["term"].fill_null(0).to_numpy()
    is_source = cell["n_terms"].is_valid().to_numpy(zero_copy_only=False)
    n_terms = int(cell["n_terms"].drop_null()[0].as_py())
    first, second, places = cell["first"][0].as_py(), cell["second"][0].as_py(), np.unique(term[~is_source])
    sides = []
    for side in (first, second):
        own = column["side"] == side
        names, order = np.unique(column["source"][own & is_source], return_index=True)
        usual = column["p"][own & is_source][order]
        table = np.repeat(usual[:, None], len(places) + 1, axis=1)  # the last column: a term that nobody has
        has = own & ~is_source
        table[np.searchsorted(names, column["source"][has]), np.searchsorted(places, term[has])] = column["p"][has]
        sides.append((names, table))
    (a, left), (b, right) = sides
    times = np.append(np.ones(len(places), np.int64), n_terms - len(places))
    sums = np.array([np.abs(right - row) @ times for row in left], np.int64).reshape(len(a), len(b))
    i, j = np.nonzero(a[:, None] < b if first == second else np.ones_like(sums, bool))
    keys = [pa.array([cell["lang"][0].as_py()] * len(i), pa.string()), pa.array(a[i]), pa.array(b[j]), pa.array(sums[i, j])]
    return pa.table(keys, ["lang", "a", "b", "value"])


def _differences(sources: DataFrame, kept: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b``, ``value`` for every two sources of a language, once."""
    blocks = langs.select(
        "lang",
        F.ceil(F.col("n_sources") / SOURCES).cast("int").alias("source_blocks"),
        F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TERMS)).cast("int").alias("term_blocks"),
    )
    side = F.expr("cast(pmod(xxhash64(source), source_blocks) AS int)")
    block = F.expr("cast(pmod(term, term_blocks) AS int)")
    located = kept.select("lang", "source", F.xxhash64("term").alias("term"), "p").join(blocks, "lang")
    located = located.select("lang", "source_blocks", block.alias("block"), side.alias("side"), F.xxhash64("source").alias("source"), "term", "p", F.lit(None).cast("long").alias("n_terms"))
    terms = kept.select("lang", F.xxhash64("term").alias("term")).distinct().join(blocks, "lang").groupBy("lang", block.alias("block")).count()
    everywhere = sources.join(blocks, "lang").withColumn("block", F.explode(F.expr("sequence(0, term_blocks - 1)"))).join(terms, ["lang", "block"], "left")
    none = F.lit(None).cast("long").alias("term")
    named = everywhere.select("lang", "source_blocks", "block", side.alias("side"), F.xxhash64("source").alias("source"), none, F.col("usual").alias("p"), F.coalesce("count", F.lit(0)).alias("n_terms"))
    slices = located.union(named).withColumn("other", F.explode(F.expr("sequence(0, source_blocks - 1)")))
    slices = slices.withColumns({"first": F.least("side", "other"), "second": F.greatest("side", "other")}).drop("source_blocks", "other")
    cells = slices.groupBy("lang", "first", "second", "block").applyInArrow(_cell, "lang string, a long, b long, value long")
    return cells.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Which sources of a language differ most, and by which terms: ``lang``, ``source``,
    ``part``, ``item``, ``value``, ``rank``.

    A term is a run of letters and characters beyond ASCII, with A-Z as a-z. Those count that
    at least ``min_documents`` documents of a language hold. A source's frequency of a term
    is its share of the source's occurrences, with 5 more for every term, in billionths.

    * ``pair``: for each other source of the language, the difference of the frequencies,
      summed over all terms;
    * ``term``: for the ``top_terms`` terms that a source has more often than its language,
      the difference.

    Ranks count from 1 by value, highest first, equal ones by item. Null languages, sources
    and texts count as ''. A language without such terms has pairs of value 0, and a source
    that is alone in its language has none. Repeated rows are documents of their own."""
    counts = staged(term_counts(docs, lang_col, source_col, text_col), "term-counts")
    usual = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("holders").alias("holders"))
    usual = staged(usual.where(F.col("holders") >= min_documents).select("lang", "term", "all"), "usual-terms")
    found = counts.where("count > 0").join(usual, ["lang", "term"])

    names = counts.where("term = ''").select("lang", "source")
    totals = found.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = names.groupBy("lang").agg(F.count("*").alias("n_sources"))
    langs = langs.join(usual.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("all").alias("all_total")), "lang", "left")
    langs = staged(langs.select("lang", "n_sources", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_terms", "all_total")]), "languages")
    some_terms = F.when(F.col("n_terms") > 0, F.col("n_terms"))
    sources = names.join(totals, ["lang", "source"], "left").join(langs, "lang").withColumn("total", F.coalesce("total", F.lit(0)))
    lacks = F.coalesce(_frequency(F.lit(0), F.col("total"), some_terms), F.lit(0)).alias("usual")
    sources = staged(sources.select("lang", "source", "total", "n_terms", "all_total", lacks), "sources")

    p, q = _frequency(F.col("count"), F.col("total"), F.col("n_terms")), _frequency(F.col("all"), F.col("all_total"), F.col("n_terms"))
    kept = staged(found.join(sources, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")), "term-frequencies")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = ranked("term", kept.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")))

    pairs = _differences(sources.select("lang", "source", "usual"), kept, langs)
    both = F.inline(F.array(F.struct(F.col("a").alias("one"), F.col("b").alias("other")), F.struct(F.col("b").alias("one"), F.col("a").alias("other"))))
    name = lambda key, out: names.select("lang", F.xxhash64("source").alias(key), F.col("source").alias(out))
    pairs = pairs.select("lang", "value", both).join(name("one", "source"), ["lang", "one"]).join(name("other", "item"), ["lang", "other"])
    return ranked("pair", pairs).union(terms.where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, language by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
