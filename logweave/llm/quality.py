"""Quality rules whose thresholds follow the corpus.

A few fixed rules reject what no language writes (``base_failed``). The other limits
are not constants: prose in one language or from one source has longer words or more
symbols than prose elsewhere. Quantile sketches of every measure are built per
language and source. They merge, so tasks sketch what they read, the sketches of a
group are merged wherever they were made. A source with few documents in a language is
judged by the limits of that language. A language with few documents is judged by its own
limits or those of the whole corpus, whichever are looser, as rare does not mean bad. A
document is rejected when a measure lies far outside what is usual in its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.staging import staged
from logweave.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A group with fewer documents than this is not judged by its own limits alone.
MIN_GROUP = 200
#: Limits lie this many times the spread (median less the lower quartile) above the
#: median, and at least ``SLACK`` above it. Junk has high values, so it does not widen the
#: spread while less than half of a group is junk.
SPREADS = 8.0
SYMBOLS = "#*$%&|<>"

MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64()}
_DDL = ", ".join(f"{name} long" for name in MEASURES)

#: Per measured ratio: the least distance of a limit from the median.
SLACK = {"word_length": 3.0, "symbols_per_word": 0.1, "dup_lines_per_word": 0.05, "repeated_share": 0.35}


def _repeated_words(block: words.Words) -> np.ndarray:
    """Per text: words in three-word windows that the text holds twice or more."""
    windows, whole = block.runs(3)
    where = np.flatnonzero(whole)
    keys = words.mixed(windows[where] + block.owner()[where].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    twin = np.zeros(len(ranked) + 1, bool)
    twin[1:-1] = ranked[1:] == ranked[:-1]
    again = where[order[twin[1:] | twin[:-1]]]
    covered = np.zeros(len(block.hashes), np.int64)
    for k in range(3):
        covered[again + k] = 1
    return words.per_text(block, covered)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def measure(text: Column) -> Column:
    """A struct of counts over the whole text, all 0 for null: ``n_words``;
    ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words in three-word windows that occur twice or more, the first included."""

    @F.arrow_udf(f"struct<{_DDL.replace(' long', ':bigint')}>")
    def counts(texts: pa.Array) -> pa.Array:
        found = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
        for block in words.blocks(texts, fold_case=False):
            found["n_words"][block.rows] = np.diff(block.first)
            found["word_chars"][block.rows] = words.per_text(block, block.chars)
            found["n_repeat_words"][block.rows] = _repeated_words(block)
        for i, text in enumerate(texts):
            if plain := text.as_py():
                found["n_symbols"][i] = sum(map(plain.count, SYMBOLS))
                found["n_dup_lines"][i] = _repeated_lines(plain)
        return pa.StructArray.from_arrays([pa.array(x) for x in found.values()], names=list(found))

    return counts(text)


def _ratios(m: Column) -> dict[str, Column]:
    n = F.greatest(m["n_words"], F.lit(1))
    return {
        "word_length": m["word_chars"] / n,
        "symbols_per_word": m["n_symbols"] / n,
        "dup_lines_per_word": m["n_dup_lines"] / n,
        "repeated_share": m["n_repeat_words"] / n,
    }


def _base_failed(m: Column, min_words: int = MIN_WORDS) -> Column:
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _limits(measured: DataFrame) -> DataFrame:
    """Upper limits per language and source, from the documents that pass the fixed
    rules (``lang``, ``source``, ``m``)."""
    usual = measured.where(~_base_failed(F.col("m")))
    ratios = _ratios(F.col("m"))
    sketches = usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(v).alias(k) for k, v in ratios.items()]
    )
    sketches = staged(sketches, "quality-sketches")
    merged = lambda df: df.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in ratios])
    by_lang = merged(sketches.groupBy("lang"))
    overall = merged(sketches)  # one row

    def limit_of(group: str, k: str) -> Column:
        quantile = lambda q: F.kll_sketch_get_quantile_double(F.col(f"{group}.{k}"), F.lit(q))
        return quantile(0.5) + F.greatest(SPREADS * (quantile(0.5) - quantile(0.25)), F.lit(SLACK[k]))

    def limit(k: str) -> Column:
        return (
            F.when(F.col("g.n") >= MIN_GROUP, limit_of("g", k))
            .when(F.col("l.n") >= MIN_GROUP, limit_of("l", k))
            .otherwise(F.greatest(limit_of("l", k), limit_of("o", k)))
            .alias(k)
        )

    return staged(
        sketches.alias("g")
        .join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .join(F.broadcast(overall.alias("o")), F.lit(True))
        .select("g.lang", "g.source", *[limit(k) for k in ratios]),
        "quality-limits",
    )


def judge(
    docs: DataFrame, id_cols: list[str], text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Measure and judge every row: ``id_cols``, the counts of ``measure``,
    ``base_failed`` (fewer than 50 words, or over half of them repeated) and ``kept``.

    ``kept`` is false after ``base_failed``, else true unless the mean word length,
    the symbols or repeated lines per word, or the share of repeated words exceeds the
    limit of the row's language and source. Null is a language and a source of its own.
    Repeated rows are judged alike; an empty table gives no rows."""
    measured = docs.select(
        F.struct(*[F.col(c) for c in id_cols]).alias("id"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        measure(F.col(text_col)).alias("m"),
    )
    measured = staged(measured, "quality-measures")
    return _judged(measured, _limits(measured)).select("d.id.*", "d.m.*", "base_failed", "kept")


def _judged(measured: DataFrame, limits: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    group = F.col("d.lang").eqNullSafe(F.col("l.lang")) & F.col("d.source").eqNullSafe(F.col("l.source"))
    m = F.col("d.m")
    within = F.lit(True)
    for name, ratio in _ratios(m).items():
        within &= ratio <= F.col(f"l.{name}")
    # A group without limits has no row that passes the fixed rules, unless they take short texts.
    return (
        measured.alias("d")
        .join(limits.alias("l"), group, "left")
        .withColumn("base_failed", _base_failed(m, min_words))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(min_words < MIN_WORDS)))
    )


def keep_good(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_words: int = MIN_WORDS
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns. With fewer
    ``min_words``, short texts stay as well if they are within the limits, which texts of
    usual length set.

    Texts are measured twice, once for the limits and once for the verdict, so that
    they never move between machines."""
    light = lambda df: df.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), measure(F.col(text_col)).alias("m"))
    limits = _limits(staged(light(docs), "quality-measures"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = docs.select(row, F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), measure(F.col(text_col)).alias("m"))
    return _judged(measured, limits, min_words).where("kept").select("d.row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, tables_dir, "documents"), ["doc_id"])
