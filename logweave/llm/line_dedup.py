"""Remove lines that many documents repeat, keeping the last document's copy.

Every long enough line is known by a hash of its normalised form. The occurrences
(hash, document, position) are range-partitioned by hash and document and sorted
within each partition, so a line that stands in a third of all documents is spread
over many partitions, and each hands on a single partial count per hash. From the
counts follow the keepers, and from those one sparse bitmap per document that marks
its dropped lines. Texts meet their bitmaps once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.sources.tables import read_table

#: Shorter keys never count as repeated (code points).
MIN_KEY_CHARS = 20
#: A line is repeated when this many documents hold it.
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines per word of a bitmap.
WORD = 32


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), _UPPER, _LOWER)


def dropped_lines(
    docs: DataFrame,
    min_key_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One sparse bitmap per document that loses lines: ``id``, ``text_hash`` and
    ``dropped``, a map from word number to a word whose bit i marks line
    ``32 * word number + i``. Words without dropped lines are left out."""
    keyed = F.transform(text_lines(F.col(text_col)), _key)
    occurrences = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(keyed).alias("position", "line"))
        .where(F.length("line") >= min_key_chars)
        # 96 bits: no two of 10^12 different lines are expected to meet.
        .select(F.xxhash64("line").alias("hash"), F.hash("line").alias("check"), "id", "text_hash", "position")
    )
    line = ["hash", "check"]
    occurrences = staged(
        occurrences.repartitionByRange(*line, "id").sortWithinPartitions(*line, "id", "position"), "line-occurrences"
    )
    repeated = (
        occurrences.groupBy(*line, "id")
        .agg(F.lit(1).alias("one"))
        .groupBy(*line)
        .agg(F.count("one").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select(*line, "keeper")
    )
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    return (
        occurrences.join(staged(repeated, "line-keepers"), line)
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "text_hash", F.expr(f"position div {WORD}").cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def dedup_lines(
    docs: DataFrame,
    min_key_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    bitmap_col: str | None = None,
) -> DataFrame:
    """``docs`` with repeated lines removed from the text.

    Lines are compared by their key: without ASCII white space at both ends and with
    A-Z in lower case. A key of at least ``min_key_chars`` code points that stands in
    at least ``min_documents`` documents is removed from all of them but the one with
    the largest id, which keeps all its copies. The other lines stay as they are,
    joined by line feeds.

    A null text stays null. Rows with the same id count as one document; rows without
    an id neither count nor lose lines. ``bitmap_col`` adds the bitmap (see
    ``dropped_lines``; null where nothing was dropped)."""
    marks = staged(dropped_lines(docs, min_key_chars, min_documents, id_col, text_col), "line-bitmaps")
    text = F.col(f"d.`{text_col}`")
    same = (F.col(f"d.`{id_col}`") == F.col("m.id")) & (F.xxhash64(text) == F.col("m.text_hash"))
    bits = lambda i: F.coalesce(F.expr("m.dropped")[F.floor(i / WORD).cast("int")], F.lit(0))
    stays = lambda _, i: F.getbit(bits(i), i % WORD) == 0
    kept = F.when(F.col("m.dropped").isNull() | text.isNull(), text).otherwise(F.array_join(F.filter(text_lines(text), stays), "\n"))
    columns = [kept.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns]
    if bitmap_col:
        columns.append(F.col("m.dropped").alias(bitmap_col))
    return docs.alias("d").join(marks.alias("m"), same, "left").select(*columns)


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped, and the digest of the text that is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"))
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    return dedup_lines(docs, bitmap_col="dropped").select(
        "doc_id",
        "n_lines",
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
