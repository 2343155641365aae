"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one before
it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.byte_bpe import encode_texts
from logweave.llm.line_dedup import dedup_lines
from logweave.llm.mixing import mix
from logweave.llm.near_duplicates import drop_near_duplicates
from logweave.llm.quality import keep_good
from logweave.llm.staging import staged
from logweave.sources.tables import read_table


#: Documents that share this much of their shingles, in percent, are near copies.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the fixed or the adaptive quality rules. Short ones stay if
    they break no other, as clean text is of use at any length."""
    return keep_good(docs, min_words=1)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many documents repeat from all but one of them."""
    return dedup_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, NEAR_PERCENT)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its target weight; repeated documents are repeated rows."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every text by its token ids."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
