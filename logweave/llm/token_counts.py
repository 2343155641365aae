"""Token totals for every context limit, from one exact histogram.

Documents are encoded once and counted by their number of tokens. Whatever a training
run asks of the lengths -- how many documents fit a context, how many tokens remain
when longer ones are cut, where a quantile lies -- follows from sums over the histogram
to one side of a length, without looking at a document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.byte_bpe import encoder
from logweave.llm.staging import staged
from logweave.operators.ordered import running_sum
from logweave.sources.tables import read_table


def length_table(docs: DataFrame, length: Column) -> DataFrame:
    """One row per distinct document length, in tokens:

    * ``n_tokens``, ``n_docs``: the length and the documents that have it;
    * ``docs_up_to``, ``tokens_up_to``: documents at most that long, and their tokens;
    * ``docs_longer``, ``tokens_longer``: the others;
    * ``truncated_tokens``: tokens left of all documents if cut at that length;
    * ``quantile``: share of documents at most that long.

    A null length counts as 0. An empty table gives no rows."""
    histogram = docs.groupBy(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    histogram = staged(histogram, "length-histogram").withColumns({"all": F.lit(1), "band": F.expr("n_tokens div 1024")})
    summed = histogram
    for out, value in (("docs_up_to", F.col("n_docs")), ("tokens_up_to", F.col("n_docs") * F.col("n_tokens"))):
        summed = running_sum(summed, ["all"], "band", ["n_tokens"], value, out)
    totals = histogram.agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    longer = F.col("docs") - F.col("docs_up_to")
    return summed.join(F.broadcast(totals)).select(  # totals are one row
        "n_tokens",
        "n_docs",
        "docs_up_to",
        "tokens_up_to",
        longer.alias("docs_longer"),
        (F.col("tokens") - F.col("tokens_up_to")).alias("tokens_longer"),
        (F.col("tokens_up_to") + F.col("n_tokens") * longer).alias("truncated_tokens"),
        (F.col("docs_up_to") / F.col("docs")).alias("quantile"),
    )


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length table of all documents under the default byte-level vocabulary."""
    docs = read_table(spark, tables_dir, "documents").select(encoder(spark)(F.col("text")).alias("ids"))
    return length_table(docs, F.size("ids"))
