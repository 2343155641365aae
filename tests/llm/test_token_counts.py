from __future__ import annotations

import random

from pyspark.sql import functions as F

from logweave.llm.token_counts import length_table


def test_every_limit_against_plain_sums(spark):
    rng = random.Random(3)
    lengths = [rng.choice([0, 1, 5, 5, 7, 1023, 1024, 1025, 9000, rng.randint(0, 20_000)]) for _ in range(500)] + [None] * 3
    out = length_table(spark.createDataFrame([(x,) for x in lengths], "n int"), F.col("n")).collect()
    known = [x or 0 for x in lengths]
    assert sorted(r.n_tokens for r in out) == sorted(set(known))
    for r in out:
        short = [x for x in known if x <= r.n_tokens]
        assert r.n_docs == known.count(r.n_tokens)
        assert (r.docs_up_to, r.tokens_up_to) == (len(short), sum(short))
        assert (r.docs_longer, r.tokens_longer) == (len(known) - len(short), sum(known) - sum(short))
        assert r.truncated_tokens == sum(min(x, r.n_tokens) for x in known)
        assert r.quantile == len(short) / len(known)
    assert length_table(spark.createDataFrame([], "n int"), F.col("n")).collect() == []
