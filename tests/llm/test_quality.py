from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from llm.rows import ODD_TEXTS, WORD, corpus, frame
from logweave.llm.quality import judge, keep_good


def counts_by_hand(text: str | None) -> tuple:
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rows = corpus(7, 150) + [(1000 + i, t, "x", "y", 0) for i, t in enumerate(ODD_TEXTS)]
    rows.append((2000, "a # b <b> 100% &|$ *" * 30 + "\nend end end end end", None, None, 0))
    text = {r[0]: r[1] for r in rows}
    # "kept", "m" and "id" are names the operator uses itself.
    docs = frame(spark, rows).withColumn("kept", F.lit("x")).withColumn("m", F.lit(1)).withColumn("id", F.lit(1))
    for r in judge(docs, ["doc_id"]).collect():
        n, chars, symbols, dups, repeats = counts_by_hand(text[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, dups, repeats)
        assert r.base_failed == (n < 50 or 100 * repeats > 50 * n)
        assert not (r.kept and r.base_failed)


def prose(rng: random.Random, length: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=max(1, int(rng.gauss(length, 1))))) for _ in range(120))


def test_limits_follow_language_and_source(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 4), "short", "s", 0) for i in range(400)] + [(1000 + i, prose(rng, 12), "long", "s", 0) for i in range(400)]
    rows += [(2000, prose(rng, 12), "short", "s", 0), (2001, prose(rng, 5) + " %%%%" * 60, "short", "s", 0)]
    rows += [(3000, prose(rng, 4), "short", "new", 0), (3001, prose(rng, 30), "short", "new", 0)]
    out = keep_good(frame(spark, rows))
    assert out.columns == frame(spark, rows).columns
    assert {r[0] for r in rows} - {r.doc_id for r in out.collect()} == {2000, 2001, 3001}


def test_junk_of_a_source_does_not_excuse_itself(spark):
    """Made-up junk, 0.5 to 3 symbols a word, in 40 % of a source's documents."""
    rng = random.Random(11)
    junk = lambda: prose(rng, 5) + " %%%%%%" * rng.randint(11, 110)
    rows = [(i, junk() if i % 5 < 2 else prose(rng, 5), "en", "s", 0) for i in range(400)]
    # Counted by the symbols, as repeated words alone also reject a text.
    rows = [(i, " ".join(f"{w}{k}" if "%" in w else w for k, w in enumerate(t.split())), *rest) for i, t, *rest in rows]
    kept = {r.doc_id for r in keep_good(frame(spark, rows)).collect()}
    assert kept == {i for i in range(400) if i % 5 >= 2}


def test_clean_texts_of_a_rare_language_stay(spark):
    """Long words are usual in the rare languages; made-up junk in one of them is not."""
    rng = random.Random(12)
    rows = [(i, prose(rng, 5), "common", "s", 0) for i in range(400)]
    rows += [(1000 + i, prose(rng, 20), "rare", f"s{i % 3}", 0) for i in range(20)] + [(2000, prose(rng, 20), "single", "s", 0)]
    rows += [(3000, prose(rng, 20) + " %%%%%%" * 60, "rare", "s1", 0), (3001, prose(rng, 60), "rare", "s2", 0)]
    kept = {r.doc_id for r in keep_good(frame(spark, rows)).collect()}
    assert {r[0] for r in rows} - kept == {3000, 3001}


def test_short_texts_stay_on_request(spark):
    """Made-up junk goes however short it is."""
    rng = random.Random(13)
    rows = [(i, prose(rng, 5), "en", "s", 0) for i in range(300)]
    short = [(1000 + i, " ".join(prose(rng, 5).split()[: 1 + i]), "en", "s", 0) for i in range(40)]
    short += [(2000, "a few words", "only", "short", 0)]
    junk = [(3000, "%%% ### a b %%%", "en", "s", 0), (3001, "same same same same same same", "en", "s", 0), (3002, " ", "en", "s", 0), (3003, None, "en", "s", 0)]
    kept = lambda n: {r.doc_id for r in keep_good(frame(spark, rows + short + junk), min_words=n).collect()}
    assert kept(1) == {r[0] for r in rows + short}
    assert kept(50) == {r[0] for r in rows}


def test_tables_with_nothing_to_keep(spark):
    assert judge(frame(spark, []), ["doc_id"]).collect() == []
    assert keep_good(frame(spark, [])).collect() == []
    assert keep_good(frame(spark, [(i, t, None, None, None) for i, t in enumerate(ODD_TEXTS[:6])])).collect() == []
