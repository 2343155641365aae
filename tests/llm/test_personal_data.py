"""Personal data in made-up texts: no name, number or address in them is real."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from llm.rows import ODD_TEXTS, corpus, frame
from logweave.llm.personal_data import Span, find_spans, pattern_spans, personal_data, train


@pytest.mark.parametrize(
    "text,kinds",
    [
        ("write to a.b+c@mail.example.com.", ["email"]),
        ("a@b is no address, nor is @x.y", []),
        ("10.0.0.255 and 10.0.0.256 and 1.2.3", ["ip"]),
        ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["card"]),
        ("4111 1111 1111 1111 4111 1111 1111 1111", []),  # one match of 32 digits
        ("4111 1111 1111 1111, 4111-1111-1111-1112", ["card"]),
        ("+1 (068) 555-2748", ["phone"]),
        ("+12345 and 555-2748", []),
        ("", []),
    ],
)
def test_patterns(text, kinds):
    assert [("email", "ip", "card", "phone")[s.kind] for s in pattern_spans(text)] == kinds


def test_addresses_equal_those_of_the_plain_pattern():
    """Against the pattern itself, on made-up strings dense with signs and dots."""
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("ab@@.._- 1", k=rng.randint(1, 25)))
        assert [s[1:] for s in pattern_spans(text) if s.kind == 0] == [m.span() for m in pattern.finditer(text)], text
        text = "".join(rng.choices("12.. ", k=rng.randint(1, 25)))
        assert [s[1:] for s in pattern_spans(text) if s.kind == 1] == [m.span() for m in address.finditer(text) if max(map(int, m[0].split("."))) < 256]


def test_time_grows_with_the_length_alone():
    """Long words without a space, as embedded data has, beside an address sign."""
    field = train([t for t, _, _ in letters(random.Random(6))[:30]])
    started = time.monotonic()
    for long in ("a" * 10**6, "1" * 10**6, "a." * 500_000, "@" * 10**5, "a@b " * 10**5, "1 " * 10**5, "+1(" * 10**5, "1-" * 10**5):
        find_spans(field, [f"{long} and jane@mail.example.com"])
    assert time.monotonic() - started < 60


def letters(rng: random.Random) -> list[tuple[str, int, int]]:
    """Texts with a number or address in full, and for two thirds a later mention without
    its code, at a known place."""
    out = []
    for i in range(300):
        words = lambda n: " ".join(rng.choices("and then we said that they would come over soon".split(), k=n))
        number = f"{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        code = f"+1 ({rng.randrange(100, 999)}) "
        text = f"{words(9)} call {code}{number} {words(30)} "
        start = len(text)
        if i % 3:
            text += number
        out.append((f"{text} {words(5)} {rng.randrange(9999)} {words(4)} {rng.randrange(10**8, 10**9)}.", start if i % 3 else -1, start + len(number)))
    return out


def test_held_out_mentions():
    """Trained on one half, the field finds the repeated numbers of the other and no more."""
    made = letters(random.Random(6))
    field = train([t for t, _, _ in made[:150]])
    found = find_spans(field, [t for t, _, _ in made[150:]])
    wanted = {(i, start, end) for i, (_, start, end) in enumerate(made[150:]) if start >= 0}
    got = {(i, s.start, s.end) for i, (_, added) in enumerate(found) for s in added}
    assert len(got & wanted) >= 0.9 * len(wanted)
    assert len(got - wanted) <= 0.02 * len(wanted)
    assert all(s.kind == 3 for _, added in found for s in added)


def test_mentions_without_a_full_form():
    """Trained on made-up texts with full forms, the field finds others where there is none."""
    made = [f"{t} Or write to {'abcdefgh'[i % 8]}.smith{i}@mail.example.com." for i, (t, _, _) in enumerate(letters(random.Random(8)))]
    field = train(made)
    repeated = {
        "call (415) 555-2748": ("phone", "(415) 555-2748"),
        "then we said 555-2748": ("phone", "555-2748"),
        "write to jane.doe[at]mail.example.com": ("email", "jane.doe[at]mail.example.com"),
        "or jane.doe (at) example.com": ("email", "jane.doe (at) example.com"),
        "on 2024-10-12": None,
        "from 1999-2004": None,
        "order 7567553925670233": None,
        "ask @jane": None,
    }
    for text, wanted in repeated.items():
        text = f"{text} and then, " * 3
        ((based, added),) = find_spans(field, [text])
        assert based == []
        assert [(("email", "ip", "card", "phone")[s.kind], text[s.start : s.end]) for s in added] == ([wanted] * 3 if wanted else [])


def test_columns_and_odd_rows(spark):
    rows = corpus(9) + [(1000 + i, t, None, None, 0) for i, t in enumerate(ODD_TEXTS)]
    rows += [(2000 + i, t, None, None, 0) for i, (t, _, _) in enumerate(letters(random.Random(7))[:40])]
    docs = frame(spark, rows).withColumn("found", F.lit("x"))
    text = {r[0]: r[1] for r in rows}
    for r in docs.select("doc_id", personal_data(docs).alias("spans")).collect():
        based = [Span(["email", "ip", "card", "phone"].index(s.kind), s.start, s.end) for s in r.spans.base]
        assert based == pattern_spans(text[r.doc_id] or "")
        assert not {(s.start, s.end) for s in r.spans.base} & {(s.start, s.end) for s in r.spans.added}
    empty = frame(spark, [])
    assert empty.select(personal_data(empty)).collect() == []
