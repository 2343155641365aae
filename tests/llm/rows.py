"""Small corpora that the tests build. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "é à \U0001f600 ß x",
    "A b\n\n\nA b\na B ",
    "no spaces " + "x" * 5000,
    "same words again " * 400,
    "\ttabs\x0band\x0cfeeds\r\n",
]


def corpus(seed: int = 0, rows: int = 120) -> list[tuple]:
    """Random texts over a few words, a third of them copies of one text, with odd
    texts among them; every column but the id has nulls."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "Ünder", "a"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(30)]
    hot = "\n".join(rng.sample(lines, 4))
    out = []
    for i in range(rows):
        kind = rng.random()
        text = hot if kind < 0.33 else ODD_TEXTS[i % len(ODD_TEXTS)] if kind < 0.45 else "\n".join(rng.choices(lines, k=rng.randint(1, 6)))
        source = None if rng.random() < 0.1 else "hot" if rng.random() < 0.4 else rng.choice(["a", "B", "é", ""])
        out.append((i * 7 % rows, text, rng.choice(["en", "de", None]), source, None if text is None else len(text)))
    return out


def frame(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)
