"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find what is written in full: addresses with a domain, phone numbers with a
country code. People also write the same number without its code further down, or an
address without its "@". Some write no full form at all. Such mentions are hard to tell
from other numbers by themselves, but easier the more often a document repeats them, and
easy once the full form stands in it.

The field has a node for every stretch of a text that could be personal data (anything
with digits or an address sign; all other words are certain not to be). Its label depends
on the stretch and the words around it, on the label of the stretch before it, and --
over any distance -- on the labels of the stretches that repeat it or resemble it. These
skip links make the graph loopy, so labels come from loopy message passing, run for all
texts of a batch together as whole-array operations.

The weights are learned from the corpus: pattern matches are the examples, shown both as
they are and in the shorter forms in which they may be written. Whatever the field adds never
touches a span that a pattern found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.line_dedup import WHITE_SPACE
from logweave.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents with personal data whose pattern matches train the field, at most.
TRAINING_DOCUMENTS = 2000
#: Longer documents don't train the field (code points).
TRAINING_CHARS = 20_000
#: How sure the field must be of a span it adds.
CERTAINTY = 0.9
ROUNDS = 10

#: What may stand before an address sign, and the domain after it.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails at its first digit fails at the others too.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_PLAIN_SIGN = re.compile("@")
#: The address sign, also as a word in brackets.
_SIGN = re.compile(r"@|\x20?[\[(][Aa][Tt][\])]\x20?")
#: Digits with the signs that numbers are grouped by.
_NUMBER = re.compile(r"\+?\(?[0-9][0-9().\x20-]*[0-9]")
_SPACES = re.compile(r"[\x20\x09-\x0D]")
#: A date, with the hour that may follow, or two years.
_DATE = re.compile(
    r"(?:1[0-9]|20)[0-9]{2}[-.\x20](?:(?:1[0-9]|20)[0-9]{2}|[01]?[0-9][-.\x20][0-3]?[0-9](?:\x20[0-9]{1,2})?)"
    r"|[0-3]?[0-9][-.\x20][01]?[0-9][-.\x20](?:1[0-9]|20)[0-9]{2}(?:\x20[0-9]{1,2})?"
)
#: How the field sees a number: in full, without its sign and country code, or without any
#: code.
FULL, NATIONAL, BARE = range(3)
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _addresses(text: str, signs: re.Pattern) -> Iterator[tuple[int, int, int]]:
    """Start, sign and end of every address with a domain, from left to right. Each is found
    from its sign outward, so that time grows with the length of the text alone."""
    end = sign_before = 0
    for sign in signs.finditer(text):
        since = max(end, sign_before)
        sign_before = sign.end()
        if sign.start() < since:
            continue
        start = since + len(text[since : sign.start()].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, sign.end()) if start < sign.start() else None
        if domain:
            end = domain.end()
            yield start, sign.start(), end


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place. Kinds may overlap."""
    out = []
    if "@" in text:
        out += [Span(0, start, end) for start, _, end in _addresses(text, _PLAIN_SIGN)]
    if _DIGITS.search(text):
        out += [Span(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = "".join(_DIGITS.findall(m[0]))
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append(Span(2, *m.span()))
        if "+" in text:
            out += [Span(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return out


class Stretch(NamedTuple):
    """A node of the field: where it stands, its known label (0 for none, -1 for open), its
    features, and the keys that it shares with stretches that repeat or resemble it."""

    start: int
    end: int
    label: int
    features: list[str]
    keys: list[str]


def _describe(text: str, start: int, end: int, form: int) -> tuple[list[str], list[str]]:
    """Features and keys of a stretch, as it would be in a shorter ``form``."""
    if form != FULL and not _IP.fullmatch(text, start, end):
        groups = [m.start() for m in _DIGITS.finditer(text, start, end)]
        if form == BARE:
            n_digits = 0
            for group in reversed(list(_DIGITS.finditer(text, start, end))):
                n_digits += len(group[0])
                if n_digits >= 7:
                    start = group.start()
                    break
        elif text[start] == "+" and len(groups) > 1:
            start = groups[1]
    found = text[start:end]
    before = [f"after {w.lower()}" for w in _WORD.findall(text[max(0, start - 24) : start])[-1:]]
    sign = _SIGN.search(found)
    if sign:
        whole = next(_addresses(found, _SIGN), None)
        shape = "address" if whole and whole[::2] == (0, len(found)) else "part of an address"
        name = found[: sign.start()].lower().strip("(<\"'")
        return [shape, *before], [f"name {name}"] if len(name) > 2 else []
    groups = _DIGITS.findall(found)
    digits = "".join(groups)
    features = ["always", f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}", f"dots {min(found.count('.'), 4)}", *before]
    if form == FULL and "+" in found:
        features.append("has +")
    # The same number with or without codes ends in the same seven digits.
    return features, [f"ends {digits[-7:]}"] if len(digits) >= 7 else []


def _signed(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with a domain, and other words with an address sign."""
    whole = {sign: (start, end) for start, sign, end in _addresses(text, _SIGN)}
    done = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < done:
            continue
        start, end = whole.get(sign.start(), (-1, -1))
        if start < 0:
            start = max(done, *(text.rfind(c, done, sign.start()) + 1 for c in WHITE_SPACE))
            after = _SPACES.search(text, sign.end())
            end = after.start() if after else len(text)
        done = end
        yield start, end


def stretches(text: str, spans: list[Span], form: int = FULL) -> list[Stretch]:
    """The nodes of a text: spans that patterns found, and open stretches between them.
    A date, and a number as long as a card's that fails its check, are known to be none
    unless they resemble a match."""
    taken = sorted((s.start, s.end, s.kind + 1) for s in spans)
    nodes, end = [], 0
    for start, stop, label in taken:
        if start >= end:
            nodes.append((start, stop, label))
            end = stop
    for found in (_signed(text), (m.span() for m in _NUMBER.finditer(text))):
        starts, ends = [n[0] for n in nodes], [n[1] for n in nodes]
        for start, stop in found:
            before = bisect_left(starts, stop) - 1
            if before < 0 or ends[before] <= start:
                nodes.append((start, stop, -1))
        nodes.sort()
    found = [Stretch(start, stop, label, *_describe(text, start, stop, form)) for start, stop, label in sorted(nodes)]
    full = {key for n in found if n.label > 0 for key in n.keys}
    other = lambda x: _DATE.fullmatch(x) or 16 <= sum(map(str.isdigit, x)) <= 19
    return [n._replace(label=0) if n.label < 0 and full.isdisjoint(n.keys) and other(text[n.start : n.end]) else n for n in found]


class Field(NamedTuple):
    """Weights: a row of label scores per feature, and scores for pairs of labels of
    neighbours (``chain``) and of stretches that share a key (``skip``)."""

    features: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    def unary(self, nodes: list[Stretch]) -> np.ndarray:
        none = np.zeros(len(KINDS) + 1)
        return np.array([sum((self.features.get(f, none) for f in n.features), none) for n in nodes]).reshape(len(nodes), len(none))


def _edges(docs: list[list[Stretch]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes, numbered through all documents, and whether a pair is a skip link.
    Each stretch is linked to the last one before it that has the same key, so a number
    repeated n times adds n links. Neighbours that repeat each other have a skip link only."""
    pairs, skips, offset = [], [], 0
    for nodes in docs:
        last: dict[str, int] = {}
        for i, node in enumerate(nodes, offset):
            before = nodes[i - offset - 1]
            if i > offset and node.start - before.end < 80 and set(node.keys).isdisjoint(before.keys):
                pairs.append((i - 1, i))
                skips.append(False)
            for key in node.keys:
                if key in last:
                    pairs.append((last[key], i))
                    skips.append(True)
                last[key] = i
        offset += len(nodes)
    return np.array(pairs, np.int64).reshape(-1, 2), np.array(skips, bool)


def label_probabilities(field: Field, docs: list[list[Stretch]]) -> np.ndarray:
    """The marginal probability of every label (0: none) of every node of all documents.

    A message says how likely each label of its target is as far as its source knows.
    All messages are renewed together ``ROUNDS`` times, each from the other messages that
    reach its source, and averaged with the last ones so that loops settle."""
    nodes = [n for doc in docs for n in doc]
    score = field.unary(nodes)
    for i, node in enumerate(nodes):
        if node.label >= 0:  # known: no other label is possible
            score[i] = -30.0
            score[i, node.label] = 0.0
    pairs, skips = _edges(docs)
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    weight = np.where(np.concatenate([skips, skips])[:, None, None], field.skip, field.chain)
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), score.shape[1]))
    for _ in range(ROUNDS if len(source) else 0):
        belief = score.copy()
        np.add.at(belief, target, messages)
        sent = (belief[source] - messages[back])[:, :, None] + weight
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.mean(axis=1, keepdims=True))
    np.add.at(score, target, messages)
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def train(texts: list[str]) -> Field:
    """Learn the weights from texts in which patterns find personal data.

    Feature weights are those of a logistic regression over all stretches, each seen in full
    and in the shorter forms. Pair weights are log ratios of how often two labels meet
    on a link to how often they would by chance."""
    examples, labels, docs = [], [], []
    for text in texts:
        spans = pattern_spans(text)
        full = {key for n in stretches(text, spans) if n.label > 0 for key in n.keys}
        for form in (FULL, NATIONAL, BARE):
            # What resembles a match may be a mention of it: no example of either.
            nodes = [n._replace(label=max(n.label, 0)) for n in stretches(text, spans, form) if n.label > 0 or full.isdisjoint(n.keys)]
            examples += [n.features for n in nodes]
            labels += [n.label for n in nodes]
        docs.append(nodes)
    n_labels = len(KINDS) + 1
    count: dict[str, int] = defaultdict(int)
    for features in examples:
        for f in features:
            count[f] += 1
    place = {f: i for i, f in enumerate(sorted(f for f, n in count.items() if n >= 5))}
    rows = np.repeat(np.arange(len(examples)), [sum(f in place for f in x) for x in examples])
    columns = np.array([place[f] for x in examples for f in x if f in place], np.int64)
    truth = np.eye(n_labels)[np.array(labels, np.int64)].reshape(-1, n_labels)
    weights = np.zeros((len(place), n_labels))
    speed = np.full_like(weights, 1e-8)
    for _ in range(200 if examples else 0):
        score = np.zeros_like(truth)
        np.add.at(score, rows, weights[columns])
        score = np.exp(score - score.max(axis=1, keepdims=True))
        slope = 1e-3 * weights
        np.add.at(slope, columns, ((score / score.sum(axis=1, keepdims=True) - truth) / len(truth))[rows])
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)

    def pair_weights(pairs: np.ndarray) -> np.ndarray:
        known = np.array([n.label for doc in docs for n in doc], np.int64)
        met = np.full((n_labels, n_labels), 0.5)
        np.add.at(met, tuple(known[pairs].T), 1)
        met = met + met.T
        chance = np.outer(met.sum(axis=1), met.sum(axis=0)) / met.sum()
        return np.log(met / chance)

    pairs, skips = _edges(docs)
    # Matches teach how strongly a kind repeats itself; what resembles it is rarely another.
    skip = np.where(np.eye(n_labels, dtype=bool), np.maximum(pair_weights(pairs[skips]), 3.0), -3.0)
    return Field({f: weights[i] for f, i in place.items()}, np.clip(pair_weights(pairs[~skips]), -2, 2), skip)


def find_spans(field: Field, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns and those that the field adds.

    The field must be sure of an added span, which has at least seven digits or a name of
    three letters. Spans that repeat or resemble each other make it surer, and a full form
    in the text surest, but none is needed."""
    based = [pattern_spans(t) for t in texts]
    nodes = [stretches(t, spans) for t, spans in zip(texts, based, strict=True)]
    chances = label_probabilities(field, nodes)
    out, i = [], 0
    for spans, doc in zip(based, nodes, strict=True):
        added = []
        for node in doc:
            label = int(chances[i].argmax())
            if node.label < 0 and label and chances[i, label] >= CERTAINTY and node.keys:
                added.append(Span(label - 1, node.start, node.end))
            i += 1
        out.append((spans, added))
    return out


def _training_texts(docs: DataFrame, text_col: str) -> list[str]:
    """Different texts with an address or a long number, the first ones in a random order
    that is the same on every run. The place of the last one is found first, so that only
    the texts up to it leave their tasks, however many there are."""
    text = F.col(text_col)
    likely = docs.where(text.rlike(r"[A-Za-z0-9]@[A-Za-z0-9]|\+[0-9]|[0-9]{4}") & (F.length(text) <= TRAINING_CHARS))
    likely = likely.select(text.alias("text"), F.xxhash64(text).alias("order"))
    last = likely.select("order").distinct().orderBy("order").limit(TRAINING_DOCUMENTS).agg(F.max("order")).first()[0]
    first = likely.where(F.col("order") <= last).dropDuplicates(["order"]).collect() if last is not None else []
    return [r.text for r in sorted(first, key=lambda r: r.order)]


def personal_data(docs: DataFrame, text_col: str = "text", field: Field | None = None) -> Column:
    """A column of ``docs`` with two arrays of (``kind``, ``start``, ``end``): ``base``, what
    the patterns find, and ``added``, what the field adds. Places count code points from 0
    and ``end`` is exclusive. Null and empty texts have none, equal texts have the same, and
    texts of any length are searched whole. Without a ``field``, one is trained on at most
    ``TRAINING_DOCUMENTS`` texts of ``docs`` with up to ``TRAINING_CHARS`` characters."""
    field = field or train(_training_texts(docs, text_col))
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<base:{span},added:{span}>")
    def find(texts: pa.Array) -> pa.Array:
        plain = [t or "" for t in texts.to_pylist()]
        rows = [{"base": _named(b), "added": _named(a)} for b, a in find_spans(field, plain)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("base", kind), ("added", kind)]))

    return find(F.col(text_col))


def _named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: matches of each pattern, their digest, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(docs).alias("found"))
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.array_sort(F.transform(F.concat("found.base", "found.added"), lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("found.base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(written(F.col("found.base")), 256).alias("base_sha256"), written(ranked).alias("spans"))
