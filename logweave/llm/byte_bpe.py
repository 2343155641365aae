"""Byte-level BPE in linear time.

Merging the best pair again and again looks at a text many times over. But a token
sequence is the result of those merges exactly if every two neighbours are: if merging
the bytes of the two gives the same two tokens. So a piece of text is encoded from left
to right by the longest token that fits its neighbour, stepping back to a shorter one
where no continuation fits. Longest tokens come from an automaton over the vocabulary
(``pyahocorasick`` holds text, so each byte stands for the Latin-1 character of the same
number); whether two tokens fit is worked out once per pair and remembered.

Most pieces need no step back: the longest tokens, taken one after another, all fit. So
the new words of a text go through the automaton together, and only the pieces in which
two tokens don't fit are encoded one by one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

#: How texts are split before encoding; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a character that is surely not white space always begins a piece.
_SURE_SPLIT = re.compile(r" (?=\S)")
#: Bytes of words that a worker remembers the ids of before it starts afresh. With its
#: ids, a word takes some twenty times its own length.
REMEMBERED = 1 << 22
#: Pairs of tokens that it remembers.
REMEMBERED_PAIRS = 1 << 19
#: Pieces with steps back that it remembers: the same word comes with other punctuation.
REMEMBERED_PIECES = 1 << 17
#: Never part of UTF-8 text, so it can stand between pieces.
BORDER = 0xFF


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class _Fits(dict):
    """Whether two tokens fit, worked out when first asked for."""

    def __init__(self, work_out: Callable[[int, int], bool], n_tokens: int):
        self.work_out, self.n_tokens = work_out, n_tokens

    def __missing__(self, pair: int) -> bool:
        """``pair`` is ``left * n_tokens + right``."""
        self[pair] = found = self.work_out(*divmod(pair, self.n_tokens))
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary, whose ids are ranks (a lower rank merges
    earlier) and which holds every single byte."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        self.tokens = tokens
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.lengths = [len(token) for token in tokens]
        self.pieces = regex.compile(split).findall
        self.border = self.ranks[bytes([BORDER])]
        self.fits = _Fits(self._fit, len(tokens))
        self.growth: dict[int, tuple[list[int], list[int]] | None] = {}
        self.shorter: dict[int, int] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.stepped = lru_cache(REMEMBERED_PIECES)(self.encode_piece)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds tokens in bytes. Only encoding needs it."""
        found = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            if BORDER not in token or len(token) == 1:
                found.add_word(token.decode("latin-1"), i)
        found.make_automaton()
        return found

    def merged(self, piece: bytes, below: int) -> list[int]:
        """Merge the pair of lowest rank until none under ``below`` is left. For the
        bytes of a token, which are few."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[x] for x in parts]

    def grown(self, token: int) -> tuple[list[int], list[int]] | None:
        """The tokens that stand first, and those that stand last, one after another
        while merges build ``token``; None if merges never build it."""
        if token not in self.growth:
            text, found = self.tokens[token], None
            if len(text) == 1:
                found = [token], [token]
            elif len(halves := self.merged(text, token)) == 2:
                found = [*self.grown(halves[0])[0], token], [*self.grown(halves[1])[1], token]
            self.growth[token] = found
        return self.growth[token]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives those tokens. With -1 as
        ``left``: whether merges ever build the token ``right``.

        Merges come in order of rank, so both tokens grow independently until a pair
        across their border has a lower rank than the next step of either side."""
        if self.grown(right) is None or left < 0:
            return self.grown(right) is not None
        never = len(self.tokens)
        lasts, firsts = self.grown(left)[1], self.grown(right)[0]
        i = j = 0
        while True:
            next_last = lasts[i + 1] if i + 1 < len(lasts) else never
            next_first = firsts[j + 1] if j + 1 < len(firsts) else never
            across = self.ranks.get(self.tokens[lasts[i]] + self.tokens[firsts[j]], never)
            # Of equal ranks, the leftmost pair merges first.
            if across < next_last and across <= next_first and across < never:
                return False
            if next_last == next_first == never:
                return True
            if next_last <= next_first:
                i += 1
            else:
                j += 1

    def next_shorter(self, token: int) -> int:
        """The longest other token that ``token`` begins with, or -1."""
        found = self.shorter.get(token)
        if found is None:
            text = self.tokens[token]
            found = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), -1)
            self.shorter[token] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, fits, n_tokens = self.lengths, self.fits, len(self.tokens)
        longest = [-1] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # later matches from here are longer
        out: list[int] = []
        dead: set[int] = set()  # places from which nothing fits
        at, last, token = 0, -1, longest[0]
        while at < len(piece):
            while token >= 0:
                after = at + lengths[token]
                if after not in dead and fits[last * n_tokens + token]:
                    break
                token = self.next_shorter(token)
            if token >= 0:
                out.append(token)
                at, last, token = after, token, longest[after]
            else:
                dead.add(at)
                at -= lengths[last]
                token = self.next_shorter(out.pop())
                last = out[-1] if out else -1
        return out

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece ends among them."""
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        row = (bytes([BORDER]).join(pieces) + bytes([BORDER])).decode("latin-1")
        ids = np.array([token for _, token in self.automaton.iter_long(row)], np.int64)
        borders = np.flatnonzero(ids == self.border)
        starts = np.concatenate([[0], borders[:-1] + 1])
        # A piece that is a token is that token; in all others, neighbours have to fit.
        left = np.concatenate([[-1], ids[:-1]])
        left[starts] = -1
        single = borders - starts == 1
        asked = ids != self.border
        asked[starts[single]] = False
        pairs = (left * len(self.tokens) + ids)[asked]
        misfit = np.zeros(len(ids), bool)
        misfit[asked] = ~np.fromiter(map(self.fits.__getitem__, pairs.tolist()), bool, len(pairs))
        ends = borders - np.arange(len(borders))
        ids = ids.astype(np.int32)
        if not misfit.any():
            return ids[ids != self.border], ends
        parts, done = [], 0
        sizes = borders - starts
        for i in np.unique(np.searchsorted(borders, np.flatnonzero(misfit))).tolist():
            again = np.array(self.stepped(pieces[i]), np.int32)
            parts += [ids[done : starts[i]], again]
            done, sizes[i] = borders[i], len(again)
        ids = np.concatenate([*parts, ids[done:]])
        return ids[ids != self.border], np.cumsum(sizes)

    def _stretches(self, stretches: list[str]) -> list[bytes]:
        """The ids of each stretch of text, packed."""
        pieces = [self.pieces(x) for x in stretches]
        ids, ends = self.encode_pieces([x.encode() for x in chain.from_iterable(pieces)])
        ends = np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])] * ids.itemsize
        packed = ids.tobytes()
        return [packed[a:b] for a, b in pairwise(ends.tolist())]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, by stretches up to the next word: most are known."""
        known = self.known
        if self.known_bytes > REMEMBERED:
            known.clear()
            self.known_bytes = 0
        if len(self.fits) > REMEMBERED_PAIRS:
            self.fits.clear()
        first, *words = _SURE_SPLIT.split(text)
        new = list(set(words).difference(known))
        found = self._stretches([first, *[" " + word for word in new]])
        known.update(zip(new, found[1:], strict=True))
        self.known_bytes += sum(map(len, new))
        return np.frombuffer(found[0] + b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _on_worker(tokens: list[bytes], made: dict = {}) -> ByteBpe:
    """One encoder per worker and vocabulary."""
    key = hash((len(tokens), *tokens[-100:]))
    if key not in made:
        made[key] = ByteBpe(tokens)
    return made[key]


def _encoded(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += bpe.encode(text.as_py() or "").tobytes()
        ends.append(len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
    parts = [texts.is_valid().buffers()[1], pa.array(ends, pa.int32()).buffers()[1]]
    return pa.Array.from_buffers(pa.list_(pa.int32()), len(texts), parts, children=[values])


def _decoded(bpe: ByteBpe, ids: pa.Array) -> pa.Array:
    text, ends = bytearray(), [0]
    for row in ids:
        if row.is_valid:
            text += bpe.decode(row.values.to_numpy().tolist())
        ends.append(len(text))
    parts = [ids.is_valid().buffers()[1], pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(text)]
    return pa.Array.from_buffers(pa.binary(), len(ids), parts)


def encoder(spark: SparkSession, vocabulary: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to its token ids (``array<int>``; null for null).
    ``vocabulary`` is a ``.tiktoken`` file on the driver; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    tokens = _shipped(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(_on_worker(tokens.value), texts)

    # Else Spark encodes again wherever another function uses the ids.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, vocabulary: str | None = None) -> Callable[[Column], Column]:
    """A function from token ids to the bytes they stand for; null for null."""
    tokens = _shipped(spark, vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(_on_worker(tokens.value), ids)

    return decode


def round_trip(spark: SparkSession, vocabulary: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of its token ids (``ids``) and the bytes
    that these decode to (``decoded``), both null for null. One worker does both, so that
    the ids don't travel back to a second one."""
    tokens = _shipped(spark, vocabulary)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _on_worker(tokens.value)
        ids = _encoded(bpe, texts)
        return pa.StructArray.from_arrays([ids, _decoded(bpe, ids)], ["ids", "decoded"])

    return both.asNondeterministic()


def _shipped(spark: SparkSession, vocabulary: str | None):
    """The vocabulary, read once on the driver; under 1 MB for 50,000 tokens."""
    return spark.sparkContext.broadcast(read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def encode_texts(docs: DataFrame, text_col: str = "text", out_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the token ids of its texts instead of the texts. A null text has
    null ids, an empty one none. Other columns pass unchanged."""
    ids = encoder(docs.sparkSession, vocabulary)(F.col(text_col)).alias(out_col)
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, out_col)], ids)


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: tokens, and digests of the ids and of the bytes they decode to."""
    text = F.coalesce("text", F.lit(""))
    found = read_table(spark, tables_dir, "documents").select("doc_id", round_trip(spark)(text).alias("found"))
    return found.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
