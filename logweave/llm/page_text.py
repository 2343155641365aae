"""Main text of web pages, with the help of each host's other pages.

Markup settles most of a page: what stands in an article is its text, and what stands in
menus, footers, adverts, forms or comments is not. Text outside both is open. A site
repeats its own boilerplate, so open text is judged by a suffix array of the host: the
token streams of all its pages are laid end to end, suffixes that begin with the same run
of tokens stand side by side, and a run that several different pages have is boilerplate. The open
tokens that such runs cover are removed and the unique ones stay.

The suffix array of a host with very many pages is itself distributed. Only the first
``RUN`` tokens of a suffix matter, so each suffix is represented by their hash; sorting and
grouping by host and hash puts the same neighbours side by side on any number of machines.
Tasks count the pages of a run before they pass it on, so a run that a third of all pages
share costs no more than any other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.staging import staged
from logweave.sources.tables import read_table

#: Tokens in a run, and different pages of a host that must share it.
RUN, PAGES = 8, 3

#: Elements whose content is not text.
HIDDEN = "script style noscript template iframe object svg canvas title select datalist audio video".split()
#: Elements that hold parts of a page other than its text.
CHROME = set("nav header footer aside menu dialog button".split())
MAIN = {"article", "main"}
#: Words in a class, id or role that mark such parts as well, unless they hold an article:
#: "has-sidebar" may stand on the element around everything.
CHROME_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted
    related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Elements that don't end a block of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of their kind begins.
SELF_ENDING = set("p li dt dd tr td th option".split())

#: What follows a tag's name. A quote that isn't closed is an ordinary sign.
_REST = r"(?![^\s/>])(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(HIDDEN) + r")" + _REST + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)(" + _REST + r")>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

ARTICLE, OPEN, OTHER = 0, 1, 2


class _Part:
    """Where a text stands. A form, or a part that only its class marks as something else,
    lies in the part ``around`` it, and is of the same kind once it turns out to hold an
    article."""

    def __init__(self, own: int, tag: str = "", around: _Part | None = None) -> None:
        self.own, self.tag, self.around, self.holds_article = own, tag, around, False
        self.unmarked: _Part = around.unmarked if around else self

    def lift_marks(self) -> None:
        part = self
        while part.around and not part.holds_article:
            part.holds_article = True
            part = part.around

    @property
    def kind(self) -> int:
        part = self
        while part.around and part.holds_article:
            part = part.around
        return part.own


def _is_marked(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return any(x in CHROME_WORDS for x in re.split(r"[^a-z0-9]+", names)) if names else False


def page_blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with its kind: in an article, open, or
    in another part of the page.

    An article in another one is a comment or a related text, so it lifts no mark. One that
    its own class marks counts if the page has no other."""
    out: list[tuple[_Part, str]] = []
    text: list[str] = []
    inside: list[tuple[str, _Part]] = [("", _Part(OPEN))]
    has_article, marked_articles = False, []

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((inside[-1][1], joined))
        text.clear()

    # A tag that the page ends in is none; browsers drop it too.
    last = page.rfind(">") + 1
    page = page[:last] + re.split("<[A-Za-z/]", page[last:], maxsplit=1)[0]
    at = 0
    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            end_block()
        if tag in VOID or m[4].endswith("/"):
            continue
        if m[2]:
            depth = next((i for i in range(len(inside) - 1, 0, -1) if inside[i][0] == tag), 0)
            # An unclosed element ends with the one around it, but never takes an article along.
            if depth and (tag not in INLINE or all(x in INLINE for x, _ in inside[depth:])):
                if tag in INLINE and inside[depth][1] is not inside[-1][1]:
                    end_block()
                del inside[depth:]
            continue
        if tag in SELF_ENDING and inside[-1][0] == tag:
            inside.pop()
        part = inside[-1][1]
        usual = part.unmarked
        if usual.own == OTHER or (tag == "header" and usual.own == ARTICLE):  # an article's own heading
            pass
        elif tag in CHROME:
            part = _Part(OTHER, tag)
        elif tag == "form":  # some sites put one around the whole page
            part = _Part(OTHER, tag, part)
        elif tag != "main" and _is_marked(tag, m[4]):
            if tag in INLINE:
                end_block()
            if tag == "article" and part is usual and usual.tag != "article":
                part = _Part(OTHER, tag, _Part(ARTICLE, tag))
                marked_articles.append(part)
            else:
                part = _Part(OTHER, tag, part)
        elif tag in MAIN and usual.tag != "article":
            part.lift_marks()
            part = _Part(ARTICLE, tag)
            has_article |= tag == "article"
        inside.append((tag, part))
    text.append(page[at:])
    end_block()
    if not has_article:
        for part in marked_articles:
            part.lift_marks()
    return [(part.kind, block) for part, block in out]


def _parsed(pages: pa.Array) -> pa.Array:
    """Per page: its text as far as markup settles it, and the hashes of the runs of tokens
    of its other parts. A page with an article has no open text that counts."""
    texts, runs, open_ = [], [], []
    for page in pages.to_pylist():
        blocks = page_blocks(page or "")
        if any(kind == ARTICLE for kind, _ in blocks):
            blocks = [(OTHER if kind == OPEN else kind, text) for kind, text in blocks]
        doubt = any(kind == OPEN for kind, _ in blocks)
        texts.append(None if doubt else " ".join(text for kind, text in blocks if kind == ARTICLE))
        open_.append([text for kind, text in blocks if kind == OPEN] if doubt else None)
        runs.append(" ".join(text for kind, text in blocks if kind != ARTICLE))
    hashes = [np.unique(h).view(np.int64) for h in _run_hashes(runs)]
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(open_, pa.list_(pa.string())), pa.array(hashes, pa.list_(pa.int64()))], ["text", "open", "runs"]
    )


def _run_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hash of the run that begins at each token, as far as there is one."""
    out = []
    for block in words.blocks(pa.array(texts, pa.string()), fold_case=True):
        hashes, _ = block.runs(RUN)
        out += [hashes[a : max(a, b - RUN + 1)] for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
    return out


def _unique_text(blocks: list[str], repeated: list[int]) -> str:
    """The tokens of open blocks that no repeated run covers. Runs may span blocks."""
    tokens = " ".join(blocks).split(" ")
    (hashes,) = _run_hashes([" ".join(blocks)])
    covered = np.zeros(len(tokens) + RUN, bool)
    for i in np.flatnonzero(np.isin(hashes.view(np.int64), np.array(repeated, np.int64))):
        covered[i : i + RUN] = True
    return " ".join(t for t, gone in zip(tokens, covered, strict=False) if not gone)


def _resolved(blocks: pa.Array, repeated: pa.Array) -> pa.Array:
    pairs = zip(blocks.to_pylist(), repeated.to_pylist(), strict=True)
    return pa.array([None if b is None else _unique_text(b, r or []) for b, r in pairs], pa.string())


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text``, the main text of every row of ``pages``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space in page order. A page with an ``article`` or ``main``
    element has the text in it, without the parts that are marked as something else. On
    other pages, open text stays unless at least ``PAGES`` different pages of the host share
    runs of ``RUN`` tokens that cover it. A null or empty page has an empty text.

    A page without a readable host belongs to the host "". Copies of a page, equal in
    their article or else in their open text, count as one page of their host. An empty table gives no rows."""
    parse: Callable[[str], Column] = F.arrow_udf(_parsed, "struct<text:string,open:array<string>,runs:array<bigint>>")
    resolve = F.arrow_udf(_resolved, "string")
    host = F.lower(F.coalesce(F.regexp_extract(url_col, _HOST, 1), F.lit("")))
    # Copies of a page have the same text of their own; a page without any is known by the rest.
    own_text = F.coalesce("p.text", F.array_join("p.open", " "))
    content = F.when(own_text != "", F.xxhash64(own_text)).otherwise(F.xxhash64("p.runs")).alias("content")
    parsed = staged(
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), parse(html_col).alias("p")).select("id", "url", "host", "p.*", content),
        "page-parts",
    )
    suffixes = parsed.select("host", "content", F.explode("runs").alias("run"))
    shared = suffixes.groupBy("host", "run", "content").agg(F.lit(1).alias("one")).groupBy("host", "run").agg(F.count("one").alias("pages"))
    shared = staged(shared.where(F.col("pages") >= PAGES).select("host", "run"), "page-boilerplate")
    doubtful = parsed.where("open IS NOT NULL")
    covered = (
        doubtful.select("host", "id", F.explode("runs").alias("run"))
        .join(shared, ["host", "run"])
        .groupBy("host", "id")
        .agg(F.collect_set("run").alias("repeated"))
    )
    judged = doubtful.alias("d").join(
        covered.alias("c"), (F.col("d.host") == F.col("c.host")) & F.col("d.id").eqNullSafe(F.col("c.id")), "left"
    )
    settled = parsed.where("open IS NULL").select("id", "url", "text")
    return settled.union(judged.select("d.id", "d.url", resolve("open", "repeated").alias("text")))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = main_text(read_table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
