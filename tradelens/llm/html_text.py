"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block of text (paragraph, heading, list item, cell). An
article shows up as a surge: over a sliding window of lines the text is dense, and little of it
is link text. The extractor sums text lengths over the windows, finds where the sums surge and
where they dive again, and keeps every line between, short ones included.

Elements that never hold article text (menus, footers, asides, forms, scripts, and elements
named as advertising, comments, notices and the like) are stripped with the markup. Where ``article``
or ``main`` elements hold most of a page's text, their lines weigh more, so that short ones count too, and
other lines don't begin or end the article. Where they hold less, as a teaser beside the
body does, they count like any other element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.bpe import text_batches
from tradelens.plans.tables import read_table

# Elements whose content is data, not text; each ends at its own end tag only.
RAW = frozenset(["script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"])
# Elements that hold no article text wherever they stand.
APART = frozenset(["nav", "aside", "form", "footer", "menu", "dialog", "button", "select", "head"])
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
# Elements that are part of a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Names, as in a class, id or role, of things beside the article.
APART_NAMES = (
    "ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|"
    "masthead|menu|modal|navbar|navigation|nav|newsletter|notices?|popup|promo|promotion|related|replies|respond|share|"
    "sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget|complementary|contentinfo|search|alert"
)
NAMED_APART = re.compile(rf"(?!(?:.*[-_])?(?:has|no|with|without)[-_])(?:(?:{APART_NAMES})(?:[-_].*)?|.*[-_](?:{APART_NAMES}))", re.IGNORECASE)
NAMED_APART_EXACTLY = re.compile(APART_NAMES, re.IGNORECASE)
NAMED_HEADER = re.compile(r"(?:site|page|main|top)?[-_]?header", re.IGNORECASE)
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-zA-Z][^>]*>", re.DOTALL
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(
    r"(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.IGNORECASE
)

WINDOW_LINES = 3
SURGE_CHARS = 80
FULL_LINE_CHARS = 20
# What a line weighs at least in an element that marks the article: any window of them is dense.
MARKED_LINE_CHARS = -(-SURGE_CHARS // WINDOW_LINES)
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")


class Line:
    """One block of text: its parts, how much of it is link text, whether an article element holds it, and whether
    it is a heading."""

    __slots__ = ("parts", "link_chars", "marked", "heading")

    def __init__(self, marked: bool, heading: bool = False):
        self.parts: list[str] = []
        self.link_chars = 0
        self.marked = marked
        self.heading = heading


def _is_apart(name: str, attributes: str, in_article: bool) -> bool:
    if name in APART or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    names = [n for found in NAMES.findall(attributes) for n in "".join(found).split()]
    # An article's own names often list its topics, so only a bare name counts there.
    pattern = NAMED_APART_EXACTLY if name == "article" else NAMED_APART
    return (
        any(pattern.fullmatch(n) for n in names)
        or (not in_article and any(NAMED_HEADER.fullmatch(n) for n in names))
        or bool(HIDDEN.search(attributes))
    )


def text_lines(page: str) -> list[Line]:
    """The page's blocks of text in order, without markup and elements that stand apart."""
    lines = [Line(False)]
    open_: list[tuple[str, str]] = []
    names: Counter[str] = Counter()  # of open elements
    kinds: Counter[str] = Counter()  # of open elements: apart, link or article
    at = 0

    def add(text: str) -> None:
        if text and not kinds["apart"]:
            lines[-1].parts.append(text)
            if kinds["link"]:
                lines[-1].link_chars += len(text.strip())

    # Behind the last end of a tag nothing can be one, however many begin.
    end_of_tags = page.rfind(">") + 1
    while tag := TAG.search(page, at, end_of_tags):
        add(page[at : tag.start()])
        at = len(page) if tag[0].startswith("<!--") and not tag[0].endswith("-->") else tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            while names[name]:
                closed, kind = open_.pop()
                names[closed] -= 1
                kinds[kind] -= 1
                if closed == name:
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        elif name == "br":
            add(" ")
        elif name not in VOID:
            if name == "body":  # ends a head that was left open
                open_.clear(), names.clear(), kinds.clear()
            kind = "link" if name == "a" else "article" if name in ("article", "main") else ""
            if _is_apart(name, tag[3], kinds["article"] > 0):
                kind = "apart"
            open_.append((name, kind))
            names[name] += 1
            kinds[kind] += 1
        if name not in INLINE:
            lines.append(Line(kinds["article"] > 0, heading=not tag[1] and name in HEADINGS))
    add(page[at:])
    return lines


def main_text(page: str) -> str:
    """The blocks of the article, white space in each made single spaces, joined by blank lines."""
    blocks = [(" ".join(html.unescape("".join(line.parts)).split()), line) for line in text_lines(page)]
    blocks = [(text, line) for text, line in blocks if text]
    # Link text counts against a line, so lists of links never look dense.
    weight = [max(0, len(text) - 2 * line.link_chars) for text, line in blocks]
    if 2 * sum(w for w, (_, line) in zip(weight, blocks) if line.marked) > sum(weight):
        weight = [max(w, MARKED_LINE_CHARS) if line.marked else 0 for w, (_, line) in zip(weight, blocks)]
    if not any(weight):
        return ""
    sums = np.convolve(weight, np.ones(WINDOW_LINES))[WINDOW_LINES - 1 :]
    dense = np.flatnonzero(sums >= min(SURGE_CHARS, sums.max()))
    end = min(dense[-1] + WINDOW_LINES, len(blocks))
    # Headings before the surge belong to it; scraps after its last full line or sentence do not.
    first = next(i for i in range(dense[0], end) if weight[i])
    while first and blocks[first - 1][1].heading and weight[first - 1]:
        first -= 1
    full = min(FULL_LINE_CHARS, max(weight))
    last = max(i for i in range(first, end) if weight[i] >= full or (weight[i] and blocks[i][0].endswith(SENTENCE_ENDS)))
    return "\n\n".join(text for text, _ in blocks[first : last + 1])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text``, in place of the page.

    Pages without any text, and NULL pages, get an empty text. Repeated rows each keep their row;
    an existing column ``text`` is replaced, and column names must be unique.
    """
    kept = [f for f in pages.schema if f.name not in (html_col, "text")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, html_col):
            columns = [*(batch[f.name] for f in kept), pa.array(map(main_text, texts), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``, and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
