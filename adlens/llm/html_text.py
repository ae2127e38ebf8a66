"""Main text of web pages, by a consensus of each host's pages.

Every page nominates the element that holds its article. Pages of a site
share a few templates, so the nominations of a host are added up by the path of
tags and classes that leads to the element, with numbers left out. Of the paths
that hold most of a page's text, the one with the most text behind it on the
host wins, and the page is read from there; a page without such a path keeps
its own nomination.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.url_filter import url_host

# Scripts and styles run to the end of the page if they are not closed. The other elements without article text are
# skipped only from an opening tag to its own closing tag, with one level of the same element inside. A quote opens a
# value only right after "="; anywhere else in a tag it is a character like any other.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<(noscript|template|svg|iframe|textarea|title|select|button|object)\b(?![^>]*/>)[^>]*+>
        [^<]*+(?:(?:<(?!/?\2\b)|<\2\b[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*+>)[^<]*+)*+</\2\s*+>
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |</?[a-z][^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
CONTAINERS = set("article body center div main section table tbody td tr html".split())
# Opening one of these ends an open element of the same set, up to the element that may hold both.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Never part of an article, by tag and by class, ID or role: a name counts if it consists of side words and,
# beside them, words of layout, joined or not, so "cookie-notice" and "commentlist" count, but not "related-work".
SIDE_TAGS = {"nav", "menu", "footer", "aside", "form", "dialog"}
SIDE_WORDS = set("""ad ads adsbygoogle adsense advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup
    promo promoted promotion related reply replies search share sharedaddy sharing sidebar signup social sponsor sponsored
    subscribe toolbar""".split())
LAYOUT_WORDS = set("""area bar block bottom box button buttons column container form global info inner item items jp law left
    link links list primary right secondary site slot thread top unit widget wp wrap wrapper""".split())
# Words of layout that also name the article's own parts: "post-comments" stands beside it, "post-header" holds its title.
ARTICLE_WORDS = set("article articles content main page post posts section".split())
HEADER_WORDS = {"header", "masthead", "topbar"}
# An element takes over from its parent if it holds this share of the parent's text, and all of its prose.
SHARE = 0.6
# Text in these is prose, and so is any other block of so many words.
PROSE_TAGS = {"h1", "p", "blockquote", "pre"}
PROSE_WORDS = 8


def name_patterns(side: set[str], layout: set[str]) -> tuple[re.Pattern, re.Pattern]:
    """Patterns for names with a part made of `side` words and words of `layout`, and for those with any other part."""
    beside, sides, both = ("|".join(sorted(words, reverse=True)) for words in (layout, side, side | layout))
    whole = "(?<![a-z])(?:{})(?![a-z])"
    return re.compile(whole.format(f"(?:{beside})*(?:{sides})(?:{both})*")), re.compile(f"(?<![a-z])(?!(?:{both})+(?![a-z]))[a-z]")


SIDE_NAMES = name_patterns(SIDE_WORDS, LAYOUT_WORDS | ARTICLE_WORDS)
HEADER_NAMES = name_patterns(HEADER_WORDS, LAYOUT_WORDS)


def is_named(name: str, patterns: tuple[re.Pattern, re.Pattern]) -> bool:
    some, other = patterns
    return bool(some.search(name)) and not other.search(name)


class Page:
    """The block elements of a page and the text blocks directly inside them."""

    def __init__(self, source: str):
        self.parent, self.tag, self.path, self.side = [-1], ["html"], ["html"], [False]
        # The class, ID or role that marks an element as standing beside the article.
        self.mark = [""]
        self.blocks: list[tuple[int, str]] = []
        self._read(source)
        self._judge()

    def _read(self, source: str) -> None:
        stack, buffer, at = [0], [], 0

        def flush() -> None:
            text = " ".join(html.unescape("".join(buffer)).split())
            if text:
                self.blocks.append((stack[-1], text))
            buffer.clear()

        for token in TOKEN.finditer(source):
            buffer.append(source[at:token.start()])
            at = token.end()
            tag = (token[4] or "").lower()
            if tag == "br":
                buffer.append(" ")
            if tag not in BLOCK_TAGS:
                continue
            flush()
            if token[3]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[depth]] == tag:
                        del stack[depth:]
                        break
                continue
            if self.tag[stack[-1]] == "p":
                stack.pop()
            ended, within = CLOSED_BY.get(tag, ((), ()))
            for depth in range(len(stack) - 1, 0, -1) if ended else ():
                if self.tag[stack[depth]] in within:
                    break
                if self.tag[stack[depth]] in ended:
                    del stack[depth:]
                    break
            if tag in ("html", "hr"):
                continue
            self._open(tag, token[5] or "", stack)
        buffer.append(source[at:])
        flush()

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        classes = CLASS.search(attributes) if attributes else None
        step = tag + ("." + re.sub(r"\d+", "", ".".join((classes[1] or classes[2] or classes[3] or "").split())) if classes else "")
        inside = any(self.tag[i] in ("article", "main") for i in stack)
        # IDs of headings, and of sections inside the article, are made from their titles.
        titled = tag in HEADINGS or inside and tag == "section"
        names = [name for m in NAMED.finditer(attributes) if not (titled and m[1].lower() == "id")
                 for name in (m[2] or m[3] or m[4] or "").lower().split()] if attributes else []
        wrapper = tag in ("body", "article", "main")
        marks = (name for name in names if is_named(name, SIDE_NAMES) or not inside and is_named(name, HEADER_NAMES))
        self.mark.append("" if wrapper else next(marks, ""))
        self.parent.append(stack[-1])
        self.tag.append(tag)
        self.path.append(f"{self.path[stack[-1]]}/{step}")
        self.side.append(tag in SIDE_TAGS or not inside and tag == "header")
        stack.append(len(self.tag) - 1)

    def _judge(self) -> None:
        """Settle which elements stand beside the article, and how much text each of the others holds."""
        n = len(self.tag)
        holds, size = [t in ("article", "main") for t in self.tag], [0] * n
        for i, text in self.blocks:
            size[i] += len(text)
        for i in range(n - 1, 0, -1):
            holds[self.parent[i]] |= holds[i]
            size[self.parent[i]] += size[i]
        for i in range(1, n):
            # A wrapper around the article is no side element, whatever it is called; nor is a form around the page.
            own = self.side[i] and not holds[i] and not (self.tag[i] == "form" and size[i] > SHARE * size[0])
            self.side[i] = own or self.side[self.parent[i]]
            self.mark[i] = "" if holds[i] else self.mark[i]
        self._hide_marked()
        self.size, self.prose = [0] * n, [0] * n
        for i, text in self.blocks:
            if not self.side[i]:
                self.size[i] += len(text)
                self.prose[i] += self.tag[i] in PROSE_TAGS or text.count(" ") >= PROSE_WORDS - 1
        for i in range(n - 1, 0, -1):
            self.size[self.parent[i]] += self.size[i]
            self.prose[self.parent[i]] += self.prose[i]

    def _hide_marked(self) -> None:
        """Make marked elements side elements, unless that leaves no article.

        The article is sought in the article elements, else in main, else in the whole page. What is
        left there must read like one: a sentence, or a title with a paragraph. Otherwise the mark that
        hides the most text is taken for a part of the layout, and so on.
        """
        n = len(self.tag)
        if not any(self.mark):
            return
        for scope in ("article", "main", "html"):
            within = [scope == "html"] * n
            for i in range(1, n):
                within[i] = within[i] or self.tag[i] == scope or within[self.parent[i]]
            texts = [(i, text) for i, text in self.blocks if within[i] and not self.side[i]]
            if texts:
                break
        ignored = set()
        while True:
            hidden_by = [""] * n
            for i in range(1, n):
                hidden_by[i] = hidden_by[self.parent[i]] or ("" if self.mark[i] in ignored else self.mark[i])
            hidden: dict[str, int] = {}
            for i, text in texts:
                if hidden_by[i]:
                    hidden[hidden_by[i]] = hidden.get(hidden_by[i], 0) + len(text)
            left = [(self.tag[i], text) for i, text in texts if not hidden_by[i]]
            if (not hidden or any(text.count(" ") >= PROSE_WORDS - 1 for _, text in left)
                    or {"h1", "p"} <= {tag for tag, _ in left}):
                break
            ignored.add(max(hidden, key=lambda name: (hidden[name], name)))
        self.side = [side or bool(name) for side, name in zip(self.side, hidden_by)]

    def article(self) -> int:
        """The innermost element that holds the page's prose and most of its text, but for side elements."""
        children: dict[int, list[int]] = {}
        for i in range(1, len(self.tag)):
            children.setdefault(self.parent[i], []).append(i)
        best = 0
        while self.tag[best] not in ("article", "main"):
            inner = [i for i in children.get(best, []) if self.tag[i] in CONTAINERS and self.size[i] >= SHARE * max(1, self.size[best])
                     and (self.tag[i] in ("article", "main") or self.prose[i] == self.prose[best])]
            title = any(self.tag[i] in HEADINGS and not self.side[i] for i in children.get(best, []))
            if not inner or title:
                break
            best = inner[0]
        return best

    def options(self) -> list[str]:
        """The paths whose elements hold more than half of the page's text, but for side elements."""
        held: dict[str, int] = {}
        for path, size in zip(self.path, self.size):
            held[path] = held.get(path, 0) + size
        return sorted(path for path, size in held.items() if 2 * size > self.size[0])

    def text(self, path: str | None) -> str:
        """The blocks below the elements at `path`, or below the page's own choice if it has none."""
        roots = {i for i, p in enumerate(self.path) if p == path and self.size[i]} or {self.article()}
        inside = [False] * len(self.tag)
        for i in range(len(self.tag)):
            inside[i] = i in roots or i > 0 and inside[self.parent[i]]
        return "\n".join(text for i, text in self.blocks if inside[i] and not self.side[i])


def voted_paths(pages: DataFrame) -> DataFrame:
    """(host, page, article_path) of the pages whose host prefers another path than their own nomination.

    `pages` holds host, page (a hash of the source) and html. Pages of one
    template have the same nomination and options, so the votes are compared
    once per template, not once per page.
    """
    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(source or "") for source in batch.column(2).to_pylist()]
            chosen = [page.article() for page in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([p.path[i] for p, i in zip(found, chosen)], pa.string()),
                 pa.array([p.size[i] for p, i in zip(found, chosen)], pa.int64()),
                 pa.array([p.options() for p in found], pa.list_(pa.string()))], names=["host", "page", "path", "size", "options"])

    nominated = stored(pages.select("host", "page", "html").mapInArrow(
        nominate, "host string, page long, path string, size long, options array<string>"), "nominations")
    template = ["host", "path", "options"]
    templates = stored(nominated.groupBy(*template).agg(F.sum("size").alias("size")), "templates")
    votes = templates.groupBy("host", F.col("path").alias("option")).agg(F.sum("size").alias("votes"))
    # The most text wins; of equals the greatest path.
    preferred = (templates.select(*template, F.explode("options").alias("option")).join(votes, ["host", "option"])
                 .groupBy(*template).agg(F.max(F.struct("votes", "option"))["option"].alias("article_path"))
                 .where(F.col("article_path") != F.col("path")))
    return nominated.join(preferred, template).select("host", "page", "article_path").distinct()


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """`pages` with the main text of each page as `text`.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    reader comments, scripts and styles. White space inside a block becomes one
    space, and blocks are joined by a line break. A NULL or empty page gives an
    empty text; pages without a usable URL vote among themselves; repeated rows
    are read alike. An existing `text` column is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]
    sources = pages.select(F.struct(*kept).alias("row"), url_host(F.col(url_col)).alias("host"),
                           F.xxhash64(html_col).alias("page"), F.col(html_col).alias("html"))
    voted = stored(voted_paths(sources), "voted-paths")
    placed = sources.join(voted, ["host", "page"], "left").select("row", "html", "article_path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source or "").text(path) for source, path in zip(*(batch.column(i).to_pylist() for i in (1, 2)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    schema = placed.select("row").withColumn("text", F.lit("")).schema
    return placed.mapInArrow(read, schema).select("row.*", "text")
