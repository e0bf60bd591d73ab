"""Extract the main text of web pages by composite text density.

A page is read into its tree of elements. Elements that say what they are, such as menus, footers, forms, adverts and
reader comments, are left out. Every other element gets its composite density: characters for each tag, weighed by how
little of both are links. The element whose children's densities have the greatest sum holds the article. The least
density on the way from the body to it is the threshold that tells further passages and headings around it
from boilerplate without a name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ATTRIBUTE = r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:{_ATTRIBUTE})*+)[\s/]*+>")
_NAMED = re.compile(r"""(?:^|[\s/"'])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?(?=[\s/]|$)""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLES = frozenset(["article", "main"])
#: Elements that part their text from what stands around them.
_BLOCKS = _HEADINGS | _ARTICLES | frozenset(
    "address aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr html legend li menu nav ol option p pre search section summary table tbody tfoot thead tr ul".split()
)
_SPACES = frozenset(["br", "td", "th", "img"])
_VOID = frozenset("area base basefont bgsound br col embed frame hr img input link meta param source track wbr".split())
#: Elements whose contents are no markup.
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that are no part of an article. A page's header is, too, but an article may have its own.
_LEFT_OUT = _RAW | frozenset("aside button canvas datalist dialog footer head math menu nav noscript object search select svg template".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in the class or id of elements that hold something other than the article.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr "
    "masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager pagination popup promo related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENTS = frozenset("comment comments disqus respond".split())
#: What a start tag ends, if open, and the elements beyond which it ends nothing.
_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "dir"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table"])),
    "th": (frozenset(["td", "th"]), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "a": (frozenset(["a"]), frozenset(["table"])),
}
_PARAGRAPH = (frozenset(["p"]), frozenset(["table", "button", "object"]))
#: Elements nested deeper become children of the last one, as in browsers.
_DEEPEST = 512


class _Page:
    """A page's elements in page order, and its pieces of text with the element and block they lie in."""

    def __init__(self, html: str):
        self.tags, self.parents, self.marks = ["html"], [0], [""]
        self.pieces: list[tuple[int, int, str]] = []
        self._block = 0
        self._stack = [0]
        self._open = Counter()
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while at < len(html):
            mark = html.find("<", at)
            if mark < 0:
                mark = len(html)
            if mark > at:
                self._text(html[at:mark])
            if mark == len(html):
                return
            after = html[mark + 1 : mark + 2]
            if html.startswith("<!--", mark):
                # An empty comment may be closed by its own hyphens.
                end = html.find("-->", mark + 2)
                at = end + 3
            elif after in ("!", "?") or after == "/" and not html[mark + 2 : mark + 3].isalpha():
                end = html.find(">", mark)
                at = end + 1
            elif tag := _TAG.match(html, mark):
                at, end = tag.end(), 0
                name = tag[2].lower()
                if tag[1]:
                    self._end(name)
                else:
                    self._start(name, tag[3])
                    if name in _RAW:
                        close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                        end = close.start() if close else -1
                        at = end
            elif after == "/" or after.isalpha() and after.isascii():
                end = -1
            else:
                self._text("<")
                at, end = mark + 1, 0
            if end < 0:  # what is open at the end of the page has no text, as in browsers
                return

    def _text(self, text: str) -> None:
        self.pieces.append((self._stack[-1], self._block, unescape(text)))

    def _pop_to(self, depth: int) -> None:
        for node in self._stack[depth:]:
            self._open[self.tags[node]] -= 1
        del self._stack[depth:]

    def _close(self, names: frozenset, beyond: frozenset) -> None:
        if any(self._open[n] for n in names):
            for depth in range(len(self._stack) - 1, 0, -1):
                tag = self.tags[self._stack[depth]]
                if tag in names:
                    return self._pop_to(depth)
                if tag in beyond:
                    return

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name in _BLOCKS:
            self._block += 1
            self._close(*_PARAGRAPH)
        if name in _ENDS:
            self._close(*_ENDS[name])
        if name in _SPACES:
            self.pieces.append((self._stack[-1], self._block, " "))
        if name in _VOID:
            return
        self.tags.append(name)
        self.parents.append(self._stack[-1])
        self.marks.append(attributes)
        if len(self._stack) < _DEEPEST:
            self._stack.append(len(self.tags) - 1)
            self._open[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCKS:
            self._block += 1
        if not self._open[name]:
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[depth]]
            if tag == name:
                return self._pop_to(depth)
            if tag in _BLOCKS and name not in _BLOCKS:
                return  # inline markup doesn't end the blocks within it


def _named_aside(attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes say that it is no part of the article, and whether that it holds comments."""
    aside = comments = False
    for found in _NAMED.finditer(attributes):
        key, value = found[1].lower(), (found[2] or "").strip("\"'")
        if key == "role":
            aside |= value.lower() in _ROLES
        elif key == "hidden":
            aside |= value.lower() != "until-found"
        elif key == "aria-hidden":
            aside |= value.lower() == "true"
        elif key == "style":
            aside |= "display:none" in value.lower().replace(" ", "")
        else:
            for name in value.split():
                words = [w.lower() for w in _PARTS.findall(name)]
                if words and words[0] not in ("has", "with", "no", "without"):
                    aside |= not _LEFT_OUT_NAMES.isdisjoint(words)
                    comments |= not _COMMENTS.isdisjoint(words)
    return aside, comments


def _left_out(page: _Page) -> list[bool]:
    """For each element, whether it or one around it is no part of the article."""
    size = len(page.tags)
    # A wrapper around the headline or the article is kept, whatever its name.
    headline, article = [t in ("h1", "main") for t in page.tags], [t == "article" for t in page.tags]
    for node in range(size - 1, 0, -1):
        parent = page.parents[node]
        headline[parent] |= headline[node]
        article[parent] |= article[node]
    out, within = [False] * size, [False] * size
    for node in range(1, size):
        tag, parent = page.tags[node], page.parents[node]
        within[node] = within[parent] or tag in _ARTICLES
        gone = out[parent] or tag in _LEFT_OUT or tag == "header" and not within[parent]
        if not gone and tag == "form":
            gone = not (headline[node] or article[node])
        if not gone and page.marks[node]:
            aside, comments = _named_aside(page.marks[node])
            gone = not headline[node] and (comments or aside and not article[node])
        out[node] = gone
    return out


def _density(chars: int, tags: int, linked: int, link_tags: int, page_share: float) -> float:
    """Characters for each tag, weighed down by the share of links in both."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    free = chars / max(linked, 1) * (tags / max(link_tags, 1))
    base = log(chars / max(chars - linked, 1) * linked + page_share * chars + e)
    # One more than the usual divisor, which is zero on pages without links.
    return chars / tags * log(max(free, 1.0)) / (1 + log(base))


def _article(page: _Page, out: list[bool]) -> int:
    """The element that holds the article."""
    size = len(page.tags)
    linked_in = [False] * size
    for node in range(1, size):
        linked_in[node] = linked_in[page.parents[node]] or page.tags[node] == "a"
    chars, tags, linked, link_tags, own = ([0] * size for _ in range(5))
    for node, _, text in page.pieces:
        if not out[node]:
            count = len(text.strip())
            own[node] += count
            chars[node] += count
            if linked_in[node]:
                linked[node] += count
    for node in range(size - 1, 0, -1):
        if not out[node]:
            parent = page.parents[node]
            chars[parent] += chars[node]
            tags[parent] += tags[node] + 1
            linked[parent] += linked[node]
            link_tags[parent] += link_tags[node] + linked_in[node]
    share = linked[0] / max(chars[0], 1)
    density = [_density(chars[k], tags[k], linked[k], link_tags[k], share) for k in range(size)]
    # Text of an element's own counts like a child without tags.
    sums = [_density(own[k], 1, own[k] if linked_in[k] else 0, linked_in[k], share) for k in range(size)]
    children: list[list[int]] = [[] for _ in range(size)]
    for node in range(1, size):
        if chars[node] and not out[node]:
            sums[page.parents[node]] += density[node]
            children[page.parents[node]].append(node)

    stated = [False] * size
    for node in range(1, size):
        stated[node] = not out[node] and (stated[page.parents[node]] or page.tags[node] in _ARTICLES and chars[node] > 0)
    candidates = [k for k in range(size) if stated[k]] or range(size)
    best = max(candidates, key=lambda k: (sums[k], -k))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[k] for k in path)
    for tag in ("article", "main"):
        # The outermost one: articles may hold others, such as quoted ones.
        if holds := [k for k in path if page.tags[k] == tag]:
            return holds[-1]
    for parent in path[1:]:
        around = [k for k in children[parent] if k != best]
        if any(density[k] < threshold and page.tags[k] not in _HEADINGS for k in around):
            break
        best = parent
    return best


def main_text(html: str | None) -> str:
    """The text of a page's article, a line for each block; empty if the page has none.

    Character references are decoded, and white space within a block becomes one space.
    """
    page = _Page(html or "")
    out = _left_out(page)
    root = _article(page, out)
    inside = [False] * len(page.tags)
    inside[root] = True
    for node in range(root + 1, len(page.tags)):
        inside[node] = inside[page.parents[node]]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if inside[node] and not out[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, its main text, and ``n_chars``, that text's length.

    Columns ``text`` and ``n_chars`` of the input are replaced, all others kept. A null page has an empty text, as has one
    that holds nothing but menus and the like; repeated rows each give a row. Pages are read whole, with no shuffle.
    """
    passed = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    names = [f.name for f in passed]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Lone surrogates, which references may name, have no UTF-8 form.
            texts = [main_text(h.as_py()).encode("utf-8", "replace").decode() for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*names, "text", "n_chars"],
            )

    schema = T.StructType([*passed, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select(*(F.col(f"`{n}`") for n in names), "html").mapInArrow(extract, schema)
