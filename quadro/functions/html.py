"""Links of raw HTML pages, in one pass over each page's tags.

* Comments, scripts and style sheets are skipped, so anchors in them never count.
* Tag and attribute names ignore case; attribute values may use double, single or
  no quotes.
* Every ``a`` element with an href counts, also one that is never closed or stands
  in another; it ends with its own end tag, that of an element around it, or the page.
* Its text is the text between nested tags, each piece entity-decoded and trimmed
  of white space, joined with nothing.

A page's open elements need a stack, which Spark's own functions lack; pages are
therefore read in Arrow batches in Python.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# One attribute: its name and a double-quoted, single-quoted or bare value, if any.
ATTRIBUTE = r"""([^\s/>][^\s/=>]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|((?!["'])[^\s>]*+)))?+"""
_ATTRIBUTE = re.compile(ATTRIBUTE)
# What is not text: a comment, an element whose content is no markup, a start or end tag, a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)((?:[\s/]*+{re.sub(r'\((?!\?)', '(?:', ATTRIBUTE)})*+)[\s/]*+>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
# In an attribute a reference without ';' is plain text if a name could go on, as in '?a=1&copy=2'.
_REFERENCE = re.compile(r"&(?:#[0-9]++;?+|#x[0-9a-f]++;?+|[a-z][a-z0-9]*+(?:;|(?!=)))", re.IGNORECASE)
# Elements that never have content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_LINK = pa.struct([("href", pa.string()), ("texto", pa.string())])
_LINKS = ArrayType(StructType([StructField("href", StringType()), StructField("texto", StringType())]))


def page_links(html: str) -> list[dict[str, str]]:
    """href and text of every anchor with an href, in page order."""
    pieces: list[str] = []
    links: list[list] = []  # href, and where its text begins and ends among the pieces
    stack: list[tuple[str, list | None]] = []
    opened: Counter[str] = Counter()

    def keep(text: str) -> None:
        if text := unescape(text).strip():
            pieces.append(text)

    at, last = 0, html.rfind(">") + 1  # no tag ends after the last '>'
    for tag in _MARKUP.finditer(html, 0, last):
        if at < tag.start():
            keep(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _VOID:
            continue
        if not tag[2]:
            link = None
            if name == "a":
                values = {}
                for found in _ATTRIBUTE.finditer(tag[4]):
                    values[found[1].lower()] = found[2] or found[3] or found[4] or ""
                if "href" in values:
                    link = [_REFERENCE.sub(lambda x: unescape(x[0]), values["href"]), len(pieces), None]
                    links.append(link)
            stack.append((name, link))
            opened[name] += 1
        elif opened[name]:
            closed = None
            while closed != name:
                closed, link = stack.pop()
                opened[closed] -= 1
                if link:
                    link[2] = len(pieces)
    if not html.startswith("<!--", at):
        keep(html[at:])
    return [{"href": href, "texto": "".join(pieces[start:end])} for href, start, end in links]


@F.arrow_udf(_LINKS)
def _links(html: pa.Array) -> pa.Array:
    return pa.array([None if page is None else page_links(page) for page in html.to_pylist()], pa.list_(_LINK))


def anchors(html: Column) -> Column:
    """Array of ``struct(href, texto)`` for every anchor with an href, in page order."""
    return _links(html)
