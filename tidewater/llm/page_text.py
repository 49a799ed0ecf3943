"""Main text of web pages, with wrappers inferred per host.

Pages of one host share a template. A wrapper is a regular expression over
page tokens without alternatives: fixed tags and texts, text slots, optional
groups and repeated groups. It starts as one page and is aligned with further
pages of the host: differing texts become slots, tokens that only one side has
become optional, and neighbouring equal groups become one repeated group.
Texts that stay fixed outside the article element belong to the template and
are left out of every page; slots inside menus, forms, adverts, comments and the like are left out too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

# Pages per host that a wrapper is inferred from; fixed texts must recur in all of at least MIN_PAGES.
PAGES_PER_HOST = 6
MIN_PAGES = 3

# Quotes enclose a value only right after the equals sign; elsewhere they are plain characters.
_ATTRIBUTES = r"""(?>=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|[^>=])*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements and words of class, id or role that mark page furniture.
_LEFT_OUT = _RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "dialog"}
_LEFT_OUT_WORDS = {
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "nav", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "header", "footer", "sidebar", "aside", "cookie", "cookies", "consent",
    "notice", "comment", "comments", "respond", "share", "sharing", "social", "related", "newsletter",
    "subscribe", "popup", "modal"}
# First words of names that speak of furniture elsewhere, or of none, as in "no-sidebar".
_ABOUT = {"no", "without", "has", "with", "hide", "hidden", "show"}
_CONTENT = ("article", "main")


def _names_furniture(attributes: str) -> bool:
    """Whether a class, id or role of an element marks it as page furniture."""
    names = [name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split()]
    words = [re.split(r"[^a-z]+", name) for name in names]
    return any(_LEFT_OUT_WORDS.intersection(w) for w in words if w[0] not in _ABOUT)


@dataclass(frozen=True)
class Part:
    """One item of a page or wrapper: a tag, or a text with the path of its element."""

    tag: str
    path: str = ""
    text: str | None = None
    optional: bool = False
    repeated: bool = False

    @property
    def key(self) -> tuple[str, str]:
        return self.tag, self.path


def page_parts(html: str, by_name: bool = True) -> Iterator[tuple[str, str, str, bool]]:
    """Tags and texts of a page: kind, path, raw text and whether it is left out.

    Elements are left out by their kind and, if ``by_name``, by class, id or
    role. The page as a whole is never left out.

    ``kind`` is ``#text``, ``name`` or ``/name``. An end tag closes everything
    opened within its element; one without a start is ignored.
    """
    stack: list[tuple[str, str, bool]] = []
    at, path, out = 0, "", False
    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            yield "#text", path, text, out
        if not found:
            return
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if any(name == n for n, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
                path, out = stack[-1][1:] if stack else ("", False)
                yield "/" + name, path, "", out
            continue
        if name in _VOID:
            yield name, path, "", out
            continue
        if name == "p" and stack and stack[-1][0] == "p":
            stack.pop()
            path, out = stack[-1][1:] if stack else ("", False)
        out = out or name in _LEFT_OUT or (
            by_name and name not in ("html", "body", "main") and _names_furniture(found[3]))
        # Inline elements and unclosed ones do not change where a text stands.
        path = path if name in _INLINE or path.endswith("/" + name) else f"{path}/{name}"
        yield name, path, "", out
        if name in _RAW:
            end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            path, out = stack[-1][1:] if stack else ("", False)
            continue
        stack.append((name, path, out))


def _folded(parts: list[Part]) -> list[Part]:
    """Replace neighbouring equal groups of up to eight items by one repeated group."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        for size in range(1, 9):
            a, b = out[-2 * size:-size], out[-size:]
            if len(a) == size and [x.key for x in a] == [x.key for x in b]:
                out[-2 * size:] = [replace(x, repeated=True, text=x.text if x.text == y.text else None)
                                   for x, y in zip(a, b, strict=True)]
                break
    return out


def infer_wrapper(pages: list[str]) -> list[Part]:
    """Align the pages of one host into a wrapper."""
    wrapper: list[Part] = []
    for k, html in enumerate(pages):
        page = _folded([Part(kind, path, " ".join(unescape(text).split()) if kind == "#text" else None)
                        for kind, path, text, out in page_parts(html)
                        if not out and (kind != "#text" or text.strip())])
        if not k:
            wrapper = page
            continue
        merged: list[Part] = []
        match = SequenceMatcher(None, [p.key for p in wrapper], [p.key for p in page], autojunk=False)
        for kind, a, b, c, d in match.get_opcodes():
            if kind == "equal":
                merged += [replace(x, text=x.text if x.text == y.text else None,
                                   repeated=x.repeated or y.repeated)
                           for x, y in zip(wrapper[a:b], page[c:d], strict=True)]
            else:
                merged += [replace(x, optional=True) for x in wrapper[a:b] + page[c:d]]
        wrapper = _folded(merged)
    return wrapper


def template_texts(pages: list[str]) -> list[str]:
    """Texts with their paths that are fixed in the wrapper of distinct pages."""
    pages = list(dict.fromkeys(pages))
    if len(pages) < MIN_PAGES:
        return []
    wrapper = infer_wrapper(pages)
    if not any(p.tag == "#text" and p.text is None for p in wrapper):
        return []
    return sorted({f"{p.path} {p.text}" for p in wrapper
                   if p.tag == "#text" and p.text and not p.optional
                   and not set(_CONTENT) & set(p.path.split("/"))})


def main_text(html: str, template: set[str]) -> str:
    """Text of a page's slots, its blocks joined by single spaces.

    If the names of elements leave nothing of a page with an article, an element
    around it was named after furniture; names are then ignored within it.
    """
    texts = _slot_texts(html, template, True)
    if not any(texts):
        texts = _slot_texts(html, template, False)[:len(_CONTENT)]
    return next((text for text in texts if text), "")


def _slot_texts(html: str, template: set[str], by_name: bool) -> list[str]:
    """The text within each kind of content element, then that of the whole page."""
    kept: dict[str, list[str]] = {name: [] for name in (*_CONTENT, "")}
    for kind, path, text, out in page_parts(html, by_name):
        if kind == "#text":
            if out:
                continue
            text = unescape(text)
            if template and f"{path} {' '.join(text.split())}" in template:
                continue
        elif kind.lstrip("/") in _INLINE:
            continue
        else:
            text = " "
        inside = path.split("/")
        for name, texts in kept.items():
            if not name or name in inside:
                texts.append(text)
    return [" ".join("".join(texts).split()) for texts in kept.values()]


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id, url`` and ``html``; other columns are ignored.
    Null html counts as empty and gives an empty text. Pages without a host,
    or whose host has too few distinct pages to compare, are extracted by their
    elements alone. An empty table gives an empty result.

    Returns one row per page: ``page_id, url, text`` and ``n_chars``.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def wrappers(rows: pd.DataFrame) -> pd.DataFrame:
        texts = template_texts(rows.sort_values("slot").html.tolist())
        return pd.DataFrame({"host": [rows.host.iloc[0]], "template": [texts]})

    draw = F.xxhash64("page_id")
    examples = pages.where("host != ''").groupBy("host", F.pmod(draw, F.lit(PAGES_PER_HOST)).alias("slot")).agg(
        F.min_by("html", draw).alias("html"))
    templates = examples.groupBy("host").applyInPandas(wrappers, "host string, template array<string>")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, set() if t is None else set(t))
                     for h, t in zip(batch.html, batch.template, strict=True)]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.join(templates.where(F.size("template") > 0), "host", "left").select(
        "page_id", "url", "html", "template").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
