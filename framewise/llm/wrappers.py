"""The main text of web pages, from wrappers inferred for each host.

A page is read as a sequence of text blocks, each at a path of elements. A wrapper is a
regular expression without alternatives over such paths: its parts can be optional or
repeated, and their text is either the same on every page or a slot. The first page is its
own wrapper; every other is aligned with it, so that parts which one side lacks become
optional, parts in a row repeated, and differing texts slots. Wrappers are built by task
and merged by the same alignment, so a host of any size is spread over many tasks.

The slots show where a host keeps its articles: under an element that says so, or else
under the innermost element that holds most of the text. Menus, forms, notices, comments
and the like are left out by their elements' names, template texts by being the same everywhere.

Elements are told apart by the names that many pages of the host share. Names of single pages,
such as the ids of headings, are left out of the paths, so a wrapper doesn't grow with the pages.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.storage import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|template|noscript|textarea|select|svg|iframe|object|title|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*+>", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these ends where another of the same set begins.
SIBLINGS = {t: s for s in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in s}
LEFT_OUT_ELEMENTS = set("nav footer aside form dialog menu head".split())
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|alert|newsletter|subscri\w+|signup|login|aside|widget\w*|menu\w*|nav\w*|"
    r"breadcrumbs?|pagination|pager|toolbar|footer|foot|masthead|topbar|commentlist|respond|repl(?:y|ies)|disqus\w*|share(?=$|[_-](?:buttons?|bar|box|icons?|links?|list|menu|this|tools?|widget|wrap\w*|container))|sharing|social|related|recommend\w*|popup|modal|overlay|"
    r"search\w*|form|skip-link|copyright|legal|navigation|contentinfo|complementary)(?:$|[_-])"
    r"|^(?:(?:site|top|main|global|primary|secondary|left|right|post|user)[_-])?(?:side|sidebar|header|comments?)(?:[_-](?:area|list|section|wrap|wrapper|container|inner|left|right|primary|secondary|\d+))*$", re.I)
#: Names that say how an element is laid out, not what it is.
LAYOUT_NAMES = re.compile(r"(?:has|have|no|with|without|is|not|hide|show)[_-]", re.I)
HEADINGS = {f"h{n}" for n in range(1, 7)}
ARTICLE = re.compile(r"^(?:article|main)\b|\.(?:main|articlebody|article|article-body|post-content|entry-content|post-body|article-content|story-body)(?:\.|$)", re.I)

#: Different pages of a host that must share a text before it counts as template, and the share of text an element must hold to be entered.
TEMPLATE_PAGES, MOST = 5, 0.6
#: The share of a host's pages that have a name in common, for it to be a part of paths.
SHARED = 0.1


@lru_cache(maxsize=10_000)
def named_apart(label: str) -> bool:
    """Whether one of an element's names says that it isn't part of the main text."""
    return any(LEFT_OUT_NAMES.search(name) and not LAYOUT_NAMES.match(name) for name in label.split())


def names_in(label: str) -> set[str]:
    """An element's names without digits."""
    return set(re.sub(r"\d+", "", label).lower().split())


def blocks(html: str, shared: frozenset[str] | None = None) -> list[tuple[str, str]]:
    """(path, text) of each block outside left-out elements; the path names elements from the outside in, by ``shared`` names only if given.

    An element is not left out for its names if the page's main element or else its first
    article is in it, or, on a page without these, more than half of the text.
    """
    found: list[tuple[str, str, tuple[int, ...]]] = []
    main, article = None, None
    for path, words, within, kind in all_blocks(html, shared):
        if kind == "main" and main is None:
            main = within
        elif kind == "article" and article is None:
            article = within
        elif not kind:
            found.append((path, words, within))
    kept = main if main is not None else article
    if kept is None:
        size: dict[int, int] = {}
        for _, words, within in found:
            for i in within:
                size[i] = size.get(i, 0) + len(words)
        whole = sum(len(words) for _, words, _ in found)
        kept = [i for i, n in size.items() if 2 * n > whole]
    return [(path, words) for path, words, within in found if set(within) <= set(kept)]


def all_blocks(html: str, shared: frozenset[str] | None) -> Iterator[tuple[str, str, tuple[int, ...], str]]:
    """(path, text, numbers of the elements around it that are named apart, '') of each block, and the same with 'main' or 'article' where such an element begins."""
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
    number = 0
    parts: list[str] = []
    at = 0

    def text() -> str:
        words = " ".join(unescape("".join(parts)).split())
        parts.clear()
        return words

    for m in TOKEN.finditer(html):
        if not stack[-1][2]:
            parts.append(html[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag or tag in INLINE:
            continue
        if words := text():
            yield stack[-1][1], words, stack[-1][3], ""
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack[-1][0] == "p":
                stack.pop()
            for i in range(len(stack) - 1, 0, -1) if tag in SIBLINGS else ():
                if stack[i][0] in SIBLINGS[tag]:
                    del stack[i:]
                    break
                if stack[i][0] in ("ul", "ol", "dl", "table", "select"):
                    break
            names = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(m[4])} if m[4] else {}
            label = " ".join(v for k, v in names.items() if k in ("class", "id", "role", "itemprop"))
            path = stack[-1][1]
            in_article = any(ARTICLE.search(e) for e in path.split(">"))
            out = stack[-1][2] or tag in LEFT_OUT_ELEMENTS or "hidden" in names or names.get("aria-hidden") == "true" or tag == "header" and not in_article
            within = stack[-1][3]
            if label and tag not in ("html", "body", "article", "main") and tag not in HEADINGS and named_apart(label):
                number += 1
                within = (*within, number)
            own = names_in(label) if label else ()
            name = ".".join([tag, *sorted(own if shared is None else shared.intersection(own))])
            stack.append((tag, f"{path}>{name}" if path else name, out, within))
            if not out and ARTICLE.search(name):
                yield "", "", within, "main" if tag == "main" else "article"
    if not stack[-1][2]:
        parts.append(html[at:])
    if words := text():
        yield stack[-1][1], words, stack[-1][3], ""


def folded(parts: list[list]) -> list[list]:
    """Rows in a row with the same one to three paths become one repeated group."""
    for size in (1, 2, 3):
        out: list[list] = []
        for part in parts:
            out.append(part)
            if len(out) >= 2 * size and [p[0] for p in out[-size:]] == [p[0] for p in out[-2 * size:-size]]:
                for kept, again in zip(out[-2 * size:-size], out[-size:], strict=True):
                    kept[1:] = [kept[1] or again[1], True, None, kept[4] + again[4]]
                del out[-size:]
        parts = out
    return parts


def page_wrapper(page: list[tuple[str, str]]) -> dict:
    """The wrapper of one page; parts are [path, optional, repeated, text or None for a slot, characters]."""
    return {"pages": [crc32("\n".join(t for _, t in page).encode())], "parts": folded([[path, False, False, text, len(text)] for path, text in page])}


def merged(one: dict, two: dict) -> dict:
    """The wrapper of both wrappers' pages."""
    a, b, parts = one["parts"], two["parts"], []
    for kind, i, j, k, m in SequenceMatcher(None, [p[0] for p in a], [p[0] for p in b], autojunk=False).get_opcodes():
        if kind == "equal":
            parts += [[x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else None, x[4] + y[4]] for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            parts += [[x[0], True, *x[2:]] for x in a[i:j] + b[k:m]]
    return {"pages": sorted({*one["pages"], *two["pages"]})[:TEMPLATE_PAGES], "parts": folded(parts)}


def article_region(parts: list[list]) -> str:
    """The path under which the articles are."""
    total: dict[str, int] = {}
    for path, _, _, _, size in parts:
        elements = path.split(">")
        for n in range(1, len(elements) + 1):
            total[">".join(elements[:n])] = total.get(">".join(elements[:n]), 0) + size
    named = [p for p in total if ARTICLE.search(p.split(">")[-1])]
    if named:
        return max(named, key=lambda p: (total[p], -len(p)))
    region, whole = "", sum(p[4] for p in parts)
    while inner := [p for p in total if p.rpartition(">")[0] == region and total[p] > MOST * whole and p.split(">")[-1].split(".")[0] in ("html", "body", "div", "section", "table", "tbody", "tr", "td", "center")]:
        region = inner[0]
    return region


def main_text(page: list[tuple[str, str]], rules: dict) -> str:
    """The page's blocks in its host's article region that aren't template text."""
    region = rules["region"]
    inside = [b for b in page if b[0] == region or b[0].startswith(region + ">") or not region]
    if not inside:  # another layout than the host's usual one
        region = article_region([[path, False, False, None, len(text)] for path, text in page])
        inside = [b for b in page if b[0] == region or b[0].startswith(region + ">") or not region]
    template = {tuple(t) for t in rules["template"]}
    return " ".join(text for path, text in inside if (path, text) not in template)


def shared_names(pages: DataFrame) -> DataFrame:
    """(host, names): what at least SHARED of a host's pages (host, html) name elements, which is at most 1 / SHARED times the names of a usual page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                labels = {a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(html or "")}
                count.update((host, name) for name in {"", *names_in(" ".join(labels))})
            if len(count) > 100_000:
                yield rows(count)
                count.clear()
        yield rows(count)

    def rows(count: Counter[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([h for h, _ in count], pa.string()), pa.array([n for _, n in count], pa.string()), pa.array(list(count.values()), pa.int64())], names=["host", "name", "pages"])

    counts = stored(pages.mapInArrow(run, "host string, name string, pages long").groupBy("host", "name").agg(F.sum("pages").alias("pages")), "element-names")
    whole = counts.where("name = ''").select("host", F.col("pages").alias("whole"))
    # the name '' is on every page, so each host has a row
    return counts.join(whole, "host").where(F.col("pages") >= F.col("whole") * SHARED).groupBy("host").agg(F.array_join(F.array_sort(F.collect_list("name")), " ").alias("names"))


@lru_cache(maxsize=1000)
def name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all pages (host, html, names)."""

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        for batch in batches:
            for host, html, names in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = page_wrapper(blocks(html or "", name_set(names)))
                found[host] = merged(found[host], own) if host in found else own
            if len(found) > 10_000:
                yield rows(found)
                found = {}
        yield rows(found)

    def rows(found: dict[str, dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())], names=["host", "wrapper"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, wrapper = None, None
        for batch in batches:
            for name, own in zip(batch.column("host").to_pylist(), map(json.loads, batch.column("wrapper").to_pylist()), strict=True):
                if name != host and host is not None:
                    yield rows({host: wrapper})
                host, wrapper = name, merged(wrapper, own) if name == host else own
        if host is not None:
            yield rows({host: wrapper})

    partial = pages.mapInArrow(by_task, "host string, wrapper string")
    salted = partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(64))).repartition("host", "salt").sortWithinPartitions("host", "salt").select("host", "wrapper")
    return salted.mapInArrow(together, "host string, wrapper string").repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(together, "host string, wrapper string")


def host_rules(wrappers: DataFrame) -> DataFrame:
    """(host, rules): the article region and the template texts in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = []
            for w in map(json.loads, batch.column(1).to_pylist()):
                region = article_region(w["parts"])
                # in an element that is said to be the article, a text on every page is a usual heading
                apart = len(w["pages"]) >= TEMPLATE_PAGES and not ARTICLE.search(region.split(">")[-1])
                same = [[p[0], p[3]] for p in w["parts"] if apart and p[3] is not None and not p[1]]
                rules.append(json.dumps({"region": region, "template": same}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rules, pa.string())], names=["host", "rules"])

    return wrappers.mapInArrow(run, "host string, rules string")


def extracted(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every row: its main text from the whole html, '' if there is none.

    Null html counts as empty, and pages without a host in their url share one wrapper.
    Repeated rows give repeated results; other columns are ignored, and no rows give none.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select(F.col(id_col), F.col(url_col), host.alias("host"), F.col(html_col).alias("html"))
    names = stored(shared_names(named.select("host", "html")), "shared-names")
    rules = stored(host_rules(host_wrappers(named.join(names, "host").select("host", "html", "names"))).join(names, "host"), "host-rules")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for html, rule, shared in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                if rule not in known:
                    known = {**known, rule: json.loads(rule)} if len(known) < 1000 else {rule: json.loads(rule)}
                texts.append(main_text(blocks(html or "", name_set(shared)), known[rule]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col))
    return (named.join(rules, "host").select(id_col, url_col, "html", "rules", "names").mapInArrow(run, f"{kinds}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"))
