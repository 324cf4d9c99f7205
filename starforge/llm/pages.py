"""Main text of web pages by comparing each page with its nearest neighbours on the site.

A page becomes lines, one per block of text, without menus, footers, adverts
and the like that markup names as such. All other lines are judged by
difference: the pages whose URL paths come just before and after on the same
host are aligned with the page by longest common subsequence. Shared lines
that a template must have put there are deleted; a sentence that two articles
have in common stays, as most text around it differs. Only where no such page
can be compared do article and main elements decide, if they hold most of the
text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.urls import host_of, path_of

#: Comments and elements whose content isn't markup.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)",
                 re.S | re.I)
#: A tag that is never closed ends at the next one, so that broken pages are read in one pass, too.
TAG = re.compile(r"""<(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*+)>?|<[!?][^<>]*>?""", re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
#: Elements that never hold main text.
APART = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "math", "object", "head"}
MAIN = {"article", "main"}
#: Elements that don't end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold one block or a row of a table, and those around the whole page: none of them is a section.
PLAIN = {"html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "figcaption", "caption",
         "summary", "thead", "tbody", "tfoot", "tr", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that name what an element holds besides main text.
LABELS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
          "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
          "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search",
          "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: A page that shares more of its text with a neighbour is a copy of it, which says nothing about templates.
COPY = 0.8
#: Rows of the table of common lines between those that are kept; the others are computed again when needed.
STRIDE = 256
#: Addresses looked at for each range of pages, to make the ranges about equal.
ADDRESSES = 20


class Line(NamedTuple):
    """A block of text, whether it stands in an article, and the innermost section that holds more than it (0: the page)."""

    text: str
    main: bool
    section: int


def _set_apart(name: str, attributes: str, in_main: bool) -> bool:
    if name in APART or (name == "header" and not in_main):
        return True
    if name in MAIN or name == "body" or name == "html" or not attributes:
        return False
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if (key == "hidden" or (key == "aria-hidden" and value == "true")
                or (key == "style" and re.search(r"display\s*:\s*none", value))
                or (key in ("class", "id", "role") and not LABELS.isdisjoint(re.split(r"[\s_-]+", value)))):
            return True
    return False


def text_lines(page: str) -> list[Line]:
    """The lines of a page in order, without those set apart."""
    page = RAW.sub(" ", page)
    lines, block, at = [], [], 0
    main, skipped, depth = 0, "", 0
    parents, opened, names = [0], [("", 0)], Counter()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            lines.append(Line(text, main > 0, opened[-1][1]))
        block.clear()

    for tag in TAG.finditer(page):
        if not skipped:
            block.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        closes = tag[1] == "/"
        if skipped:
            # A paragraph ends where the next block starts, all others where they are closed.
            if skipped == "p" and not closes and name not in INLINE:
                skipped = ""
            elif name == skipped:
                depth += -1 if closes else 1
                if not depth:
                    skipped = ""
                continue
            else:
                continue
        if not name or name in INLINE and closes:
            continue
        empty = name in VOID or tag[3].endswith("/")
        if not closes and not empty and _set_apart(name, tag[3], main > 0):
            if name not in INLINE:
                end_block()
            skipped, depth = name, 1
            continue
        if name in INLINE:
            continue
        end_block()
        if name in MAIN:
            main = max(0, main + (-1 if closes else 1))
        if closes and names[name]:
            ended = ""
            while ended != name:
                ended = opened.pop()[0]
                names[ended] -= 1
        elif not closes and not empty and name not in PLAIN:
            parents.append(opened[-1][1])
            opened.append((name, len(parents) - 1))
            names[name] += 1
    if not skipped:
        block.append(page[at:])
    end_block()
    return _in_sections(lines, parents)


def _in_sections(lines: list[Line], parents: list[int]) -> list[Line]:
    """Move each line that is alone in its element to the next one around it that holds others, too."""
    held = [0] * len(parents)
    for line in lines:
        held[line.section] += 1
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    found = []
    for line in lines:
        section = line.section
        while section and held[section] == 1:
            section = parents[section]
        found.append(line._replace(section=section))
    return found


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Positions in ``left`` of a longest common subsequence of two lists of lines.

    Row ``i`` of the table of lengths is one integer: bit ``j`` is 0 where
    the length grows with ``right[j]``, so a row takes a few operations. Only
    every ``STRIDE``-th row is kept, which bounds the memory for long pages.
    """
    both = set(left) & set(right)
    positions = [i for i, line in enumerate(left) if line in both]
    places: dict[str, int] = {}
    j = 0
    for line in right:
        if line in both:
            places[line] = places.get(line, 0) | 1 << j
            j += 1
    full = (1 << j) - 1

    def following(row: int, i: int) -> int:
        hit = row & places[left[positions[i]]]
        return ((row + hit) | (row - hit)) & full

    row, kept = full, []
    for i in range(len(positions)):
        if i % STRIDE == 0:
            kept.append(row)
        row = following(row, i)
    found, i = set(), len(positions)
    length = j - row.bit_count()
    while length:
        start = (i - 1) // STRIDE * STRIDE
        rows = [kept[start // STRIDE]]
        for k in range(start, i):
            rows.append(following(rows[-1], k))
        while length and i > start:
            above = j - (rows[i - 1 - start] & ((1 << j) - 1)).bit_count()
            if above == length:
                i -= 1
            elif rows[i - start] >> (j - 1) & 1:
                j -= 1
            else:
                found.add(positions[i - 1])
                i, j, length = i - 1, j - 1, length - 1
    return found


def template_lines(lines: list[Line], other: list[Line]) -> set[int] | None:
    """Positions of the lines that a template put on both pages; None if the other page is empty or a copy.

    A shared line in a section is a template's only if most of the section's
    text is shared. An article that holds most of the page's text is none.
    """
    shared = common_lines([line.text for line in lines], [line.text for line in other])
    size, common = Counter(), Counter()
    for i, line in enumerate(lines):
        size[line.section] += len(line.text)
        common[line.section] += len(line.text) * (i in shared)
    total = size.total()
    if not other or common.total() > COPY * total:
        return None

    def from_template(line: Line) -> bool:
        if line.main and 2 * size[line.section] > total:
            return False
        return not line.section or 2 * common[line.section] > size[line.section]

    return {i for i in shared if from_template(lines[i])}


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """A page's text without what its neighbours, or else its markup, show to be no part of it."""
    compared = [found for other in neighbours if (found := template_lines(lines, other)) is not None]
    if not compared and 2 * sum(len(line.text) for line in lines if line.main) > sum(len(line.text) for line in lines):
        return " ".join(line.text for line in lines if line.main)
    template = set().union(*compared)
    return " ".join(line.text for i, line in enumerate(lines) if i not in template)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read pages in the order of their addresses, holding each until the next one is known.

    Pages of the ranges before and after are only compared with.
    """
    held: list[tuple[tuple, str, bool, list[Line]]] = []

    def result(i: int) -> list[tuple]:
        row, host, beyond, lines = held[i]
        if beyond:
            return []
        beside = [held[k][3] for k in (i - 1, i + 1) if 0 <= k < len(held) and held[k][1] == host]
        text = main_text(lines, beside)
        return [(*row, text, len(text))]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = {"page_id": pa.int64(), "url": pa.string(), "text": pa.string(), "n_chars": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    for batch in batches:
        out = []
        for page_id, url, host, beyond, page in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(((page_id, url), host, beyond, text_lines(page or "")))
            if len(held) > 1:
                out += result(len(held) - 2)
            del held[:-2]
        yield batch_of(out)
    if held:
        yield batch_of(result(len(held) - 1))


def in_ranges(pages: DataFrame, place: str, ranges: int) -> DataFrame:
    """Partition ``pages`` by ranges of ``place``, each with the nearest pages beyond its ends, where ``beyond`` is true.

    Borders are chosen from a sample of places, about ``ADDRESSES`` for each
    range. Only borders and the last place of each range pass through the driver.
    """
    every = max(1, pages.count() // (ADDRESSES * ranges))
    sample = pages.where(F.pmod(F.xxhash64(place), F.lit(every)) == 0).select(place).distinct()
    places = sorted(r[0] for r in sample.collect())
    first = sorted({places[len(places) * i // ranges] for i in range(1, ranges)} - {places[0]}) if places else []
    starts = F.array(*map(F.lit, first)).cast("array<string>")
    ranged = pages.withColumn("range", F.size(F.filter(starts, lambda start: start <= F.col(place))))
    last = [r[0] for r in ranged.groupBy("range").agg(F.max(place).alias("last")).select("last").collect()]
    ends = F.array(*map(F.lit, last)).cast("array<string>")

    def beside(step: int) -> Column:
        return F.struct((F.col("range") + step).alias("range"), F.lit(step != 0).alias("beyond"))

    targets = F.array_compact(F.array(beside(0), F.when(F.array_contains(starts, F.col(place)), beside(-1)),
                                      F.when(F.array_contains(ends, F.col(place)), beside(1))))
    return (ranged.withColumn("target", F.explode(targets)).where(F.col("target.range").between(0, len(first)))
            .withColumns({"range": F.col("target.range"), "beyond": F.col("target.beyond")}).drop("target")
            .repartitionById(len(first) + 1, "range"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space. A null html gives an empty
    text. Rows come back as often as they are given; other columns are
    ignored.

    Pages are dealt out by ranges of host and path, so a large site is split.
    The nearest pages beyond each end of a range come along, so the number of
    partitions doesn't change any text.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url, page_id = F.col("url"), F.col("page_id").cast("long")
    place = F.concat_ws("\0", host_of(url), path_of(url), F.lpad(F.hex(page_id), 16, "0"))
    rows = pages.select(page_id.alias("page_id"), "url", host_of(url).alias("host"), "html", place.alias("place"))
    return (in_ranges(rows, "place", partitions).sortWithinPartitions("place", F.xxhash64("html"))
            .select("page_id", "url", "host", "beyond", "html")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))
