"""Main text of web pages, by comparing each page with its nearest neighbour.

Within a host, pages stand in order of their URL path, and each is compared with
the neighbour whose path it shares more of. Copies of a page without an article
element are passed over, as they would leave nothing of it. Their text lines are aligned by
longest common subsequence: a line both pages have, outside an element marked as
the article, belongs to the site and is deleted. Elements that say what they are
(menus, footers, forms, adverts) are left out before, as their text can differ
on every page.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored, strings

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements without content of their own, so without an end.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose text runs on with what is around them.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that separate words but not blocks.
SPACE = {"br", "td", "th"}
ARTICLE = {"article", "main"}
#: From how many occurrences on a line's places are kept as bits while pages are aligned.
FREQUENT = 64
NOT_TEXT = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
#: Words of a class, an id or a role that tell that an element isn't part of the text.
NOTICE = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}


@dataclass(frozen=True)
class Line:
    """A block of text and whether it stands in the article."""

    text: str
    article: bool


def _left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or tag in ("html", "body"):
        return False
    if in_article:
        # A heading's id or part of a class may well name what the article is about.
        named = {name for kind, a, b, c in ATTRIBUTE.findall(attributes) if kind.lower() != "id" for name in (a or b or c).lower().split()}
        return not NOTICE.isdisjoint(named)
    words = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(attributes))
    return bool(words) and not NOTICE.isdisjoint(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", words).lower()))


def text_lines(page: str) -> list[Line]:
    """The blocks of text of a whole page that no element marks as something else."""
    lines, parts, at = [], [], 0
    open_tags: list[tuple[str, bool, bool]] = []  # tag, in the article, left out
    article = left_out = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, article))
        parts.clear()

    for token in TOKEN.finditer(page):
        if not left_out:
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in SPACE:
            parts.append(" ")
        elif tag not in INLINE:
            close_block()
        if token["end"]:
            while any(name == tag for name, _, _ in open_tags):
                if open_tags.pop()[0] == tag:
                    break
            _, article, left_out = open_tags[-1] if open_tags else ("", False, False)
        elif tag not in VOID and not token["more"].endswith("/"):
            if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
                _, article, left_out = open_tags[-1] if open_tags else ("", False, False)
            left_out = left_out or _left_out(tag, token["more"], article)
            article = article or tag in ARTICLE
            open_tags.append((tag, article, left_out))
    if not left_out:
        parts.append(page[at:])
    close_block()
    return lines


def _mask(places: list[int]) -> int:
    """A number with the bits at these places, which rise, set."""
    data = bytearray(places[-1] // 8 + 1)
    for j in places:
        data[j >> 3] |= 1 << (j & 7)
    return int.from_bytes(data, "little")


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """The positions in ``a`` of a longest common subsequence with ``b``.

    A bit of a number per line of ``b`` keeps a row of the usual table; a
    cleared bit marks where the subsequence gets longer. Only one row in so many
    as the root of their number is kept; those between are made again on the
    way back.
    """
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    masks = {line: _mask(at) for line, at in places.items() if len(at) >= FREQUENT}
    every, step = (1 << len(b)) - 1, math.isqrt(len(a)) + 1

    def rows_from(row: int, lines: list[str]) -> Iterator[int]:
        yield row
        for line in lines:
            if line in places:
                hit = row & (masks.get(line) or _mask(places[line]))
                row = (row + hit | row - hit) & every
            yield row

    kept = [every]
    for start in range(0, len(a), step):
        for row in rows_from(kept[-1], a[start : start + step]):
            pass
        kept.append(row)
    rows, first = [], len(a) + 1

    def length(i: int, j: int) -> int:
        return j - (rows[i - first] & (1 << j) - 1).bit_count()

    found, i, j = set(), len(a), len(b)
    while i and j:
        if i <= first:
            first = (i - 1) // step * step
            rows = list(rows_from(kept[first // step], a[first:i]))
        now = length(i, j)
        if not now:
            break
        if length(i - 1, j) == now:
            i -= 1
        elif length(i, j - 1) == now:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


@dataclass(frozen=True)
class Page:
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]
    #: Whether the page is only there for others to be compared with.
    context: bool = False


def main_text(page: Page, near: Page | None) -> str:
    """The page's lines without those outside the article that ``near`` has too."""
    loose = [i for i, line in enumerate(page.lines) if not line.article]
    gone: set[int] = set()
    if loose and near:
        others = [line.text for line in near.lines if not line.article]
        gone = {loose[i] for i in shared_lines([page.lines[i].text for i in loose], others)}
    return "\n\n".join(line.text for i, line in enumerate(page.lines) if i not in gone)


def _nearest(page: Page, before: Page | None, after: Page | None) -> Page | None:
    """The neighbour on the same host that shares more of the path; the earlier of equals."""
    same = [other for other in (before, after) if other and other.host == page.host]
    return max(same, key=lambda other: len(commonprefix([page.path, other.path])), default=None)


def _copies(a: Page, b: Page) -> bool:
    """Whether both have the same lines, none of them in an article."""
    return a.host == b.host and a.lines == b.lines and not any(line.article for line in a.lines)


def _with_neighbours(pages: Iterator[Page]) -> Iterator[tuple[Page, Page | None, Page | None]]:
    """Each page with those before and after it that aren't copies of it."""
    before, same = None, []
    for after in chain(pages, [None]):
        if same and after and _copies(same[0], after):
            same.append(replace(after, lines=same[0].lines))  # one list for all copies
            continue
        for page in same:
            yield page, before, after
        before, same = same[-1] if same else None, [after]


def _edges(pages: DataFrame) -> DataFrame:
    """Which pages of other ranges the pages at the edges of a range are compared
    with: ``at`` and the ``part`` that needs it, at most two for each.

    ``pages`` has part, at (a number in order), host and same, which is equal and
    not null for copies. Four pages of each range decide: the first and the last,
    and those nearest to them that aren't copies of them.
    """
    place = F.struct("at", "host", "same")
    ends = pages.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    copy = lambda end: F.coalesce((F.col("host") == F.col(f"{end}.host")) & (F.col("same") == F.col(f"{end}.same")), F.lit(False))
    other = lambda end: F.when((F.col("at") != F.col(f"{end}.at")) & ~copy(end), place)
    inner = pages.join(F.broadcast(ends), "part").groupBy("part").agg(F.min(other("first")).alias("next"), F.max(other("last")).alias("previous"))
    parts = ends.join(inner, "part").orderBy("part").collect()

    def found(parts: list, own: str, near: str, beyond: str) -> Iterator[tuple[int, int]]:
        held = None
        for last, part in zip([None, *parts], parts, strict=False):
            edge, before = part[own], last and last[near]
            if before and before["host"] == edge["host"] and before["same"] is not None and before["same"] == edge["same"]:
                before = last[beyond] or held
            held = before if before and before["host"] == edge["host"] else None
            if held:
                yield held["at"], part["part"]

    links = [*found(parts, "first", "last", "previous"), *found(parts[::-1], "last", "first", "next")]
    return pages.sparkSession.createDataFrame(links, "at bigint, part int")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. A null or empty page has an
    empty text. Pages without a URL count as one host. Other columns are not
    read.

    Only pages with text outside an article are compared with others. They are
    dealt out by ranges of host and path, so a large host is spread over tasks;
    pages at the edge of a range are also handed to the range beside it, so texts
    don't depend on the number of ranges.
    """
    place = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
    address = F.coalesce(url, F.lit(""))
    rows = pages.select(
        F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), F.col(page).alias("html"),
        F.lower(F.regexp_extract(address, place, 1)).alias("host"), F.regexp_extract(address, place, 2).alias("path"),
    )

    @F.arrow_udf("array<struct<text:string,article:boolean>>")
    def parsed(pages: pa.Array) -> pa.Array:
        found = [[{"text": line.text, "article": line.article} for line in text_lines(page)] for page in strings(pages)]
        return pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("article", pa.bool_())])))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[Page]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    yield Page(row["key"], row["url"], row["host"], row["path"], [Line(**line) for line in row["lines"]], row["context"])

        done = []
        for page in chain(_with_neighbours(read()), [None]):
            if page and not page[0].context:
                now, before, after = page
                done.append((now.page_id, now.url, main_text(now, _nearest(now, before, after))))
            if len(done) == 256 or page is None and done:
                ids, urls, texts = zip(*done, strict=True)
                yield pa.record_batch({"key": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string()), "text": pa.array(texts, pa.string())})
                done = []

    lines = stored(rows.select("key", "url", "host", "path", parsed("html").alias("lines")), "page-lines")
    loose = F.exists("lines", lambda line: ~line["article"])
    whole = lines.filter(~loose).select("key", "url", F.array_join(F.transform("lines", lambda line: line["text"]), "\n\n").alias("text"))

    order = ["host", "path", "key", "url", F.xxhash64("lines")]
    same = F.when(~F.exists("lines", lambda line: line["article"]), F.xxhash64("lines"))
    ordered = lines.filter(loose).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.select("*", same.alias("same"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "page-order")
    context = ordered.drop("part").join(F.broadcast(_edges(ordered.select("part", "at", "host", "same"))), "at")
    both = ordered.withColumn("context", F.lit(False)).unionByName(context.withColumn("context", F.lit(True)))
    both = both.repartition("part").sortWithinPartitions("part", "at").select("key", "url", "host", "path", "lines", "context")
    found = whole.union(both.mapInArrow(extract, "key bigint, url string, text string"))
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text")
