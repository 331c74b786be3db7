"""Main text of web pages, without what the pages of a host have in common.

How the pages of a host are built is inferred as wrappers: the pages are aligned one after another, which separates fixed
texts from slots. A fixed text belongs to the site if it stands in the same place in most articles of the host. This is counted over
all pages, so that a page that lacks a text or differs there does not decide for the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import stored
from tablediff.sources.tables import read_parquet_table

# Text that is the same in fewer articles than this may be chance.
LEAST_PAGES = 5
# articles aligned to one wrapper
GROUP = 16

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[/!?]?[a-z](?:"[^"]*"|'[^']*'|[^'">])*>|[^<]+|<""",
    re.I | re.S,
)
TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
_NAMES = r"""\b(?:%s)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
NAMES = re.compile(_NAMES % "class|id|role", re.I)
# The id of a heading or paragraph is often made from its words, so it doesn't count.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre".split())
TITLED_NAMES = re.compile(_NAMES % "class|role", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements nested deeper stand side by side.
DEEPEST = 200
# An element that ends the open one of its kind, or a paragraph.
ENDS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

# A list or table belongs to the site only as a whole: single items, such as "yes", may be the same in many articles.
WHOLE = frozenset("ul ol dl table".split())

SITE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
# Names of classes, ids and roles that sites give to what surrounds an article.
SITE_NAMES = """
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent contentinfo cookie cookies
copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social
sponsor sponsored subscribe toolbar
""".split()
# What may follow such a name; "notice-explained" is no notice.
SITE_PARTS = """
area banner bar block body bottom box button buttons container content footer form header icon icons inner item items left
link links list menu message modal overlay panel popup right section slot text title top unit widget wrap wrapper
""".split()
SITE = re.compile(rf"widget(?:-area)?|(?!(?:no|has|with)[-_])(?:[a-z0-9]+[-_])*(?:{'|'.join(SITE_NAMES)})(?:[-_](?:[0-9]+|{'|'.join(SITE_NAMES + SITE_PARTS)}))*", re.I)

# What stands beside an article. An article element in there is a reader's comment or leads to another page.
BESIDE_TAGS = frozenset(["aside", "nav", "footer"])
BESIDE = re.compile(r"(?!(?:.*[-_])?(?:no|has|with)[-_])(?:[a-z0-9]+[-_])*(?:comments?|commentlist|disqus|recommended|related|repl(?:y|ies)|respond|sidebar|teasers?)(?:[-_](?:[0-9]+|area|box|item|list|section|wrapper))*", re.I)


class Element:
    __slots__ = ("tag", "names", "parts", "holds_article")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.holds_article = tag, names, False
        self.parts: list[Element | str] = []

    @property
    def label(self) -> str:
        return f"{self.tag}.{self.names}" if self.names else self.tag

    @property
    def beside(self) -> bool:
        if self.tag in ("page", "html", "body", "main"):
            return False
        return self.tag in BESIDE_TAGS or any(map(BESIDE.fullmatch, self.names.split()))


def parse(page: str) -> Element:
    """The elements and texts of ``page``; unclosed elements end where HTML ends them."""
    root = Element("page")
    open_ = [root]

    def close(tags: set[str], stop: frozenset[str]) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                del open_[i:]
                return
            if open_[i].tag in stop:
                return

    for match in TOKEN.finditer(page):
        token = match[0]
        tag = TAG.match(token)
        if match[1] or token.startswith(("<!", "<?")):
            continue
        if not tag:
            open_[-1].parts.append(html.unescape(token))
            continue
        name = tag[2].lower()
        if tag[1]:
            close({name}, frozenset())
            continue
        if name in ENDS:
            close(set(ENDS[name].split()), frozenset(["ul", "ol", "dl", "table", "select"]))
        elif name not in INLINE:
            close({"p"}, frozenset(["table", "button", "article", "div", "section"]))
        names = " ".join(filter(None, (a or b or c for a, b, c in (TITLED_NAMES if name in TITLED else NAMES).findall(token)))) if "=" in token else ""
        element = Element(name, names)
        open_[-1].parts.append(element)
        if name in ("article", "main") and not any(e.beside for e in (*open_, element)):
            for outer in open_:
                outer.holds_article = True
        if name not in VOID and not token.endswith("/>") and len(open_) < DEEPEST:
            open_.append(element)
    return root


def tidy(text: str) -> str:
    return " ".join(text.split())


class Part:
    """A part of a wrapper: what the pages have in one place."""

    def __init__(self):
        self.pages, self.repeated = 0, False
        self.texts: Counter[bytes | str] = Counter()  # pages that have each text here

    @property
    def fixed(self) -> dict[bytes | str, int]:
        """Texts that pages share, and how many do; without any, the place is a slot for the text of each article."""
        return {text: pages for text, pages in self.texts.items() if pages > 1}


class Wrapper:
    """A regular expression without unions that fits all aligned pages: one part per place, in page order.

    Pages are aligned one after another. Where texts differ, a slot forms; a place that a page has more than once becomes a
    repeated group, and one that a page lacks becomes optional.
    """

    def __init__(self):
        self.pages = 0
        self.parts: dict[str | int, Part] = {}

    def align(self, page: Iterable[tuple[str | int, bytes | str]]) -> None:
        """Make the wrapper fit ``page``, given as places and their texts (or hashes of both)."""
        found: dict[str | int, list[bytes | str]] = {}
        for place, text in page:
            found.setdefault(place, []).append(text)
        added: dict[str | int | None, list[str | int]] = {}  # new places, by the known one before them
        known = None
        for place in found:
            if place in self.parts:
                known = place
            else:
                added.setdefault(known, []).append(place)
        if added:
            order = [*added.get(None, ()), *(q for p in self.parts for q in (p, *added.get(p, ())))]
            self.parts = {place: self.parts.get(place) or Part() for place in order}
        for place, texts in found.items():
            part = self.parts[place]
            part.pages += 1
            part.repeated |= len(texts) > 1
            part.texts.update(set(texts))
        self.pages += 1

    def fixed_texts(self) -> dict[bytes | str, int]:
        """The fixed texts of all places, and how many pages have each."""
        out: Counter[bytes | str] = Counter()
        for part in self.parts.values():
            out.update(part.fixed)
        return dict(out)

    def __str__(self) -> str:
        def show(place, part):
            optional = part.pages < self.pages
            mark = "*" if part.repeated and optional else "+" if part.repeated else "?" if optional else ""
            return f"({place} {'|'.join(sorted(part.fixed)) or '#'}){mark}"

        return "".join(show(*item) for item in self.parts.items())


def placed_lines(page: str) -> list[tuple[str, str]]:
    """The article of ``page``, one line per block, each after the place where it stands.

    If the page marks an article or main part, only text in there counts. Menus, headers, footers, sidebars, notices,
    adverts, forms and comments are known by their tags and names. A header in an article is part of it. The lines of
    a list or table share its place.
    """
    root = parse(page)
    blocks: list[tuple[str, str]] = []
    line: list[str] = []

    def end(place: str) -> None:
        if text := tidy("".join(line)):
            blocks.append((place, text))
        line.clear()

    def walk(element: Element, inside: bool, outer: str, whole: bool) -> None:
        tag = element.tag
        if tag not in ("page", "html", "body", "main") and not element.holds_article:
            heading = inside and tag == "header"
            named = any(SITE.fullmatch(n) for n in element.names.split()) if element.names else False
            if tag == "article" and element.beside or tag in SITE_TAGS and not heading or named and not (inside and "header" in element.names.lower()):
                return
        inside = inside or tag == "article" or tag == "main" and not element.holds_article
        breaks = tag not in INLINE
        place = f"{outer}/{tag}" if breaks and not whole else outer
        whole = whole or tag in WHOLE
        if breaks:
            end(outer)
        if tag == "br":
            line.append(" ")
        for part in element.parts:
            if isinstance(part, Element):
                walk(part, inside, place, whole)
            elif inside or not root.holds_article:
                line.append(part)
        if breaks:
            end(place)

    walk(root, False, "", False)
    return blocks


# A heading in a marked article, which may be the same in many of them.
HEADING = re.compile(r".*/(?:article|main)/(?:.*/)?h[1-6]")


def units(page: str) -> list[tuple[str, bytes | None, str]]:
    """The text of ``page`` in parts that belong to the site or the article as a whole: place, key and text of each.

    A part is a line, or all lines of a list or table. Equal texts in equal places have equal keys. Headings of a marked
    article never belong to the site and have no key.
    """
    out = []
    for place, lines in groupby(placed_lines(page), itemgetter(0)):
        texts = [text for _, text in lines]
        if place.rpartition("/")[2] in WHOLE:
            texts = ["\n".join(texts)]
        heading = HEADING.fullmatch(place)
        out += [(place, None if heading else xxhash.xxh3_128_digest(f"{place}\t{text}"), text) for text in texts]
    return out


def main_text(page: str) -> str:
    """The article of ``page``, one line per block, as far as the page alone tells."""
    return "\n".join(text for _, _, text in units(page))


def sketch(text: str) -> int:
    """A number that texts with nearly the same words mostly share: the least hash of three words in a row."""
    words = text.split()
    chains = map(" ".join, zip(words, words[1:], words[2:]))
    return min(map(xxhash.xxh3_64_intdigest, chains), default=xxhash.xxh3_64_intdigest(text))


def _host():
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))


PARTS = """page_id bigint, url string, host string, article bigint, parts array<struct<place: bigint, key: binary, text: string>>,
longest array<struct<key: binary, sketch: bigint>>"""


def page_parts(pages: DataFrame) -> DataFrame:
    """Every page taken apart once: its ``parts``, sketches of its ``longest`` ones and, from these, a number for its ``article``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, parts, longest = [], [], []
            for page in batch.column("html"):
                found = units(page.as_py() or "")
                texts = {key: text for _, key, text in found if key}
                top = [(k, sketch(texts[k]) >> 1) for k in sorted(texts, key=lambda k: (-len(texts[k]), k))[:3]]
                articles.append(xxhash.xxh3_64_intdigest(str([s for _, s in top])) >> 1)
                parts.append([{"place": xxhash.xxh3_64_intdigest(place) >> 1, "key": key, "text": text} for place, key, text in found])
                longest.append([{"key": k, "sketch": s} for k, s in top])
            part = pa.struct([("place", pa.int64()), ("key", pa.binary()), ("text", pa.string())])
            top = pa.struct([("key", pa.binary()), ("sketch", pa.int64())])
            columns = [pa.array(articles, pa.int64()), pa.array(parts, pa.list_(part)), pa.array(longest, pa.list_(top))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["page_id", "url", "host", "article", "parts", "longest"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", _host().alias("host"), "html").mapInArrow(run, PARTS)


def wrapper_texts(parts: DataFrame) -> DataFrame:
    """``host, proposed``: keys of the texts that are fixed in the wrappers of the host.

    A host's articles are spread over groups of about ``GROUP``, and each group has its wrapper. A text counts where two
    articles of a group share it, so it misses at most one article per group. Any text of most articles is
    among the proposed ones, which are at most a few times as many as an article has parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (host, _), pages in groupby(rows, itemgetter(0, 1)):
            wrapper = Wrapper()
            for _, copies in groupby(pages, itemgetter(2)):
                wrapper.align(dict.fromkeys((part["place"], part["key"]) for *_, page in copies for part in page))
            fixed = wrapper.fixed_texts()
            columns = [pa.array([host] * len(fixed), pa.string()), pa.array(fixed.keys(), pa.binary()), pa.array(fixed.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "key", "n"])

    # copies of a page count once, so that a page copied very often is no burden
    keyed = F.transform(F.filter("parts", lambda p: p["key"].isNotNull()), lambda p: F.struct(p["place"].alias("place"), p["key"].alias("key")))
    pages = parts.where("host != ''").select("host", "article", keyed.alias("page")).distinct()
    articles = parts.where("host != ''").select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    hosts = stored(articles.withColumn("groups", F.ceil(F.col("articles") / GROUP)))
    dealt = pages.join(hosts, "host").select("host", F.expr("article % groups").alias("group"), "article", "page")
    dealt = dealt.repartition("host", "group").sortWithinPartitions("host", "group", "article")
    found = dealt.mapInArrow(run, "host string, key binary, n bigint").groupBy("host", "key").agg(F.sum("n").alias("n"))
    return found.join(hosts, "host").where("2 * (n + groups) > articles").groupBy("host").agg(F.collect_list("key").alias("proposed"))


def site_texts(parts: DataFrame) -> DataFrame:
    """``host, fixed``: keys of the texts that belong to each host and not to its articles, if there are any.

    Wrappers propose them, and all pages of the host confirm: a text is the host's if it stands in the same place in most
    of its articles, and in at least ``LEAST_PAGES``. Copies of an article count as one: articles are told apart by the two longest
    parts of the page besides the text in question, as one of them may be the site's too.
    """
    keys = F.array_intersect(F.transform("parts", lambda p: p["key"]), F.col("proposed"))
    others = lambda key: F.slice(F.filter("longest", lambda t: t["key"] != key), 1, 2)
    sketches = lambda key: F.xxhash64(F.transform(others(key), lambda t: t["sketch"]))
    rows = parts.join(stored(wrapper_texts(parts)), "host")
    seen = rows.select("host", F.explode(F.transform(keys, lambda k: F.struct(k.alias("key"), sketches(k).alias("article")))).alias("s"))
    counts = seen.select("host", "s.*").distinct().groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    hosts = parts.where("host != ''").select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    return counts.join(hosts, "host").where("2 * n > articles").groupBy("host").agg(F.collect_list("key").alias("fixed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``; other columns are ignored.

    A page whose html is NULL or has no article has an empty text. Rows that repeat a page have the same text.
    """
    parts = stored(page_parts(pages))
    rows = parts.select("page_id", "url", "host", "parts").join(stored(site_texts(parts)), "host", "left")
    own = F.filter("parts", lambda p: p["key"].isNull() | F.col("fixed").isNull() | ~F.array_contains("fixed", p["key"]))
    text = F.array_join(F.transform(own, lambda p: p["text"]), "\n")
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_parquet_table(spark, data_dir, "pages"))
