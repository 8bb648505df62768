"""Main text of web pages, taken from the container that a host's pages agree on.

Pages of one site share a template, so the place of the article is better decided
by all of them than by each alone:

1. every page scores its containers by the running text they hold outside links,
   menus, forms, notices and the like, and votes for the path of the best one. A
   path lists tags and classes from the page's root, with digits generalised, such
   as ``body/div.post-#/article``. Containers beside the best one that also hold
   long paragraphs get a lesser vote;
2. Spark adds up the votes of each host. It also counts how many different texts
   stand at each path: where pages have the same few texts though their articles
   differ, the path holds boilerplate;
3. every page is read again. Its text is what stands in the containers at the
   host's winning path, and at the paths beside it for which most of the same pages
   voted, without the host's boilerplate. A page without the winning path uses its
   own best container.

Text is cut into blocks at block-level tags. White space within a block becomes
one space, and blocks are joined in page order by one space.

Defined results: a null or empty page gives empty text; a page without block
containers gives all its text outside menus, forms and the like; pages whose URL
is null or has no host vote together; a tag cut off by the end of the page is
dropped.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.columns import as_row, limit_batches
from rosterkit.llm.words import pieces
from rosterkit.session import stage

CONTAINERS = set("html body main article section div table td center details ul ol dl blockquote figure".split())
# Elements whose whole content is never part of the main text.
ASIDE = set(
    "head nav header footer aside form noscript template button select textarea svg math iframe object"
    " audio video canvas menu dialog script style title".split()
)
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr th caption figcaption pre address hr br option legend summary".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that have no content and no end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be missing, and the start tags that end them.
ENDED_BY = {
    "p": set(
        "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3"
        " h4 h5 h6 header hr li dt dd main menu nav ol p pre search section summary table ul".split()
    ),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
ENDING = set().union(*ENDED_BY.values())
# Words in class, id and role that mark such content on any element.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies"
    " consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login paywall"
    " sidebar sidenav menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar topbar masthead header"
    " footer copyright comment comments disqus reply replies respond share sharing social related recommended"
    " recommendations trending widget widgets skip search complementary contentinfo".split()
)
# Classes like "with-sidebar" or "sidebar-layout" describe a page, not the element's content.
LAYOUT_WORDS = {"with", "has", "no", "without", "layout"}
# The header of one of these holds the article's title.
ARTICLE_WORDS = {"article", "post", "entry", "story"}
# A container beside the best one counts as part of the article from this many
# letters a block on, and from this share of the best one's text.
LONG_BLOCK = 120
SIDE_SHARE = 0.1
# Boilerplate has at most one text for this many pages and different articles.
PAGES_PER_TEXT = 4
# Paths on fewer of a host's pages than one in this many aren't judged.
RARE_PATH = 20
_CUT_TAG = re.compile(r"<[!/a-zA-Z][^<>]*\Z")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")


def _is_aside(names: list[str]) -> bool:
    for name in names:
        words = [w.lower() for w in _WORD.findall(name)]
        if not words or LAYOUT_WORDS.intersection(words):
            continue
        if words[-1] == "header" and ARTICLE_WORDS.intersection(words):
            continue
        if words[0] in ASIDE_WORDS or words[-1] in ASIDE_WORDS:
            return True
    return False


class Page(HTMLParser):
    """The text blocks of a page and the containers they lie in.

    ``blocks`` has (text, container, heading, letters outside links);
    ``containers`` has (path, parent, aside) and starts with the root; ``tags`` has
    the tag of each.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.containers: list[tuple[str, int, bool]] = [("", -1, False)]
        self.tags = [""]
        self.blocks: list[tuple[str, int, bool, int]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._text: list[str] = []
        self._plain, self._links, self._heading = 0, 0, False
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._open[-1][1], self._heading, self._plain))
        self._text, self._plain = [], 0

    def _end_unclosed(self, tag: str) -> None:
        """Close the elements without end tag that end where ``tag`` starts."""
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0]
            if tag in ENDED_BY.get(name, ()):
                self._end_block()
                del self._open[i:]
            elif name != "div" and (name in CONTAINERS or name in ASIDE):
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._links += 1
            return
        if tag == "body":  # whatever was open belongs to the head
            self._end_block()
            del self._open[1:]
        if tag in ENDING:
            self._end_unclosed(tag)
        names = [v for k, v in attrs if k in ("class", "id", "role") and v and tag not in VOID]
        titled = tag == "header" and any(name in ("article", "main") for name, _ in self._open)
        aside = (tag in ASIDE and not titled) or (
            bool(names) and tag not in ("html", "body", "main", "article") and _is_aside(" ".join(names).split())
        )
        if aside or titled or tag in CONTAINERS:
            self._end_block()
            parent = self._open[-1][1]
            path, _, within = self.containers[parent]
            classes = sorted(_DIGITS.sub("#", c) for k, v in attrs if k == "class" and v for c in v.split())
            self.containers.append((f"{path}/{'.'.join([tag, *classes])}", parent, aside or within))
            self.tags.append(tag)
            self._open.append((tag, len(self.containers) - 1))
            self._links = 0
        elif tag in BLOCKS:
            self._end_block()
        if tag in BLOCKS:
            self._heading = tag in HEADINGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
            return
        at = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
        if at or tag in BLOCKS:
            self._end_block()
            self._heading = False
        if at:
            del self._open[at:]

    def handle_data(self, data: str) -> None:
        if not self.containers[self._open[-1][1]][2]:
            self._text.append(data)
            if not self._links and any(map(str.isalnum, data)):
                self._plain += len(data)

    def _weights(self) -> tuple[list[int], list[int]]:
        """Letters outside links in each container, with and without headings."""
        all_text, running = [0] * len(self.containers), [0] * len(self.containers)
        for _, at, heading, plain in self.blocks:
            all_text[at] += plain
            running[at] += 0 if heading else plain
        for at in range(len(self.containers) - 1, 0, -1):
            parent = self.containers[at][1]
            all_text[parent] += all_text[at]
            running[parent] += running[at]
        return all_text, running if running[0] else all_text

    def best_container(self) -> int:
        """The outermost ``article`` around most of the page's running text, or else
        the largest container below ``main`` or the body that adds nothing but
        headings to the innermost one with most of that text."""
        _, weight = self._weights()
        best = max((i for i in range(len(weight)) if 10 * weight[i] >= 7 * weight[0]), default=0)
        around = [best]
        while around[-1]:
            around.append(self.containers[around[-1]][1])
        articles = [i for i in around if self.tags[i] == "article"]
        if articles:
            return articles[-1]
        for i in around[1:]:
            if self.tags[i] in ("main", "body", "html", "") or weight[i] > weight[best]:
                break
            best = i
        return self._with_title(best)

    def _with_title(self, best: int) -> int:
        """The parent of ``best`` if headings are all that it adds."""
        all_text, weight = self._weights()
        parent = self.containers[best][1]
        return parent if best and weight[parent] == weight[best] and all_text[parent] > all_text[best] else best

    def beside(self, best: int) -> list[int]:
        """The containers next to ``best`` that hold long paragraphs as well."""
        _, weight = self._weights()
        parent = self.containers[best][1]
        if not best or self.tags[best] == "article":
            return []
        number = [0] * len(self.containers)
        for _, at, heading, plain in self.blocks:
            number[at] += plain > 0 and not heading
        for at in range(len(number) - 1, 0, -1):
            number[self.containers[at][1]] += number[at]
        return [
            i for i, (_, up, _) in enumerate(self.containers)
            if up == parent and i != best and weight[i] >= max(SIDE_SHARE * weight[best], LONG_BLOCK * number[i], 1)
        ]

    def fingerprints(self) -> list[int]:
        """A number for all text in each container, 0 if there is none."""
        prints = [0] * len(self.containers)
        for text, at, _, _ in self.blocks:
            prints[at] = crc32(text.encode("utf-8", "replace"), prints[at]) or 1
        for at in range(len(prints) - 1, 0, -1):
            if prints[at]:
                parent = self.containers[at][1]
                prints[parent] = crc32(prints[at].to_bytes(4, "big"), prints[parent]) or 1
        return prints

    def text(self, paths: Collection[str] = (), boilerplate: Collection[str] = ()) -> str:
        """The text in the containers at ``paths``, of which the first decides, or
        else in the best one; never that at the ``boilerplate`` paths."""
        if paths and any(path == paths[0] for path, _, _ in self.containers):
            chosen = {i for i, (path, _, _) in enumerate(self.containers) if path in paths}
        else:
            chosen = {self.best_container()}
        for i, (path, parent, _) in enumerate(self.containers):
            if parent in chosen:
                chosen.add(i)
            if path in boilerplate:
                chosen.discard(i)
        return " ".join(text for text, at, _, _ in self.blocks if at in chosen)


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, empty if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(host, F.lit(""))


VOTES = "host string, path string, best int, beside int, text bigint, page bigint"


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and path with text: its votes, and fingerprints of the text there
    and of the page."""
    for batch in pieces(batches, "html"):
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = Page(html or "")
            best, prints = page.best_container(), page.fingerprints()
            beside = {page.containers[i][0] for i in page.beside(best)}
            texts: dict[str, int] = {}
            for (path, _, _), text in zip(page.containers, prints):
                if text:
                    texts[path] = crc32(text.to_bytes(4, "big"), texts.get(path, 0))
            winner = page.containers[best][0]
            rows += [(host, path, int(path == winner != ""), int(path in beside), text, prints[0]) for path, text in texts.items()]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        names = [column.split()[0] for column in VOTES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """What the pages of each ``host`` agree on: ``paths`` of the article, the winning
    one first, and paths of ``boilerplate``."""
    rows = pages.select(url_host(pages[url]).alias("host"), pages[html].alias("html"))
    votes = rows.mapInArrow(_votes, VOTES).groupBy("host", "path").agg(
        F.sum("best").alias("best"),
        F.sum("beside").alias("beside"),
        F.count(F.lit(1)).alias("seen"),
        F.approx_count_distinct("text").alias("texts"),
        F.approx_count_distinct("page").alias("pages"),
    )
    votes = stage(votes, "path-votes")
    winner = F.max(F.struct("best", "path", "texts")).alias("winner")
    hosts = votes.groupBy("host").agg(winner, F.sum("best").alias("voters")).where("winner.best > 0")
    # A path on a stated share of the pages: so there are few of them, however large the host is.
    common = votes.where("path <> ''").join(hosts, "host").where(F.col("seen") * RARE_PATH >= F.col("voters"))
    inside_out = F.startswith(F.concat("winner.path", F.lit("/")), F.concat("path", F.lit("/")))
    repeated = ~inside_out & (F.col("texts") * PAGES_PER_TEXT <= F.least("pages", "winner.texts"))
    joins = ~inside_out & ~repeated & (F.col("beside") * 2 > F.col("winner.best"))
    judged = common.groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(joins, F.col("path")))).alias("beside"),
        F.sort_array(F.collect_list(F.when(repeated, F.col("path")))).alias("boilerplate"),
    )
    none = F.array().cast("array<string>")
    return hosts.join(judged, "host", "left").select(
        "host",
        F.concat(F.array("winner.path"), F.coalesce("beside", none)).alias("paths"),
        F.coalesce("boilerplate", none).alias("boilerplate"),
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        columns = [batch.column(name).to_pylist() for name in ("html", "paths", "boilerplate")]
        texts = [Page(html or "").text(paths or (), boilerplate or ()) for html, paths, boilerplate in zip(*columns)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Every page as ``row`` (all columns but the HTML) with its main ``text``."""
    limit_batches(pages.sparkSession)
    # Once written, the table's size is known, so Spark broadcasts it only if it is small.
    paths = stage(host_paths(pages, url, html), "host-paths")
    rows = pages.select(
        as_row(pages, [c for c in pages.columns if c != html]), url_host(pages[url]).alias("host"), pages[html].alias("html")
    )
    located = rows.join(paths, "host", "left").select("row", "html", "paths", "boilerplate")
    return located.mapInArrow(_extract, located.select("row", F.lit("").alias("text")).schema)


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
