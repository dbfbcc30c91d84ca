"""Main text of web pages.

Markup tells the article from declared page furniture.  Text that is neither is
judged by its host: its words and those of the furniture form one token stream
for each page, the suffixes of a host's streams are sorted, and long runs that
also stand on other pages are boilerplate.  Only runs of a page's own remain.

Articles are compared across their host too.  They may quote each other, so there
only a run that stands in every article of the host is boilerplate, such as
a notice that the site's template puts into each of them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.contamination import joined_runs
from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.session import ship_barograph

LEAST_RUN = 8
SUFFIX_WORDS = 64
LEAST_ARTICLES = 10

ARTICLE, PLAIN, FURNITURE = 0, 1, 2

# One piece of markup: a comment or declaration, an element whose content isn't text, or a tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset("nav footer aside form button menu dialog head".split())
_HINT = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notices?|gdpr|newsletter|subscribe|"
    r"sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|comments?|respond|share|sharing|social|related|recommended|popup|modal|"
    r"footer|header|masthead|pagination|pager|login|signup|search|widget|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("body", "html", "main", "article") or not attributes:
        return False
    return any(_FURNITURE_NAME.search(next(filter(None, m.groups()), "")) for m in _HINT.finditer(attributes))


def page_blocks(source: str | None) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with its kind: ARTICLE, PLAIN or FURNITURE.

    White space in a block is one space.  Where the page has no article element
    but a main one, that counts as the article.  An element left open ends with its parent.
    """
    source = source or ""
    article_tag = next((t for t in ("article", "main") if re.search(rf"<{t}[\s>]", source, re.I)), None)
    out: list[tuple[int, str]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool]] = []
    articles = furniture = at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((FURNITURE if furniture else ARTICLE if articles else PLAIN, text))

    def close(k: int) -> None:
        nonlocal articles, furniture
        for tag, marks in open_tags[k:]:
            articles -= tag == article_tag
            furniture -= marks
        del open_tags[k:]

    for m in _MARKUP.finditer(source):
        parts.append(source[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            if m[1]:
                parts.append(" ")
            continue
        if tag in _INLINE and not m[4].strip() and not (m[2] and (tag, True) in open_tags):
            if tag == "br":
                parts.append(" ")
            continue
        if tag not in _INLINE:
            end_block()
        if m[2]:
            k = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if k is not None:
                if tag in _INLINE and open_tags[k][1]:
                    end_block()
                close(k)
            continue
        marks = _is_furniture(tag, m[4], articles > 0)
        if tag in _VOID or (tag in _INLINE and not marks):
            if tag == "br":
                parts.append(" ")
            continue
        if tag in _INLINE:
            end_block()
        elif open_tags and open_tags[-1][0] == "p":
            close(len(open_tags) - 1)
        open_tags.append((tag, marks))
        articles += tag == article_tag
        furniture += marks
    parts.append(source[at:])
    end_block()
    return out


_PAGE = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("text", pa.string()), ("has_article", pa.bool_())]
    + [("plain", pa.list_(pa.string())), ("furniture", pa.list_(pa.string()))]
)


def split_pages(pages: DataFrame) -> DataFrame:
    """Each page (page_id, url, html) as its article ``text`` and, outside it, ``plain`` and ``furniture`` blocks.

    On a page with an article, text outside is furniture whether declared or not.
    """

    def make():
        def split(rows: dict) -> dict:
            out = {name: [] for name in _PAGE.names}
            for page_id, url, source in zip(rows["page_id"], rows["url"], rows["html"]):
                blocks = page_blocks(source)
                article = [t for kind, t in blocks if kind == ARTICLE]
                plain = [] if article else [t for kind, t in blocks if kind == PLAIN]
                rest = [t for kind, t in blocks if kind == FURNITURE or (article and kind == PLAIN)]
                host = re.sub(r"^[a-zA-Z]+://", "", url or "").split("/")[0].lower()
                for name, value in zip(out, (page_id, url, host, "\n\n".join(article), bool(article), plain, rest)):
                    out[name].append(value)
            return out

        return split

    return map_batches(pages.select("page_id", "url", "html"), make, _PAGE)


_RUN = pa.schema([("host", pa.string()), ("block_key", pa.string()), ("at", pa.int64()), ("length", pa.int64())])


def follow_neighbours(batches: Iterable[pa.RecordBatch], least_run: int = LEAST_RUN) -> Iterator[pa.RecordBatch]:
    """Length of the run that begins at each of the sorted suffixes, all of which share ``least_run`` words with another page.

    It is the longest common start with a neighbour on another page.  Only one
    suffix is carried from batch to batch, however many begin alike.
    """
    last, length = None, least_run

    def row(suffix: dict, length: int) -> dict:
        return {c: suffix[c] for c in ("host", "block_key", "at")} | {"length": length}

    for batch in batches:
        out = []
        for this in batch.to_pylist():
            common = least_run
            if last is not None:
                a, b = last["suffix"], this["suffix"]
                pages = [x[c] for x in (last, this) for c in ("least_page", "greatest_page")]
                if last["host"] == this["host"] and min(pages) != max(pages):
                    common = max(common, next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))
                out.append(row(last, max(length, common)))
            last, length = this, common
        yield pa.RecordBatch.from_pylist(out, schema=_RUN)
    if last is not None:
        yield pa.RecordBatch.from_pylist([row(last, length)], schema=_RUN)


def repeated_runs(blocks: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """Runs of ``least_run`` words or more that blocks share with other pages of their host.

    ``blocks``: host, block and the least and greatest page signature that has it,
    one row for each distinct block of a host.  The least and greatest page of
    all suffixes with the same first ``least_run`` words tell whether other pages
    have them too.  Those suffixes are sorted in parts, and each is compared with
    its neighbours.  Returns host, ``block_key``, the block's MD5 digest, and ``runs``,
    the covered word positions [start, end).  A run is followed for at most
    ``SUFFIX_WORDS`` words from each start, and the next starts carry it on, also
    where a part ends.
    """
    ship_barograph(blocks.sparkSession)
    pages = ["least_page", "greatest_page"]
    suffixes = (
        blocks.select("host", F.md5("block").alias("block_key"), *pages, F.split("block", " ").alias("words"))
        .filter(F.size("words") >= least_run)
        .select("host", "block_key", *pages, F.explode(F.sequence(F.lit(0), F.size("words") - least_run)).alias("at"), "words")
        .select("host", "block_key", *pages, F.col("at").cast("long").alias("at"), F.slice("words", F.col("at") + 1, SUFFIX_WORDS).alias("suffix"))
        .withColumn("start", F.md5(F.array_join(F.slice("suffix", 1, least_run), " ")))
    )
    starts = suffixes.groupBy("host", "start").agg(F.min("least_page").alias("least"), F.max("greatest_page").alias("greatest"))
    shared = suffixes.join(starts.filter("least < greatest").select("host", "start"), ["host", "start"], "left_semi")
    ordered = shared.select("host", "block_key", *pages, "at", "suffix").sortWithinPartitions("host", "suffix")
    found = ordered.mapInArrow(lambda batches: follow_neighbours(batches, least_run), "host string, block_key string, at long, length long")
    return found.groupBy("host", "block_key").agg(F.collect_list(F.array(F.col("at"), F.col("at") + F.col("length"))).alias("runs"))


def _outside(words: list[str], runs: list[list[int]]) -> list[str]:
    """The words that no run [start, end) covers."""
    at, kept = 0, []
    for start, end in joined_runs(runs):
        kept += words[at:start]
        at = end
    return kept + words[at:]


def _starts(words: list[str], least_run: int) -> list[str]:
    """The first ``least_run`` words of each suffix that has as many."""
    return [" ".join(words[at : at + least_run]) for at in range(len(words) - least_run + 1)]


_SUFFIXES = pa.schema(
    [("host", pa.string()), ("n_articles", pa.int64()), ("start", pa.string()), ("first", pa.list_(pa.string())), ("last", pa.list_(pa.string()))]
)


def template_runs(articles: DataFrame, least_run: int = LEAST_RUN, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """Runs of ``least_run`` words or more that stand in every article (host, text) of a host.

    Returns host and ``runs``, lists of words.  Hosts with fewer than ``least_articles``
    different articles have none, and articles too short for a run don't count.
    What is in every article is in the shortest, so only suffixes that begin like one of that
    article are compared.  All suffixes with the same start share what the first
    and the last of them in sorted order share.
    """
    version = F.struct(F.char_length("text").alias("size"), F.xxhash64("text").alias("digest"))
    long_enough = F.col("text").rlike(f"(?<![^ \\n])([^ \\n]++ ){{{least_run - 1}}}[^ \\n]")
    able = articles.filter(long_enough).select("host", "text", version.alias("version"))
    hosts = able.groupBy("host").agg(F.count("*").alias("n_articles"), F.count_distinct("version").alias("n_versions"), F.min("version").alias("version"))
    hosts = stage(hosts.filter(F.col("n_versions") >= least_articles), "article-hosts")
    shortest = able.join(hosts, ["host", "version"]).groupBy("host", "n_articles").agg(F.first("text").alias("shortest"))

    def make():
        def compare(rows: dict) -> dict:
            out = {name: [] for name in _SUFFIXES.names}
            known = {}
            for host, n_articles, text, least in zip(rows["host"], rows["n_articles"], rows["text"], rows["shortest"]):
                if host not in known:
                    known[host] = {start for block in least.split("\n\n") for start in _starts(block.split(" "), least_run)}
                suffixes: dict[str, tuple[list[str], list[str]]] = {}
                for words in (block.split(" ") for block in text.split("\n\n")):
                    for at, start in enumerate(_starts(words, least_run)):
                        if start in known[host]:
                            suffix = words[at : at + SUFFIX_WORDS]
                            first, last = suffixes.get(start, (suffix, suffix))
                            suffixes[start] = min(first, suffix), max(last, suffix)
                for start, (first, last) in suffixes.items():
                    for name, value in zip(out, (host, n_articles, start, first, last)):
                        out[name].append(value)
            return out

        return compare

    suffixes = map_batches(able.join(stage(shortest, "shortest-articles"), "host").select("host", "n_articles", "text", "shortest"), make, _SUFFIXES)
    shared = suffixes.groupBy("host", "n_articles", "start").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    parted = F.array_position(F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    length = F.when(parted == 0, F.size("first")).otherwise(parted - 1)
    return shared.filter("n = n_articles").groupBy("host").agg(F.collect_list(F.slice("first", 1, length)).alias("runs"))


def without_template(articles: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """Articles (page_id, url, host, text) without the runs that every article of their host has.

    An article that would lose more than half of its words stays whole: such
    runs are then a text that the host has in several versions.
    """
    runs = stage(template_runs(articles, least_run), "template-runs")

    def make():
        def cut(rows: dict) -> dict:
            texts = []
            for text, shared in zip(rows["text"], rows["runs"]):
                lengths = {" ".join(run[:least_run]): len(run) for run in shared}
                blocks = [block.split(" ") for block in text.split("\n\n")]
                kept = [
                    _outside(words, [[at, at + lengths[start]] for at, start in enumerate(_starts(words, least_run)) if start in lengths])
                    for words in blocks
                ]
                whole = 2 * sum(map(len, kept)) < sum(map(len, blocks))
                texts.append(text if whole else "\n\n".join(" ".join(words) for words in kept if words))
            return {"page_id": rows["page_id"], "url": rows["url"], "text": texts}

        return cut

    touched = articles.join(runs, "host").select("page_id", "url", "text", "runs")
    texts = map_batches(touched, make, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]))
    return articles.join(runs, "host", "left_anti").select("page_id", "url", "text").unionByName(texts)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html): blocks joined by an empty line, empty where there is none.

    Articles lose the runs that every article of their host has.  Pages without an
    article keep the words of their plain blocks outside the host's repeated runs.  Pages that agree in all their plain text count as one page,
    so a copied article isn't taken for boilerplate.  Page ids must be unique.
    """
    split = stage(split_pages(pages), "page-blocks")
    signature = F.when(F.size("plain") > 0, F.xxhash64("plain")).otherwise(F.col("page_id"))
    blocks = (
        split.select("host", signature.alias("page"), F.explode(F.concat("plain", "furniture")).alias("block"))
        .groupBy("host", "block")
        .agg(F.min("page").alias("least_page"), F.max("page").alias("greatest_page"))
    )
    runs = repeated_runs(blocks)
    own = split.filter("size(plain) > 0").select("page_id", "host", F.posexplode("plain").alias("place", "block"))

    def make():
        def cut(rows: dict) -> dict:
            texts = [" ".join(_outside(block.split(" "), covered or [])) for block, covered in zip(rows["block"], rows["runs"])]
            return {"page_id": rows["page_id"], "place": rows["place"], "text": texts}

        return cut

    cut = map_batches(
        own.withColumn("block_key", F.md5("block")).join(runs, ["host", "block_key"], "left").select("page_id", "place", "block", "runs"),
        make,
        pa.schema([("page_id", pa.int64()), ("place", pa.int32()), ("text", pa.string())]),
    )
    unique = cut.filter("text <> ''").groupBy("page_id").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("kept"))
    text = F.coalesce(F.array_join(F.col("kept.text"), "\n\n"), F.lit(""))
    articles = without_template(split.filter("has_article"))
    none = split.filter("NOT has_article AND size(plain) = 0").select("page_id", "url", "text")
    rest = split.filter("size(plain) > 0").join(unique, "page_id", "left").select("page_id", "url", text.alias("text"))
    return articles.unionByName(none).unionByName(rest).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(read_text_table(spark, data_dir, "pages", "page_id", "url", "html"))
