"""Main text of web pages, by a tree of how each site lays out and fills its pages.

The pages of a host are merged into one tree of elements.  What an element says
varies from page to page or is the same everywhere, and so does the choice of its
parts; normalised entropies over the different pages of a site measure both
(copies of a page say nothing about its frame).  Importance is passed up: a branch
matters as far as the text below it or its layout varies.  Branches that do not
matter are the site's frame and are removed from every page, with the few changing
words in them, such as a date in a menu.  A fixed heading inside a varying text stays.

Elements that name themselves as navigation, adverts, comments and the like are
removed without asking the site, and so is everything outside an article.  A name
alone does not remove what holds the article: layout wrappers have such names too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import settle, split_on_keys
from blotter.llm.url_templates import url_host
from blotter.sources.tables import read_table

#: A branch is judged from this many different pages of a host on, and removed below this importance.
LEAST_PAGES = 10
LEAST_IMPORTANCE = 0.2
#: Varying characters that make a branch matter fully, however much fixed text surrounds them.
ENOUGH_CHARS = 100.0
#: Last steps of element paths: headings and labels, the heading of a page, and elements around whole pages.
TITLES = r"/(h[1-6]|th|dt|caption|figcaption|summary)(\.[^/]*)?$"
PAGE_TITLE = r"/h1(\.[^/]*)?$"
WHOLE_PAGE = r"^$|/(html|body)(\.[^/]*)?$"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of the text.
FRAME = frozenset("head nav footer aside script style noscript template iframe object svg canvas button select "
                  "textarea dialog menu".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
#: Words in a class or id that mark an element as frame.
FRAME_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice popup promo "
                        "related replies respond share sharing sidebar signup social sponsor sponsored subscribe widget".split())
CLOSED_BY_BLOCK = frozenset(("p",))
#: Elements whose end tag may be missing: by start tag, the open ones that it ends, and where the search for them stops.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("td", "th", "tr"))
_PARTS = _ROWS | {"thead", "tbody", "tfoot"}
ENDED_BY = {"li": (frozenset(("li",)), frozenset(("ul", "ol"))), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
            "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "td": (_CELLS, frozenset(("table",))), "th": (_CELLS, frozenset(("table",))),
            "tr": (_ROWS, frozenset(("table",))), **{tag: (_PARTS, frozenset(("table",))) for tag in ("thead", "tbody", "tfoot")}}
#: A form around one of these holds the page and is not an entry form.
PAGE_PARTS = frozenset("article h1 main nav".split())
SPACE = re.compile(r"[\x20\x09-\x0D]+")
NAME = re.compile(r"[a-z]+")
#: First words of the names in a class or id.
LEADING = re.compile(r"(?<!\S)[a-z]+")
#: Words that say what an element has or lacks, not what it is, as in ``no-sidebar``.
HAS_OR_LACKS = re.compile(r"(?<![a-z])(?:no|not|without|hide|has|have|with)[-_]+[a-z]+")


class _Blocks(HTMLParser):
    """Text blocks of one page: ``(path, in an article, text)`` in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, str]] = []
        # tag, path, frame, article, numbers of the elements around it that only a name marks as frame
        self._open: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
        self._text: list[tuple[tuple[int, ...], str]] = []
        self._found: list[tuple[str, bool, list[tuple[tuple[int, ...], str]]]] = []
        self._named = 0
        self._wrappers: set[int] = set()  # named elements that hold an article
        self._forms: set[int] = set()

    def _end_block(self) -> None:
        if self._text:
            path, article = next((x[1], x[3]) for x in reversed(self._open) if x[0] not in INLINE)
            self._found.append((path, article, self._text))
            self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self._end_block()
            if self._open[-1][0] in INLINE or self._open[-1][0] in CLOSED_BY_BLOCK:
                # a block ends an open paragraph and what was left open inside it
                for depth in range(len(self._open) - 1, 0, -1):
                    if self._open[depth][0] in CLOSED_BY_BLOCK:
                        del self._open[depth:]
                        break
                    if self._open[depth][0] not in INLINE:
                        break
        if tag in ENDED_BY:
            ended, around = ENDED_BY[tag]
            first = len(self._open)
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] in around:
                    break
                if self._open[depth][0] in ended:
                    first = depth
            del self._open[first:]
        if tag in VOID:
            return
        _, path, frame, article, named = self._open[-1]
        known = dict(attrs)
        label = f"{known.get('class') or ''} {known.get('id') or ''}".lower()
        frame = (frame or tag in FRAME or (tag == "header" and not article)
                 or (known.get("role") or "").lower() in FRAME_ROLES)
        # an article's class also lists its topics, as in ``category-sharing``
        says = LEADING.findall(label) if tag == "article" else NAME.findall(HAS_OR_LACKS.sub(" ", label))
        if tag in PAGE_PARTS:
            self._wrappers.update(self._forms.intersection(named))
        if tag == "form":
            self._named += 1
            self._forms.add(self._named)
            named = (*named, self._named)
        elif tag not in ("html", "body", "main") and not FRAME_NAMES.isdisjoint(says):
            self._named += 1
            named = (*named, self._named)
        elif named and not frame and (tag == "main" or tag == "article" and all(x[0] != "article" for x in self._open)):
            # articles inside an article are its comments
            self._wrappers.update(named)
        step = tag + "".join("." + name for name in sorted(set(NAME.findall(label))))
        self._open.append((tag, path if tag in INLINE else f"{path}/{step}", frame, article or tag in ("article", "main"), named))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                if tag not in INLINE:
                    self._end_block()
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append((self._open[-1][4], data))

    def close(self) -> None:
        super().close()
        self._end_block()
        told = [named for _, _, parts in self._found for named, data in parts if data.strip()]
        self._wrappers.update(form for form in self._forms if all(form in named for named in told))
        for path, article, parts in self._found:
            text = SPACE.sub(" ", "".join(data for named, data in parts if self._wrappers.issuperset(named))).strip(" ")
            if text:
                self.blocks.append((path, article, text))


def page_blocks(html: str) -> list[tuple[str, str]]:
    """``(element path, text)`` of the blocks that are not frame by name.

    Where articles hold most of a page's text, only the blocks inside them count.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    inside = 2 * sum(len(text) for _, article, text in parser.blocks if article) > sum(len(text) for _, _, text in parser.blocks)
    return [(path, text) for path, article, text in parser.blocks if article or not inside]


def page_elements(pages: DataFrame) -> DataFrame:
    """``site, page, path, says, chars``: the text of every element of each different page of a site, as a hash."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part, rows = batch.slice(start, 200), []
                for site, html in zip(part["site"].to_pylist(), part["html"], strict=True):
                    merged: dict[str, list[str]] = {}
                    whole = hashlib.blake2b(digest_size=8)
                    for path, text in page_blocks(html.as_py() or ""):
                        merged.setdefault(path, []).append(text)
                        whole.update(f"{path}\0{text}\0".encode(errors="surrogatepass"))
                    page = int.from_bytes(whole.digest(), "little", signed=True)
                    rows += [(site, page, path, "\n".join(texts)) for path, texts in merged.items()]
                columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                                 ["site", "page", "path", "text"])

    return (pages.select("site", "html").mapInArrow(paths, "site bigint, page bigint, path string, text string")
            .select("site", "page", "path", F.xxhash64("text").alias("says"), F.length("text").alias("chars")).distinct())


def branches_of(path: Column) -> Column:
    """Keys of the branches that an element lies in, from the whole page down to the element itself."""
    return F.aggregate(F.split(path, "/"), F.array().cast("array<bigint>"), lambda above, step: F.concat(
        above, F.array(F.xxhash64(F.get(above, F.size(above) - 1), step))))


def element_spread(said: DataFrame) -> DataFrame:
    """The merged tree's elements with text: ``site, path, n, chars, entropy``, ``chars`` summed over ``n`` pages."""
    texts = said.groupBy("site", "path", "says").agg(F.count("*").alias("same"), F.max("chars").alias("chars"))
    n, held = F.col("n"), F.col("held")
    return texts.groupBy("site", "path").agg(
        F.sum("same").alias("n"), F.sum(F.col("same") * F.log("same")).alias("held"),
        F.sum(F.col("same") * F.col("chars")).alias("chars")).select(
        "site", "path", "n", "chars", F.when(n > 1, (F.log(n) - held / n) / F.log(n)).otherwise(1.0).alias("entropy"))


def branch_importance(elements: DataFrame, said: DataFrame) -> DataFrame:
    """``site, branch, pages, varying, importance`` of every branch of the merged trees.

    ``varying`` is the text below a branch weighted by its entropy.  The layout of a
    branch varies where a page's having one of its elements cannot be foretold.
    """
    held_by = (said.select("site", "page", F.explode(branches_of(F.col("path"))).alias("branch")).distinct()
               .groupBy("site", "branch").agg(F.count("*").alias("pages")))
    share = F.col("n") / F.col("pages")
    unsure = F.when(share < 1, -share * F.log2(share) - (1 - share) * F.log2(1 - share)).otherwise(0.0)
    # a varying heading names its page, short as it is
    weight = F.when(F.col("path").rlike(PAGE_TITLE), F.greatest("chars", F.col("n") * ENOUGH_CHARS)).otherwise(F.col("chars"))
    below = elements.withColumn("branch", F.explode(branches_of(F.col("path")))).join(held_by, ["site", "branch"])
    content = F.col("varying") / F.least("text", F.col("pages") * ENOUGH_CHARS)
    return (below.groupBy("site", "branch", "pages").agg(
                F.sum(weight * F.col("entropy")).alias("varying"), F.sum(weight).alias("text"), F.avg(unsure).alias("layout"))
            .select("site", "branch", "pages", "varying", F.greatest(content, "layout").alias("importance")))


def site_frames(pages: DataFrame) -> DataFrame:
    """``site, frames``: paths of the elements in branches of a site that do not matter.

    ``pages`` has ``site`` (a 64-bit key) and ``html``.  A branch with half of all
    that varies on a site is never frame.
    """
    said = settle(page_elements(pages))
    elements = settle(element_spread(said))
    branches = settle(branch_importance(elements, said))
    whole = branches.where(F.col("branch") == F.xxhash64(F.lit(""))).select("site", F.col("varying").alias("on_site"))
    frame = branches.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)).join(whole, "site").where(
        2 * F.col("varying") < F.col("on_site")).select("site", "branch")

    above = F.regexp_replace("path", "/[^/]*$", "")
    varied = elements.groupBy("site", above.alias("above")).agg(
        (F.sum(F.col("chars") * F.col("entropy")) / F.sum("chars")).alias("varied"))
    titles = elements.where(F.col("path").rlike(TITLES) & ~above.rlike(WHOLE_PAGE)).withColumn("above", above).join(
        varied.where("varied >= 0.5"), ["site", "above"]).select("site", F.element_at(branches_of(F.col("path")), -1).alias("branch"))
    return (elements.select("site", "path", F.explode(branches_of(F.col("path"))).alias("branch"))
            .join(frame.join(titles, ["site", "branch"], "left_anti"), ["site", "branch"])
            .groupBy("site").agg(F.collect_set("path").alias("frames")))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by line breaks; white space inside a block becomes one
    space.  NULL, empty and pure frame pages have an empty text.  Pages without a
    host form one site.  Repeated rows are extracted alike; an empty table gives
    an empty result.

    Returns ``page_id, url, text, n_chars``.
    """
    keyed = pages.select("page_id", "url", "html", F.xxhash64(url_host(F.col("url"))).alias("site"))
    frames = settle(site_frames(keyed))
    framed, plain = split_on_keys(keyed, "site", frames)
    rows = plain.withColumn("frames", F.array().cast("array<string>")).unionByName(
        framed.join(frames, "site", "left").withColumn("frames", F.coalesce("frames", F.array().cast("array<string>"))).select(*keyed.columns, "frames"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part, texts = batch.slice(start, 200), []
                for html, removed in zip(part["html"], part["frames"].to_pylist(), strict=True):
                    texts.append("\n".join(text for path, text in page_blocks(html.as_py() or "") if path not in removed))
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = rows.select("page_id", "url", "html", "frames").mapInArrow(extract, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_text(read_table(spark, tables_dir, "pages"))
