"""URL filtering by path templates.

Explicit rules decide first; the longest that fits wins.  The rest is judged by a
tree of path templates per host.  Variable segments (numbers, long or coded
words) become wildcards.  A path without labelled URLs borrows those of the same
path on other hosts.  Sibling branches whose labelled URLs are bad about as often
are merged into one wildcard, level by level.  A template is rejected when most of
its labelled URLs are bad; one without any is allowed, whatever other sites hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import settle
from blotter.sources.tables import read_table

#: Action, host and start of the path; a rule holds for all subdomains.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Levels of the tree; the last one holds the rest of the path.
LEVELS = 3
#: Standard errors between the shares of bad URLs that keep a branch apart from its siblings.
APART = 2.0
#: Allowed URLs that siblings count as having besides their labelled ones, and the most that a path borrows.
PRIOR = 20.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for action, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(action).alias("verdict"))).otherwise(found)
    return found


def path_segments(path: Column) -> list[Column]:
    """The levels of a path, variable segments as wildcards; a file's extension stays."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    coded = F.transform(parts, lambda part: F.when(
        part.rlike(r"^[^.]*\d[^.]*(\.\w{1,5})?$") | (F.length(part) > 24),
        F.concat(F.lit("*"), F.regexp_extract(part, r"(\.\w{1,5})?$", 0))).otherwise(part))
    first = [F.coalesce(F.get(coded, F.lit(level)), F.lit("")) for level in range(LEVELS - 1)]
    return [*first, F.array_join(F.slice(coded, F.lit(LEVELS), F.greatest(F.size(coded), F.lit(0))), "/")]


def borrow_labels(tree: DataFrame) -> DataFrame:
    """``tree`` (``host, level0.., bad, judged``) where paths without labelled URLs have those of other hosts.

    Every other host counts as one URL, so that a large site does not speak for
    all.  A path of wildcards only is no likeness between hosts and borrows nothing.
    """
    levels = [f"level{n}" for n in range(LEVELS)]
    named = F.concat_ws("/", *levels).rlike("(^|/)[^/*]")
    lent = tree.where(named & (F.col("judged") > 0)).groupBy(*levels).agg(
        F.avg(F.col("bad") / F.col("judged")).alias("share"), F.least(F.count("*"), F.lit(PRIOR)).alias("hosts"))
    borrows = (F.col("judged") == 0) & F.col("hosts").isNotNull()
    return tree.join(lent, levels, "left").select(
        "host", *levels, F.when(borrows, F.col("share") * F.col("hosts")).otherwise(F.col("bad")).alias("bad"),
        F.when(borrows, F.col("hosts")).otherwise(F.col("judged")).alias("judged"))


def distinct_branches(tree: DataFrame, above: list[str], level: str) -> DataFrame:
    """``above, level`` of the branches whose labelled URLs are bad more or less often than those of their siblings."""
    branches = tree.where("judged > 0").groupBy(*above, level).agg(F.sum("bad").alias("bad"), F.sum("judged").alias("judged"))
    parents = branches.groupBy(*above).agg(F.sum("bad").alias("all_bad"), F.sum("judged").alias("all_judged"))
    bad, judged = F.col("bad"), F.col("judged")
    others = F.col("all_judged") - judged + PRIOR
    rest = (F.col("all_bad") - bad) / others
    pooled = F.col("all_bad") / (judged + others)
    error = F.sqrt(pooled * (1 - pooled) * (1 / judged + 1 / others))
    return branches.join(parents, above).where(F.abs(bad / judged - rest) > APART * error).select(*above, level)


def template_verdicts(urls: DataFrame) -> DataFrame:
    """Templates of ``urls`` (``host, level0.., bad``; ``bad`` is 0, 1 or NULL) with their share of bad URLs.

    One allowed URL is added to each template's labelled ones, so a single bad one rejects nothing.
    Labels are summed per branch and joined back, so no task holds the whole tree of a large host.

    Returns one row per ``host`` and original levels with its merged ``template`` and ``bad_share``.
    """
    levels = [f"level{n}" for n in range(LEVELS)]
    tree = settle(borrow_labels(urls.groupBy("host", *levels).agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("judged"))))
    above = ["host"]
    for level in levels:
        apart = settle(distinct_branches(tree, above, level)).withColumn("apart", F.lit(True))
        tree = tree.join(apart, [*above, level], "left").withColumn(
            f"{level}_merged", F.when(F.col("apart") | (F.col(level) == ""), F.col(level)).otherwise("*")).drop("apart")
        above.append(f"{level}_merged")
    shares = settle(tree.where("judged > 0").groupBy(*above).agg((F.sum("bad") / (F.sum("judged") + 1)).alias("bad_share")))
    return tree.join(shares, above, "left").select(
        "host", *levels, F.concat(F.lit("/"), F.array_join(F.filter(F.array(*above[1:]), lambda x: x != ""), "/")).alias("template"),
        F.coalesce("bad_share", F.lit(0.0)).alias("bad_share"))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id, url`` and, if known, ``bad``: 0 or 1).

    The host follows the first ``://`` in lower case; the path ends before ``?``
    or ``#``.  NULL and texts without ``://`` have neither and belong to one
    template.  Without a column ``bad`` the URLs that rules decide serve as labelled
    examples.  Repeated rows are judged alike; an empty table gives an empty result.

    Returns ``page_id, host, path, rule, verdict, template, bad_share``.
    """
    levels = [f"level{n}" for n in range(LEVELS)]
    rows = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if "bad" not in pages.columns:
        rows = rows.withColumn("bad", (F.col("found.verdict") == "block").cast("int"))
    rows = rows.select("page_id", "host", "path", "found", "bad", *[
        part.alias(name) for name, part in zip(levels, path_segments(F.col("path")), strict=True)])
    return rows.join(template_verdicts(rows), ["host", *levels]).select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("bad_share") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages``."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
