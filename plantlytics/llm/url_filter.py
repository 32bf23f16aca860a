"""URL filtering by path templates.

Fixed rules decide first.  For other URLs, the paths of each host form a tree whose
variable segments (numbers, ids, and places with nearly as many values as pages) become
wildcards.  Labelled URLs say how many pages of a template are bad; the labels come from
what the pages themselves say.  A branch that is not statistically different from its
parent, or has no labels, is merged with it, and a template is rejected if its share of
bad pages, drawn towards the share of all sites, is high.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlytics.llm.common import stored, table

WILDCARD = "*"
#: A place in the tree is variable if it has at least so many values, and more than this share of its pages.
VARIABLE_VALUES = 20
VARIABLE_SHARE = 0.5
#: The global share weighs as much as this many labelled pages.
PRIOR_PAGES = 5.0
#: Two shares differ if they are this many standard errors apart.
LEAST_DEVIATION = 2.0
MOST_BAD = 0.9
#: Whole words that mark a page as gambling, adult, drug or spam content.
UNWANTED_WORDS = ("casino", "casinos", "poker", "gambling", "betting", "bets", "jackpot", "porn", "porno", "xxx", "adult",
                  "escort", "viagra", "cialis", "pills", "spam")


class Rule(NamedTuple):
    """A host, which stands for its subdomains too, with the start of a path, like ``example.com/de/``."""

    verdict: str
    pattern: str


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
         Rule("allow", "org/fr/"))


def _parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def unwanted_content(html: str) -> Column:
    """Label of a page: whether its visible text has one of the UNWANTED_WORDS; null for a null page."""
    visible = F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ")
    return visible.rlike(rf"(?i)\b({'|'.join(UNWANTED_WORDS)})\b")


def _matching_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its pattern and verdict, or null."""
    found = F.lit(None).cast("struct<pattern: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        site, _, start = rule.pattern.partition("/")
        fits = ((F.col("host") == site) | F.endswith("host", F.lit("." + site))) & F.startswith("path", F.lit("/" + start))
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            found)
    return found


def _segments(path: str) -> Column:
    """All segments of a path; those that hold a digit or are long become wildcards."""
    return F.transform(F.split(F.regexp_replace(path, "^/", ""), "/"),
                       lambda x: F.when(x.rlike(r"\d|.{40,}"), WILDCARD).otherwise(x))


def _next_level(tree: DataFrame, level: int) -> DataFrame:
    """``tree`` one segment further down: each row's ``node``, the counts ``n`` and ``of`` that judge it, and ``open``.

    A node stays open while its labels disagree and its paths differ.  Below any other
    node no branch can be set apart, so nothing is lost by stopping there.
    """
    rows = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    values = rows.groupBy("node", "segment").agg(F.sum("pages").alias("pages"))
    variable = values.groupBy("node").agg(((F.count("*") >= VARIABLE_VALUES) & (
        F.count("*") > VARIABLE_SHARE * F.sum("pages"))).alias("variable"))
    name = F.when(F.col("variable") & (F.col("segment") != ""), WILDCARD).otherwise(F.col("segment"))
    rows = rows.join(variable, "node").withColumn("node", F.concat_ws("/", "node", name)).drop("variable", "segment")
    branch = rows.groupBy("node").agg(F.sum("labelled").alias("own_n"), F.sum("bad").alias("own"), F.count("*").alias("paths"))
    pooled = (F.col("of") + 1) / (F.col("n") + 2)
    error = F.sqrt(pooled * (1 - pooled) / F.greatest("own_n", F.lit(1)))
    alike = (F.col("own_n") == 0) | (
        F.abs(F.col("own") / F.greatest("own_n", F.lit(1)) - pooled) <= LEAST_DEVIATION * error)
    return rows.join(branch, "node").withColumns({
        "n": F.when(alike, F.col("n")).otherwise(F.col("own_n")),
        "of": F.when(alike, F.col("of")).otherwise(F.col("own")),
        "open": (F.col("own") > 0) & (F.col("own") < F.col("own_n")) & (F.col("paths") > 1) & (F.size("segments") > level),
    }).drop("own_n", "own", "paths")


def template_shares(pages: DataFrame) -> DataFrame:
    """Each distinct ``host`` and ``segments`` of ``pages`` with ``share``, the smoothed share of bad pages of its template.

    ``bad`` says whether a labelled page is bad, and is null for others.  From the host
    down, a branch takes over its parent's counts if no labelled pages of its own set it
    apart.  A host without labelled pages has only the global share.
    """
    tree = stored(pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")), "url-tree")
    total = tree.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad")).first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0
    hosts = tree.groupBy("host").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("of"))
    growing, done, level = tree.join(hosts, "host").withColumn("node", F.col("host")), [], 0
    while not done or not growing.isEmpty():
        found = stored(_next_level(growing, level), "url-level")
        done.append(found.where("not open"))
        growing, level = found.where("open").drop("open"), level + 1
    share = (F.col("of") + PRIOR_PAGES * overall) / (F.col("n") + PRIOR_PAGES)
    return reduce(DataFrame.unionByName, done).select("host", "segments", share.alias("share"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES, bad: str | None = None) -> DataFrame:
    """``row`` (all columns of ``pages``), host, path, ``rule`` and ``verdict``, block or allow, for every row.

    Labels come from the column ``bad`` where given and not null, else from the rules.  A
    URL without a host has an empty host and path, and is judged with others like it.  An
    empty table gives an empty result.
    """
    host, path = _parts(url)
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path")).withColumn(
        "rule", _matching_rule(rules))
    label = F.col("rule.verdict") == "block"
    rows = rows.withColumn("bad", F.coalesce(F.col(f"row.{bad}").cast("boolean"), label) if bad else label)
    rows = rows.withColumn("segments", _segments("path"))
    shares = stored(template_shares(rows.select("host", "segments", "bad")), "url-shares")
    judged = F.when(F.col("share") > MOST_BAD, "block").otherwise("allow")
    return rows.join(shares, ["host", "segments"]).select(
        "row", "host", "path", F.col("rule.pattern").alias("rule"), F.coalesce("rule.verdict", judged).alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL, with labels from the pages' text."""
    pages = table(spark, folder, "pages").select("page_id", "url", unwanted_content("html").alias("unwanted"))
    return judge_urls(pages, bad="unwanted").select(
        "row.page_id", "host", "path", "rule", "verdict")
