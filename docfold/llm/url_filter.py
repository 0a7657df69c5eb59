"""Block and allow rules for page addresses, carried over to their aliases.

A rule names a host and the start of a path and also fits the host's
subdomains; the longest rule that fits decides.  A page that no rule fits may
still be another address of one that is judged: it redirects there, names it as
its canonical page, or differs from it only in scheme, query or fragment.  Such
links are the edges of a graph, and a decision holds for every page of its
connected component.  Rules judge the addresses that links lead to as well,
whether or not those are pages of the table.  If a component holds addresses of
both kinds, allow wins.

All steps are Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .exact_dedup import LOWER, UPPER
from .scratch import Scratch

CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REDIRECT = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for null and without ``://``."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def address(host: Column, path: Column) -> Column:
    """What aliases of a page have in common: host and path, without a slash at the end."""
    return F.nullif(F.concat(host, F.regexp_replace(path, r"/+$", "")), F.lit(""))


def whole_address(link: Column, host: Column, path: Column) -> Column:
    """The address that ``link`` leads to from the page at ``host`` and ``path``; null for links such as ``mailto:``."""
    folder = F.coalesce(F.nullif(F.regexp_replace(path, "[^/]*$", ""), F.lit("")), F.lit("/"))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), link)
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.lit(None))
            .when(link.startswith("//"), F.concat(F.lit(":"), link))
            .when(link.startswith("/"), F.concat(F.lit("://"), host, link))
            .when(link.rlike("^[?#]"), F.concat(F.lit("://"), host, path))
            .otherwise(F.concat(F.lit("://"), host, folder, link)))


def without_dots(path: Column) -> Column:
    """``path`` after its ``.`` and ``..`` parts are followed; an empty path is ``/``."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    followed = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.coalesce(F.nullif(F.array_join(followed, "/"), F.lit("")), F.lit("/"))


def fitting_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest of ``rules`` (rule_host, rule_path, verdict) for each distinct (host, path) of ``pages`` that one fits."""
    labels = F.split("host", r"\.")
    pages = pages.select("host", "path").distinct()
    pages = pages.withColumn("rule_host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))))
    found = pages.join(rules, "rule_host").where(F.startswith("path", F.concat(F.lit("/"), "rule_path")))
    rule = F.concat("rule_host", F.lit("/"), "rule_path")
    # Of two rules that are the same but for the verdict, allow wins.
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, id_col: str = "page_id",
                url_col: str = "url", html_col: str | None = "html") -> DataFrame:
    """Judge the address of every row of ``pages``.

    ``rules`` are (host, path, verdict) rows, with a path without its first
    slash and ``allow`` or ``block``.  Links to canonical pages and redirects
    are read from ``html_col``, if given.  Returns one row per input row: the
    id column, ``host``, ``path``, ``rule`` (the rule that decides, null if
    none fits) and ``verdict``.  Pages that neither a rule nor an alias decides
    are allowed.

    A null address, and one without ``://``, has an empty host and path, fits
    no rule, has no alias and is allowed.  Repeated rows and ids are judged
    alike.  Other columns are ignored.  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")
    host, path = host_and_path(F.col(url_col))
    html = F.col(html_col) if html_col else F.lit(None).cast("string")
    found = F.concat(F.regexp_extract_all(html, F.lit(CANONICAL), 1), F.regexp_extract_all(html, F.lit(REDIRECT), 1))
    scratch = Scratch(spark, "url-filter")
    rows = scratch.store(pages.select(
        F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), address(host, path).alias("address"), found.alias("links")))
    targets = rows.where("address is not null").select(
        F.col("address").alias("source"), F.explode("links").alias("link"), "host", "path").select(
        "source", whole_address(F.col("link"), F.col("host"), F.col("path")).alias("url"))
    to_host, to_path = host_and_path(F.col("url"))
    targets = targets.select("source", to_host.alias("host"), without_dots(to_path).alias("path")).where("host != ''")
    targets = scratch.store(targets.withColumn("address", address(F.col("host"), F.col("path"))))
    places = rows.select("host", "path", "address").union(targets.select("host", "path", "address")).distinct()
    ruled = scratch.store(fitting_rules(places, rules))
    links = connected_components(targets.select("source", "address"), scratch)
    known = places.join(ruled, ["host", "path"], "left")
    known = known.join(links.withColumnRenamed("node", "address"), "address", "left").withColumn("root", F.coalesce("root", "address"))
    groups = known.where("root is not null").groupBy("root").agg(
        F.when(F.max(F.col("verdict") == "allow"), "allow").when(F.max(F.col("verdict") == "block"), "block").alias("of_group"))
    judged = known.join(groups, "root", "left").select(
        F.struct("host", "path").alias("key"), "rule", F.coalesce("verdict", "of_group", F.lit("allow")).alias("verdict"))
    # Keys wrapped in a struct make both sides shuffle, so the rows of one address can be split between tasks.
    return rows.select("id", "host", "path", F.struct("host", "path").alias("key")).join(judged, "key").select(
        F.col("id").alias(id_col), "host", "path", "rule", "verdict")
