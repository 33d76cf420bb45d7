"""Accepting and refusing URLs by rules, and by what is known of pages under similar paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Levels of the path tree after which the pages are written, so that plans stay short.
LEVELS_AT_ONCE = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with small letters, and path of a URL; both are empty without ``://``."""
    rest = F.regexp_extract(url, r"^[\s\S]*?://([\s\S]*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of the longest fitting rule and its verdict, or null.

    A rule is (verdict, "host/path"). It fits its host and all subdomains if the path
    starts with the rule's; of equally long rules the first counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in reversed(sorted(rules, key=lambda r: -len(r[1]))):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_template(pages: DataFrame, out: str, host: str, path: str, good: str, fewest: int = 20,
                  deviation: float = 2.0) -> DataFrame:
    """``pages`` with the template of each path, from a tree grown for each host.

    Going down the tree, a segment keeps a branch of its own if at least ``fewest`` pages
    lie below it and the share of good ones among those labelled lies ``deviation``
    standard errors from its siblings'. All other segments merge into the wildcard ``*``:
    ids and titles, which vary, and branches that don't differ.

    The tree is as deep as the paths. Once no branch has the pages and labels that
    telling segments apart takes, none further down has, and all that is left are wildcards.

    ``pages`` must be a stored table: each level of the tree reads it once.
    """
    segments = F.split(F.regexp_replace(F.col(path), "^/", ""), "/", -1)
    pages = pages.withColumn(out, F.lit(""))
    of_host, below, own = (free_name(pages, name) for name in ("of_host", "below", "own"))
    level = 0
    while True:
        segment = F.get(segments, F.lit(level))
        known = F.col(good).isNotNull()
        children = (pages.where(segment.isNotNull())
                    .groupBy(F.col(host).alias("h"), F.col(out).alias("above"), segment.alias("segment"))
                    .agg(F.count("*").alias("n"), F.count(F.when(known, 1)).alias("labelled"),
                         F.coalesce(F.sum(F.col(good).cast("long")), F.lit(0)).alias("good")))
        children = written(children, "url-branches")
        all_below = children.groupBy(F.col("h").alias("h_"), F.col("above").alias("above_")) \
            .agg(F.sum("n").alias("n_"), F.sum("labelled").alias("labelled_"), F.sum("good").alias("good_")) \
            .where((F.col("n_") > fewest) & (F.col("labelled_") > 1))
        if all_below.isEmpty():
            break
        others, good_others = F.col("labelled_") - F.col("labelled"), F.col("good_") - F.col("good")
        share = (F.col("good_") + 1) / (F.col("labelled_") + 2)
        error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("good") / F.col("labelled") - good_others / others) > deviation * error
        kept = (children.where((F.col("n") >= fewest) & (F.col("labelled") > 0))
                .join(all_below, (F.col("h") == F.col("h_")) & (F.col("above") == F.col("above_")))
                .where((others > 0) & apart)
                .select(F.col("h").alias(of_host), F.col("above").alias(below), F.col("segment").alias(own)))
        pages = (pages.join(written(kept, "url-own-branches"),
                            (F.col(host) == F.col(of_host)) & (F.col(out) == F.col(below)) & (segment == F.col(own)), "left")
                 .withColumn(out, F.when(segment.isNull(), F.col(out))
                             .otherwise(F.concat(F.col(out), F.lit("/"), F.coalesce(own, F.lit("*")))))
                 .drop(of_host, below, own))
        level += 1
        if level % LEVELS_AT_ONCE == 0:
            pages = written(pages, "url-levels")
    left = F.greatest(F.size(segments) - level, F.lit(0))
    return pages.withColumn(out, F.concat(F.col(out), F.repeat(F.lit("/*"), left)))


def template_purity(pages: DataFrame, host: str, template: str, good: str, strength: float = 10.0) -> DataFrame:
    """host, template and purity: the smoothed share of good pages among the template's labelled ones.

    A template counts as if it had ``strength`` more labelled pages like its host's, and
    a host as if it had as many like all pages.
    """
    labelled = F.count(F.when(F.col(good).isNotNull(), 1)).alias("labelled")
    right = F.coalesce(F.sum(F.col(good).cast("long")), F.lit(0)).alias("right")
    templates = written(pages.groupBy(F.col(host).alias("host"), F.col(template).alias("template")).agg(labelled, right),
                        "url-templates")
    n, n_good = templates.agg(F.sum("labelled"), F.sum("right")).first()
    share = ((n_good or 0) + 1) / ((n or 0) + 1) if not n else n_good / n
    hosts = templates.groupBy(F.col("host").alias("h")).agg(
        ((F.sum("right") + strength * share) / (F.sum("labelled") + strength)).alias("host_share"))
    return (templates.join(hosts, F.col("host") == F.col("h"))
            .select("host", "template", ((F.col("right") + strength * F.col("host_share"))
                                         / (F.col("labelled") + strength)).alias("purity")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", good_col: str = "good",
               least_purity: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``) for each URL.

    The longest fitting rule decides. Where none fits, the URL is blocked if under
    ``least_purity`` of the labelled pages under its template are good. ``good_col``
    labels pages with true, false or, mostly, null.

    A null URL has an empty host and path, like one without ``://``. Columns of the
    same names are replaced; rows, repeated ones too, keep their others.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(f"`{url_col}`"))
    pages = written(pages.withColumns({"host": host, "path": path}), "urls")
    template = free_name(pages, "template")
    pages = with_template(pages, template, "host", "path", good_col)
    of_host, of_template, purity = (free_name(pages, name) for name in ("of_host", "of_template", "purity"))
    known = template_purity(pages, "host", template, good_col).select(
        F.col("host").alias(of_host), F.col("template").alias(of_template), F.col("purity").alias(purity))
    found = ruled(F.col("host"), F.col("path"), rules)
    by_method = F.when(F.col(purity) < least_purity, "block").otherwise("allow")
    return (pages.join(written(known, "url-purity"), (F.col("host") == F.col(of_host)) & (F.col(template) == F.col(of_template)))
            .withColumn("rule", found["rule"]).withColumn("verdict", F.coalesce(found["verdict"], by_method))
            .drop(of_host, of_template, purity, template))
