"""Judge page addresses by listed rules, and the rest by templates of their paths.

A rule names a host, which stands for its subdomains too, and the beginning of a
path. The longest rule that fits an address decides. Addresses that rules decide
are the labels from which the others are judged.

The paths of each host form a tree, one level per segment. Going down it, a
segment becomes a wildcard unless its share of blocked addresses differs from its
siblings' by more than chance, so only branches that stand out keep a template of
their own. A likelihood ratio tells, which also holds for few labels. A segment
that is rare among its siblings, as ids are, must stand out further the more
siblings there are, as some of many always differ by chance. A
template's purity is its share of blocked addresses, drawn towards that of the
template above it by a few virtual addresses: where labels are few, the host or
the whole table speaks. Addresses of templates with a purity over one half are
blocked.

Counts are gathered by path before anything is joined, so a host or path with a
third of all pages is one row, and each level is checkpointed.

Edge cases: an address that is null or has no ``://`` has an empty host and an
empty path. Repeated rows count as often as they occur. With no labels at all
every address is allowed. An empty table gives an empty result. Only page_id and
url are read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrade.config import shared_dir

#: Segments of the path that take part; deeper ones belong to the last level.
LEVELS = 3
#: A segment with under this share of its siblings' addresses is one of many and must stand out among all of them.
MIN_SHARE = 0.05
#: Standard errors by which a branch must differ from its siblings.
MIN_DIFFERENCE = 3.0
#: Virtual addresses that carry the purity of the template above.
PRIOR_WEIGHT = 10.0
MAX_PURITY = 0.5
WILDCARD = "*"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host with A-Z in small letters, and path without query and fragment."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits host and path, as a struct with its verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _smoothed(above: Column) -> Column:
    return (F.col("blocked") + PRIOR_WEIGHT * above) / (F.col("labelled") + PRIOR_WEIGHT)


def _surprise(blocked: Column, labelled: Column) -> Column:
    """Log-likelihood of so many blocked addresses under their own share."""
    term = lambda n: F.when(n > 0, n * F.log(n / labelled)).otherwise(0.0)
    return term(blocked) + term(labelled - blocked)


def _descend(paths: DataFrame, level: int) -> DataFrame:
    """Extend every template by one segment and give it the purity found there."""
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    place = ["host", "template"]
    segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
    branches = paths.withColumn("segment", segment).groupBy(*place, "purity", "segment").agg(*sums)
    siblings = branches.groupBy(*place).agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")],
        F.count(F.when(F.col("labelled") > 0, 1)).alias("labelled_segments"))
    labelled, blocked = F.col("labelled"), F.col("blocked")
    others, others_blocked = F.col("all_labelled") - labelled, F.col("all_blocked") - blocked
    ratio = 2 * (_surprise(blocked, labelled) + _surprise(others_blocked, others) - _surprise(F.col("all_blocked"), F.col("all_labelled")))
    rare = F.col("pages") < MIN_SHARE * F.col("all_pages")
    needed = MIN_DIFFERENCE ** 2 + F.when(rare, 2 * F.log("labelled_segments")).otherwise(0.0)
    differs = F.when((labelled > 0) & (others > 0), ratio > needed).otherwise(False)
    named = branches.join(siblings, place).withColumn(
        "next", F.concat_ws("/", "template", F.when(differs, F.col("segment")).otherwise(WILDCARD)))
    purity = named.groupBy("host", "next", "purity").agg(*sums).select("host", "next", _smoothed(F.col("purity")).alias("next_purity"))
    moves = named.select(*place, "segment", "next").join(purity, ["host", "next"])
    return paths.withColumn("segment", segment).join(moves, [*place, "segment"]).select(
        "host", "segments", "pages", "labelled", "blocked", F.col("next").alias("template"), F.col("next_purity").alias("purity")).checkpoint()


def path_templates(judged: DataFrame) -> DataFrame:
    """host, segments, template and purity for every path of addresses with a verdict or none."""
    counted = judged.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("verdict").alias("labelled"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"))
    counted = counted.checkpoint()
    overall = counted.agg(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0))).first()[0] or 0.0
    hosts = counted.groupBy("host").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    paths = counted.join(hosts.select("host", _smoothed(F.lit(overall)).alias("purity")), "host").withColumn("template", F.lit(""))
    for level in range(LEVELS):
        paths = _descend(paths, level)
    return paths.select("host", "segments", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every page.

    Rules are (verdict, host/path) with the verdicts allow and block. They are a
    curated list that becomes part of the plan.
    """
    shared_dir(pages.sparkSession)
    host, path = host_and_path("url")
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("found", _fitting_rule(rules))
        .withColumn("rule", F.col("found.rule")).withColumn("verdict", F.col("found.verdict")).drop("found")
        .withColumn("segments", F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, LEVELS))
    )
    own = F.when(F.col("purity") > MAX_PURITY, "block").otherwise("allow")
    return judged.join(path_templates(judged), ["host", "segments"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "template", "purity")
