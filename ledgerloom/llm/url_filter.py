"""Judges URLs by rules, and by what is known of pages with similar paths.

Each host has a tree of path templates. From the first segment on, a segment that many of
the pages at its place share stays as it is, and the others become a wildcard. Branches of one
shape whose shares of good pages do not differ more than chance allows are merged and
judged together. A template is blocked when its share of good labelled pages, drawn
towards the share among all pages while there are few, is too low.

A null URL, or one without ``://``, has an empty host and path. Pages without labels
count for the templates and not for their purity.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

#: A segment stays if at least this many pages at its place have it.
LEAST_PAGES = 5
#: Standard errors between the shares of branches that are not merged.
APART = 2.0
#: Labelled pages that the overall share counts for.
PRIOR = 10.0
LEAST_GOOD = 0.5

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdict(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null. A rule, host and path in one, fits its host
    and all subdomains where the path starts with the rule's. Rules are a short list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path and more) with their template."""
    rows = cut_lineage(pages.withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit("")))
    shared = (rows.select("host", F.posexplode("segments").alias("level", "segment")).groupBy("host", "level", "segment").agg(F.count("*").alias("pages"))
              .where(F.col("pages") >= LEAST_PAGES).select("level").distinct())
    done = 0

    def wildcards(start: int, end: Column) -> Column:
        return F.repeat(F.lit("/*"), F.greatest(F.least(F.size("segments"), end) - start, F.lit(0)))

    for level in sorted(row.level for row in shared.collect()):  # at others, all segments are wildcards
        segment = F.get("segments", F.lit(level))
        rows = rows.withColumn("template", F.concat("template", wildcards(done, F.lit(level)))).withColumn("segment", segment)
        common = (rows.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.count("*").alias("pages"))
                  .where(F.col("pages") >= LEAST_PAGES).select("host", "template", "segment", F.lit(True).alias("stays")))
        step = F.when(F.col("segment").isNull(), "").when(F.col("stays"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        rows = cut_lineage(rows.join(common, ["host", "template", "segment"], "left")
                           .withColumn("template", F.concat("template", step)).drop("segment", "stays"))
        done = level + 1
    return rows.withColumn("template", F.concat("template", wildcards(done, F.size("segments")))).drop("segments")


def template_purity(pages: DataFrame) -> DataFrame:
    """(host, template, purity) from pages (host, template, good: 1, 0 or null)."""
    branches = (pages.groupBy("host", "template").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
                .withColumn("shape", F.regexp_replace("template", "[^/]+", "*")))
    shapes = branches.groupBy("host", "shape").agg(F.sum("n").alias("all"), F.sum("good").alias("all_good"))
    rate = pages.agg(F.avg("good")).first()[0]
    rate = 1.0 if rate is None else float(rate)
    ratio = F.try_divide
    others, share = F.col("all") - F.col("n"), ratio("all_good", "all")
    error = F.sqrt(share * (1 - share) * (ratio(F.lit(1.0), "n") + ratio(F.lit(1.0), others)))
    gap = F.abs(ratio("good", "n") - ratio(F.col("all_good") - F.col("good"), others))
    branches = branches.join(shapes, ["host", "shape"]).withColumn("apart", F.coalesce(gap > APART * error, F.lit(False)))
    merged = branches.where(~F.col("apart")).groupBy("host", "shape").agg(F.sum("n").alias("merged_n"), F.sum("good").alias("merged_good"))
    seen, good = (F.when(F.col("apart"), F.col(c)).otherwise(F.col(f"merged_{c}")) for c in ("n", "good"))
    return (branches.join(merged, ["host", "shape"], "left")
            .select("host", "template", ((good + PRIOR * rate) / (seen + PRIOR)).alias("purity")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, template, verdict) for each row of ``pages`` (page_id, url, good)."""
    rows = path_templates(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good"))
    impure = template_purity(rows).where(F.col("purity") < LEAST_GOOD).select("host", "template", F.lit("block").alias("impure"))
    found = rule_verdict(F.col("host"), F.col("path"), rules)
    return (rows.join(impure, ["host", "template"], "left").withColumn("found", found)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"), "template",
                    F.coalesce("found.verdict", "impure", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page. Pages are labelled through the document whose id ends their path:
    good if its quality is and it is not toxic."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = (spark.read.parquet(f"{folder}/labels.parquet").where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)).alias("good")))
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1).try_cast("long")
    return judge_urls(pages.withColumn("doc_id", doc_id).join(labels, "doc_id", "left"))
