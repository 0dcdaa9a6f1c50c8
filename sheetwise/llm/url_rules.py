"""Allow and block rules for URLs, matched by one sorted sweep over URLs and rules.

A rule names a host and a path beginning.  It fits its host and every subdomain, for URLs
whose path starts with the rule's.  Written with the host's labels reversed
(``org.example/es/``), a rule covers exactly the keys that start with it: an interval in
sorted order.  Such intervals are nested or apart, so the rules active at a key are a stack,
and the rule that began last knows that stack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.session import checkpoint_root
from sheetwise.sources.tables import read_table

#: Rules of the sample policy: host and path beginning, and what to do.
SAMPLE_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, ASCII letters in lower
    case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _stacked_rules(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: each rule's key with the rules that hold it, itself included."""
    cut = F.instr("rule", "/")
    keyed = rules.filter(cut > 1).select(
        F.concat(_reversed(F.split(F.col("rule").substr(F.lit(1), cut - 1), r"\.")),
                 F.col("rule").substr(cut, F.length("rule"))).alias("key"), "rule", "verdict",
    ).groupBy("key").agg(F.max_by(F.struct("rule", "verdict"), "verdict").alias("own"))
    begins = keyed.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda n: F.col("key").substr(F.lit(1), n))).alias("begin"))
    outer = keyed.select(F.col("key").alias("begin"), F.struct(
        F.length("key").alias("length"), F.col("key").alias("key"), F.col("own.rule").alias("rule"),
        F.col("own.verdict").alias("verdict")).alias("outer"))
    return begins.join(outer, "begin").groupBy("key").agg(F.sort_array(F.collect_list("outer"), asc=False).alias("stack"))


def match_urls(spark: SparkSession, urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every distinct ``urls(host, path)``, as ``(host, path, rule,
    verdict)``; URLs without one are left out.  ``rules`` has ``rule`` (such as
    ``example.org/es/``) and ``verdict``; of equal rules the verdict last in the alphabet wins.

    Every host yields one key per parent domain.  Keys and rules are sorted together over all
    tasks; a window hands each key the last rule before it, and a small table of each range's
    last rule serves keys whose rule began in an earlier range."""
    checkpoint_root(spark)
    labels = F.split("host", r"\.")
    points = urls.filter(F.col("host") != "").select("host", "path").distinct().select(
        "host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda n: F.concat(_reversed(F.slice(labels, F.size(labels) - n + 1, n)), F.col("path")))).alias("key"))
    stacked = _stacked_rules(rules)
    swept = points.withColumn("stack", F.lit(None).cast(stacked.schema["stack"].dataType)).unionByName(
        stacked, allowMissingColumns=True)
    # Written once, so that both uses below see the same ranges.
    ranged = swept.repartitionByRange("key", "host", "path").withColumn("part", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy("part").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    lasts = ranged.filter(F.col("stack").isNotNull()).groupBy("part").agg(F.max_by("stack", "key").alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.select("part").distinct().join(lasts, "part", "left").select(
        "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    active = ranged.withColumn("seen", F.last("stack", ignorenulls=True).over(order)).filter(
        F.col("host").isNotNull()).join(carried, "part").select(
        "host", "path", F.filter(F.coalesce("seen", "carried"), lambda r: F.col("key").startswith(r["key"])).alias("fits"))
    return active.filter(F.size("fits") > 0).groupBy("host", "path").agg(F.max(F.col("fits")[0]).alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per row of ``pages(page_id, url)``: host, path, longest fitting rule and verdict.

    Pages without a fitting rule, among them null URLs and ones without ``://``, get a null
    rule and the ``default`` verdict.  Rules are matched once per distinct host and path, so a
    URL that fills much of the table costs one match; the join back can be split."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.join(match_urls(spark, parts, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample policy's verdict on every page."""
    rules = spark.createDataFrame(SAMPLE_RULES, "rule string, verdict string")
    return judge_urls(spark, read_table(spark, data_dir, "pages"), rules)
