"""Judge URLs by host and path rules with a sort-merge range join."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.llm.storage import before, sorted_slices, stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a missing or relative URL."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Host labels from the top-level domain down, then the path: a rule's key begins every key that it fits."""
    return F.concat(F.concat_ws(".", labels), F.lit("/"), path).cast("binary")


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
          default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all its subdomains
    where the path starts with the rule's; the longest fitting rule wins, and
    ``default`` holds where none fits. A rule given twice blocks if either
    does. Missing URLs and ones without ``://`` have an empty host and path.
    Repeated pages each get their verdict.

    Every distinct address is keyed once per level of its host. A rule covers
    the interval of keys that begin with its own, and such intervals nest. One sweep over all
    sorted keys counts the open rules; the innermost is the last that opened at
    the current depth.
    """
    narrow = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    labels = _reversed_labels(F.col("host"))
    levels = F.explode(F.sequence(F.lit(1), F.size(labels)))
    points = (narrow.select("host", "path").distinct().withColumn("level", levels)
              .select(_key(F.slice(labels, F.lit(1), F.col("level")), F.col("path")).alias("key"),
                      F.lit(1).alias("kind"), F.lit(0).alias("opens"), "host", "path",
                      F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("rule")))

    lower = F.translate(F.col("host"), string.ascii_uppercase, string.ascii_lowercase)
    name = F.concat("host", "path")
    known = (rules.select(F.coalesce(lower, F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                          "verdict").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(_key(_reversed_labels(F.col("host")), F.col("path")).alias("key"),
                     F.struct(F.length(name).alias("length"), name.alias("rule"), "verdict").alias("rule")))
    no_text = F.lit(None).cast("string")
    opening = known.select("key", F.lit(0).alias("kind"), F.lit(1).alias("opens"), no_text.alias("host"),
                           no_text.alias("path"), "rule")
    closing = known.select(F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.lit(2).alias("kind"),
                           F.lit(-1).alias("opens"), no_text.alias("host"), no_text.alias("path"),
                           F.lit(None).cast(known.schema["rule"].dataType).alias("rule"))

    events = points.union(opening).union(closing).withColumn("tie", F.xxhash64("host", "path"))
    swept = sorted_slices(events, "url-order", "key", "kind", "tie")
    opened = swept.groupBy("slice").agg(F.sum("opens").alias("n"))
    carried = opened.select("slice", F.coalesce(F.sum("n").over(before()), F.lit(0)).alias("open_before"))
    running = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    deep = swept.join(F.broadcast(carried), "slice").withColumn(
        "depth", F.col("open_before") + F.sum("opens").over(running))
    slots = deep.groupBy("slice", "depth").agg(F.max_by("rule", F.when(F.col("kind") == 0, F.col("key"))).alias("rule"))
    inherited = slots.select("slice", "depth", F.last("rule", ignorenulls=True).over(before("depth")).alias("inherited"))
    slot = Window.partitionBy("slice", "depth").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    innermost = F.last("rule", ignorenulls=True).over(slot)
    found = (deep.withColumn("innermost", innermost).where("kind = 1 AND depth > 0")
             .join(inherited, ["slice", "depth"], "left")
             .groupBy("host", "path").agg(F.max(F.coalesce("innermost", "inherited")).alias("best")))
    return narrow.join(stored(found, "url-verdicts"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
