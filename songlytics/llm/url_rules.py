"""Judge urls by nested host and path rules in one sorted sweep.

A rule is a key: its host with the labels reversed, then its path. Everything
below the rule then lies between that key and the key followed by the largest
character, and the intervals of two rules are nested or apart. A url has one
key for each of its parent hosts that rules can name. Sorted together, rules
open and close around the url keys, and the innermost open rule is the last
event before a url.

Which rule encloses another follows from the keys of the rules alone, so a
closing rule names the one that holds from there on, and the sweep needs no
stack of its own.

Urls and rules are cut into ranges of the sorted order, each swept by one task.
A range starts with the rule left open by those before it, so every rule is
stored once, and a host with very many urls spreads over many ranges.

Nulls and repeats: a null url, or one without ``://``, has an empty host and
path and gets the default verdict. Of two rules for the same host and path the
one that blocks holds. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

DEFAULT_VERDICT = "allow"
LAST_CHARACTER = "\U0010FFFF"

#: Host, path and verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column, most: int) -> Column:
    """The reversed host cut after 1 to ``most`` labels, each label followed by a dot."""
    labels = F.reverse(F.split(host, r"\.", -1))
    cuts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most)))
    return F.transform(cuts, lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))


def rule_events(rules: DataFrame) -> DataFrame:
    """Where rules open and close in key order, and which rule is innermost from there on."""
    reversed_host = F.array_join(F.reverse(F.split("host", r"\.")), ".")
    keyed = (rules.withColumn("key", F.concat(reversed_host, F.lit("."), "path")).groupBy("key")
             .agg(F.max(F.struct("verdict", "host", "path")).alias("rule")))
    outer = keyed.select(F.col("key").alias("start"), F.col("rule").alias("around"))
    starts = keyed.withColumn("start", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("key") - 1), lambda n: F.substring("key", F.lit(1), n))))
    around = (starts.join(outer, "start").groupBy("key")
              .agg(F.max_by("around", F.length("start")).alias("around")))
    nested = keyed.join(around, "key", "left")
    opened = nested.select("key", F.struct(F.col("rule").alias("rule")).alias("event"))
    closed = nested.select(F.concat("key", F.lit(LAST_CHARACTER)).alias("key"), F.struct(F.col("around").alias("rule")).alias("event"))
    return opened.union(closed)


def innermost_rules(spark: SparkSession, keys: DataFrame, events: DataFrame) -> DataFrame:
    """``keys`` with ``inside``, the event that last came before each in key order."""
    line = (keys.withColumn("event", F.lit(None)).unionByName(events, allowMissingColumns=True)
            .withColumn("is_url", F.col("event").isNull()))
    ranges = materialize(spark, line.repartitionByRange("key", "is_url", "row_no").withColumn("range_no", F.spark_partition_id()))
    ends = ranges.groupBy("range_no").agg(F.max(F.when(~F.col("is_url"), F.struct("key", "event"))).alias("end"))
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    left_open = ends.select("range_no", F.last("end", ignorenulls=True).over(before).getField("event").alias("left_open"))
    sweep = Window.partitionBy("range_no").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("inside", F.last("event", ignorenulls=True).over(sweep)).where("is_url")
            .join(materialize(spark, left_open), "range_no")
            .withColumn("inside", F.coalesce("inside", "left_open")))


def judge_urls(spark: SparkSession, df: DataFrame, rules: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row its id, ``host``, ``path``, the longest ``rule`` that fits, and ``verdict``."""
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    url = F.col(url_col).cast("string")
    urls = df.select(F.col(id_col).alias("row_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                     F.monotonically_increasing_id().alias("row_no"))
    keys = (urls.withColumn("parent", F.explode(_parents(F.col("host"), deepest)))
            .withColumn("key", F.concat("parent", "path")).drop("parent"))
    swept = innermost_rules(spark, keys, rule_events(rules))
    name = F.concat("inside.rule.host", "inside.rule.path")
    longest = F.max(F.when(name.isNotNull(), F.struct(
        F.length(name).alias("size"), F.length("inside.rule.host").alias("host_size"), name.alias("name"),
        F.col("inside.rule.verdict").alias("verdict"))))
    return (swept.groupBy("row_no").agg(
        F.first("row_id").alias(id_col), F.first("host").alias("host"), F.first("path").alias("path"), longest.alias("best"))
        .select(id_col, "host", "path", F.col("best.name").alias("rule"),
                F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of rules given as (host, path, verdict)."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(spark, corpus_table(spark, data_dir, "pages"), rule_table(spark, RULES))
