"""Judging URLs by host and path rules with a sort-merge range join.

A rule fits its host and all subdomains if the path begins with the rule's, and the
longest fitting rule wins.  Hosts are written with their labels reversed
(``com.example.www``), so a URL belongs to its host and to each parent domain, a
prefix of the reversed labels.  Under one host a rule covers an interval of sorted
paths, and the intervals nest.  One sorted sweep merges URLs and rules: each rule brings
the stack of rules that are open where it begins, and a URL looks only into the
stack that it met last.

The sweep runs in many groups at once.  URLs are dealt by hash, so a busy host is spread
over all groups, and each group has a copy of the rules; there are so few groups that the copies
never outnumber the URLs.  Everything is DataFrame functions.

URLs that are null or have no ``://`` have an empty host and path; they and all
others that no rule fits get the default verdict.  Rules without a host fit nothing.
Of equally long rules the one with the longer host wins, then the smaller verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.sources import read_table

#: URL entries in a group of the sweep, and how often it outnumbers the rules, at least.
GROUP_ROWS, URLS_PER_RULE = 4096, 4


#: Rules of the crawl: where pages in some languages are wanted and where not.
CRAWL_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule place with all rules that are open there: those of its host whose path its own begins with."""
    size = F.length("host") + F.length("path")
    rule = F.struct(size.alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "path", "verdict")
    rules = rules.where("host != ''").select(_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict")).select(_reversed(F.col("host")).alias("key"), "path", rule.alias("rule"))
    starts = F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n)))
    opened = rules.select("key", F.col("path").alias("place"), starts.alias("path")).join(rules, ["key", "path"])
    return opened.groupBy("key", F.col("place").alias("path")).agg(F.collect_list("rule").alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``urls`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``; ``rule`` is the winner's host and path, or null.
    """
    stacks = _stacks(rules)
    bounds = stacks.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(F.split("key", r"\."))).alias("labels")).first()
    n_rules, labels = bounds["n"], bounds["labels"] or 0
    groups = max(1, urls.count() // max(GROUP_ROWS, URLS_PER_RULE * n_rules))

    # Equal rows are judged once and told apart again at the end.
    url = F.col("url").cast("string")
    urls = urls.select("page_id", url_host(url).alias("host"), url_path(url).alias("path")).groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("copies"))
    group = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(groups).cast("long"))
    parts = F.split(_reversed(F.col("host")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(parts), F.lit(labels)))), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "."))
    asked = urls.select(group.alias("group"), F.explode(parents).alias("key"), "path", F.struct("page_id", "host", "copies").alias("page"), F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    offered = stacks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "key", "path", F.lit(None).cast(asked.schema["page"].dataType).alias("page"), "stack")
    sweep = Window.partitionBy("group").orderBy("key", "path", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = F.last(F.when(F.col("page").isNull(), F.struct("key", "stack")), ignorenulls=True).over(sweep)
    swept = asked.unionByName(offered).withColumn("met", met).where("page is not null")
    fitting = F.filter("met.stack", lambda r: (F.col("met.key") == F.col("key")) & F.col("path").startswith(r["path"]))
    found = swept.groupBy("page", "path").agg(F.max(F.array_max(fitting)).alias("best"))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("page.copies"))))
            .select("page.page_id", "page.host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page judged by the crawl's rules for languages and hosts."""
    return judge_urls(read_table(spark, data_dir, "pages"), spark.sql(CRAWL_RULES))
