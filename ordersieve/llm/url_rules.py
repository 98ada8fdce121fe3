"""Allow and block rules for page addresses, matched by a sort-merge range join.

A host is keyed by its labels in reverse (``com.example.www.``), so a rule's
host and all its subdomains form one interval of keys. Sweeping the sorted
interval borders while keeping a stack of the open rules gives, between any
two borders, the nested rules that are active there. Hosts and borders are
then sorted together and every host takes the stack of the last border at or
before it. Only DataFrame functions run on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.plans.workspace import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_TYPE = "struct<rule:string,host:string,path:string,verdict:string>"


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the address path starts with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def rule_borders(rules: Iterable[UrlRule]) -> list[tuple[str, list[tuple[str, str, str, str]]]]:
    """Sorted (key, rules active from there on): a sweep over the interval ends with a stack of open hosts."""
    by_host: dict[str, list[UrlRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    events = []
    for host, own in by_host.items():
        key = ".".join(reversed(host.split("."))) + "."
        # "/" follows "." in byte order and never occurs in a host, so key[:-1] + "/" closes the interval.
        events += [(key.encode(), 1, own), ((key[:-1] + "/").encode(), 0, own)]
    stack: list[list[UrlRule]] = []
    borders: dict[bytes, list[tuple[str, str, str, str]]] = {}
    for key, opens, own in sorted(events, key=lambda e: e[:2]):
        if opens:
            stack.append(own)
        else:
            stack.pop()
        borders[key] = [(r.host + r.path, r.host, r.path, r.verdict) for level in stack for r in level]
    return [(key.decode(), active) for key, active in borders.items()]


def split_url(url):
    """Columns host and path of an address; both empty when it is null or has no ``://``."""
    known = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def active_rules(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """(host, active): the rules whose host is the given one or encloses it; ``hosts`` has distinct hosts.

    The sorted hosts and borders are written in range partitions. Each
    partition is swept by itself; what is open where it begins comes from one
    summary row per earlier partition.
    """
    spark: SparkSession = hosts.sparkSession
    borders = spark.createDataFrame(rule_borders(rules), f"key string, active array<{RULE_TYPE}>")
    keyed = hosts.select("host", F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), "."), F.lit(".")).alias("key"))
    events = keyed.select("key", "host", F.lit(None).cast(f"array<{RULE_TYPE}>").alias("active"), F.lit(1).alias("kind")).unionByName(
        borders.select("key", F.lit(None).cast("string").alias("host"), "active", F.lit(0).alias("kind"))
    )
    folder = run_dir(spark, "url_rules")
    events.repartitionByRange("key", "kind").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    events = spark.read.parquet(folder)
    openings = events.where("kind = 0").groupBy("part").agg(F.max_by("active", "key").alias("last"))
    parts = events.select("part").distinct().join(openings, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("last", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.select("part", "host", "kind", F.last("active", ignorenulls=True).over(sweep).alias("active")).where("kind = 1")
    return swept.join(carried, "part").select("host", F.coalesce("active", "carried").alias("active"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each address.

    Of the rules that fit, the one with the longest host and path text wins
    (on a tie the longer host). Addresses without a fitting rule, null ones
    included, get a null rule and the ``default`` verdict. Every row is
    kept, repeated ones too; columns of ``pages`` that are named like a
    result column are replaced.
    """
    host, path = split_url(F.col(url))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    active = active_rules(pages.select("host").distinct(), rules).withColumnRenamed("active", "__active")
    fitting = F.filter("__active", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), F.length(r["host"]).alias("m"), r["rule"], r["verdict"])))
    return (
        pages.join(active, "host", "left")
        .withColumn("__best", best)
        .withColumns({"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(default))})
        .drop("__best", "__active")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
