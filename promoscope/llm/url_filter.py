"""Allow and block verdicts for URLs from a list of hosts and paths.

A listed entry is a host and a path prefix and covers the host's subdomains. Every way to
cut a URL down to a host suffix and a path prefix gives a key; a blocked Bloom filter of
the listed keys lets possible hits through to a hash join with the list, which removes the
false positives. The longest entry decides; a URL that no entry covers gets ``default``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.llm.bloom import build_bloom, might_contain


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the entry, or null) and ``verdict``.

    ``rules`` has the columns host, path and verdict; of entries with the same host and path,
    the verdict that sorts last holds. An entry fits a URL whose host is the entry's or ends
    with a dot and the entry's, and whose path begins with the entry's. Null and malformed
    URLs have an empty host and path. Equal URLs are judged once, so a frequent one is no load.
    """
    spark = pages.sparkSession
    listed = (rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("key", F.xxhash64("host", "path")))
    labels = listed.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    if labels[0] is None:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    most = F.least(F.size(F.split("host", r"\.")), F.lit(labels[0]))
    hosts = F.transform(F.sequence(F.lit(1), most), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    ends = F.array(*[F.lit(n) for n in sorted(labels[1])])
    ends = F.filter(ends, lambda n: n <= F.length("path"))
    cuts = pages.select("host", "path").distinct().select(
        "host", "path", F.explode(hosts).alias("suffix"), ends.alias("ends")).select(
        "host", "path", "suffix", F.explode("ends").alias("end")).withColumn("prefix", F.substring(F.col("path"), F.lit(1), F.col("end")))
    bloom = build_bloom(listed, "key")
    possible = cuts.where(might_contain(spark, bloom, F.xxhash64("suffix", "prefix")))
    hits = possible.join(listed.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), "verdict"), ["suffix", "prefix"])
    entry = F.concat("suffix", "prefix")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length(entry).alias("n"), F.length("suffix").alias("m"), entry.alias("rule"), "verdict")).alias("best"))
    return (pages.join(best.select("host", "path", "best.rule", "best.verdict"), ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
