"""URL filtering with host rules and a tree of path templates.

Rules decide the urls they fit.  Every other url is judged by the template of
its path: segments that vary from page to page become wildcards, branches of a
host whose blocked share does not differ from the host's are merged, and a
template is rejected when the smoothed blocked share of its rule-labelled
pages is above one half.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.session import materialise


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    action: str
    host: str
    path: str


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty when it is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1))
    rest = F.when(rest.isNotNull(), F.substr(url, F.length(rest) + 4)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as struct (rule, action); null when none fits."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.action).alias("action"))
        found = F.when(fits, value).otherwise(found)
    return found


def literal_segments(counts: DataFrame, min_pages: int, section_pages: int, z_limit: float) -> DataFrame:
    """Of the counted segments (host, template, segment, n, labelled, bad), those that stay literal.

    A segment needs ``min_pages``.  It then stays if the level below its parent
    varies little, with as many pages per segment on average; if it has
    ``section_pages`` itself; or if the blocked share of its labelled pages
    differs from that of its siblings by more than ``z_limit`` standard errors.
    """
    sums = [F.sum(name).alias(f"all_{name}") for name in ("n", "labelled", "bad")]
    levels = counts.groupBy("host", "template").agg(*sums, F.count(F.lit(1)).alias("segments"))
    steady = F.col("all_n") >= min_pages * F.col("segments")
    others = F.col("all_labelled") - F.col("labelled")
    apart = F.abs(F.try_divide("bad", "labelled") - F.try_divide(F.col("all_bad") - F.col("bad"), others))
    pooled = F.try_divide("all_bad", "all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "labelled") + F.try_divide(F.lit(1.0), others)))
    differs = (F.col("labelled") >= min_pages) & (apart > z_limit * error)
    kept = counts.where(F.col("n") >= min_pages).join(levels, ["host", "template"])
    kept = kept.where(steady | (F.col("n") >= section_pages) | F.coalesce(differs, F.lit(False)))
    return kept.select("host", "template", "segment", F.lit(True).alias("literal"))


def add_templates(pages: DataFrame, min_pages: int, section_pages: int, z_limit: float) -> DataFrame:
    """Add ``template`` to rows with host, path and match, one tree level at a time, down to the last segment.

    Digits are generalised first.  Segments that ``literal_segments`` doesn't
    keep become ``*``.  Each level is stored, so the plan stays short.
    """
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    rows = pages.withColumn("segments", F.transform(parts, lambda x: F.regexp_replace(x, "[0-9]+", "{n}")))
    rows = materialise(rows.withColumn("template", F.lit("")), "url_segments")
    finished, level = [], 0
    while True:
        finished.append(rows.where(F.size("segments") <= level))
        rows = rows.where(F.size("segments") > level).withColumn("segment", F.get("segments", F.lit(level)))
        bad = F.count(F.when(F.col("match.action") == "block", 1)).alias("bad")
        counts = rows.groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("n"), F.count("match").alias("labelled"), bad)
        counts = materialise(counts, f"segment_counts_{level}")
        if counts.groupBy("host", "template").agg(F.sum("n").alias("n")).where(F.col("n") >= min_pages).isEmpty():
            # No parent has enough pages for a literal segment, here or further down.
            rest = F.repeat(F.lit("/*"), F.size("segments") - level)
            finished.append(rows.withColumn("template", F.concat("template", rest)).drop("segment"))
            break
        literal = materialise(literal_segments(counts, min_pages, section_pages, z_limit), f"literal_segments_{level}")
        step = F.when(F.col("literal"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        rows = rows.join(literal, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step))
        rows = materialise(rows.drop("literal", "segment"), f"url_templates_{level}")
        level += 1
    return reduce(DataFrame.unionByName, finished).drop("segments")


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    min_pages: int = 3,
    section_pages: int = 30,
    smoothing: float = 4.0,
    z_limit: float = 1.96,
) -> DataFrame:
    """Judge each page's url: page_id, host, path, rule, verdict, template, blocked_share.

    The blocked share of a host's template is smoothed towards that of the same
    template on all hosts, and this towards the share over all labelled pages.
    A branch joins its host's pool unless the two shares differ by more than
    ``z_limit`` standard errors.

    Null urls and urls without ``://`` have an empty host, path and template.
    Repeated rows are judged alike, each once.  Without any labelled page every
    url is allowed.  Other columns of ``pages`` are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    rows = add_templates(judged, min_pages, section_pages, z_limit)

    blocked = F.sum((F.col("match.action") == "block").cast("double"))
    branches = rows.groupBy("host", "template").agg(F.count("match").alias("n"), F.coalesce(blocked, F.lit(0.0)).alias("bad"))
    hosts = branches.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    everywhere = branches.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    total = branches.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0

    pooled = F.try_divide("host_bad", "host_n")
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), "n"))
    apart = F.abs(F.try_divide("bad", "n") - pooled) > z_limit * error
    # Branches without a label rely on the same template elsewhere, not on their host's other branches.
    own_n, own_bad = (F.when(apart | (F.col("n") == 0), F.col(a)).otherwise(F.col(b)) for a, b in (("n", "host_n"), ("bad", "host_bad")))
    prior = (F.col("all_bad") + smoothing * overall) / (F.col("all_n") + smoothing)
    shares = (
        branches.join(hosts, "host")
        .join(everywhere, "template")
        .select("host", "template", ((own_bad + smoothing * prior) / (own_n + smoothing)).alias("blocked_share"))
    )
    verdict = F.coalesce("match.action", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow"))
    return rows.join(materialise(shares, "template_shares"), ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "template", "blocked_share"
    )
