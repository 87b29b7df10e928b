"""URL filtering by a tree of path templates, in DataFrame operations only.

Rules decide the addresses that they fit.  For the others, each host's paths form a tree:
variable segments become wildcards, branches of similar record are merged, with their parent
or with each other, and templates are rejected by the smoothed share of blocked addresses
among those that rules have judged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.shared import stored

SEEN = 5  # addresses from which on a segment is a branch of its own
STRENGTH = 8.0  # judged addresses that the parent's share counts as
DIFFERENT = 2.0  # standard errors from which on a branch stands for itself
REJECT = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of some rules like ``example.org/news/`` that fits, or NULL.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def template_of(host: Column, path: Column) -> Column:
    """The host and all segments of the path, with numbers in the segments replaced by a wildcard."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.concat(F.array(host), F.transform(parts, lambda x: F.regexp_replace(x, "[0-9]++", "*")))


def _branches(live: DataFrame, depth: int) -> DataFrame:
    """The branches below each node, with their share of blocked addresses.

    A segment that few addresses have is variable and joins the wildcard branch.  A branch
    without evidence, or whose record does not differ from its parent's, has the parent's
    share; siblings that differ from it alike are judged by their records taken together.
    """
    sums = [F.sum(c).alias(c) for c in ("seen", "judged", "bad")]
    rare = (F.col("seen") < SEEN) & F.lit(depth > 0)  # each host stands for itself
    named = (live.groupBy("node", "share", F.get("template", F.lit(depth)).alias("branch")).agg(*sums)
             .withColumn("branch", F.when(rare, "*").otherwise(F.col("branch")))
             .groupBy("node", "share", "branch").agg(*sums))
    own, error = F.try_divide("bad", "judged"), F.sqrt(F.try_divide(F.col("share") * (1 - F.col("share")), F.col("judged")))
    alike = F.when(F.abs(own - F.col("share")) > DIFFERENT * error, F.floor(own * 4))
    named = named.withColumn("alike", alike if depth else F.when(own.isNotNull(), F.xxhash64("branch")))
    merged = named.where("alike is not null").groupBy("node", "alike").agg(F.sum("judged").alias("n"), F.sum("bad").alias("b"))
    smoothed = (F.col("b") + STRENGTH * F.col("share")) / (F.col("n") + STRENGTH)
    return named.join(merged, ["node", "alike"], "left").select(
        F.col("node").alias("parent"), "branch", F.xxhash64("node", "branch").alias("below"),
        F.coalesce(smoothed, "share").alias("purity"),
        # Only where some are blocked, some allowed and some unjudged can a deeper look tell more.
        ((F.col("bad") > 0) & (F.col("bad") < F.col("judged")) & (F.col("judged") < F.col("seen"))).alias("mixed"))


def rejected_templates(ruled: DataFrame) -> DataFrame:
    """Templates that the tree rejects, from addresses with ``template`` and ``blocked`` (1, 0 or NULL).

    The tree grows one segment at a time, only below branches of mixed record, and as deep as
    the paths go.  Only counts per template take part, and each level is stored.
    """
    tree = stored(ruled.groupBy("template").agg(
        F.count("*").alias("seen"), F.count("blocked").alias("judged"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")), "templates")
    rejected = tree.where("false").select("template")
    live = tree.select("*", F.lit(0).cast("long").alias("node"), F.lit(
        tree.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("judged"), F.lit(0)) + 2)).first()[0]).alias("share"))
    depth = 0
    while not live.isEmpty():
        branches = stored(_branches(live, depth), "branches")
        named, others = branches.where("branch <> '*'"), branches.where("branch = '*'").drop("branch")
        segment = F.get("template", F.lit(depth))
        grown = (live.join(named, (F.col("node") == F.col("parent")) & (segment == F.col("branch")), "left")
                 .join(others.toDF("at", "other", "other_purity", "other_mixed"), F.col("node") == F.col("at"), "left"))
        ends = F.size("template") == depth + 1
        grown = stored(grown.select(
            "template", "seen", "judged", "bad", F.coalesce("below", "other").alias("node"),
            F.coalesce("purity", "other_purity").alias("share"), (F.coalesce("mixed", "other_mixed") & ~ends).alias("mixed")), "templates")
        rejected = rejected.unionByName(grown.where(~F.col("mixed") & (F.col("share") > REJECT)).select("template"))
        live = grown.where("mixed").drop("mixed")
        depth += 1
    return rejected


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every address: (id, host, path, rule, verdict).

    The verdict is the longest fitting rule's (``block`` if it is in both lists), else that
    of the address's template.  An address that is NULL or has no ``://`` has an empty host
    and path and belongs to the template of all such; without any evidence it is allowed.
    Repeated rows each count and each get a verdict; an empty table gives an empty result.
    """
    read = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = read.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    ruled = ruled.select("*", F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block)).cast("int")).alias("blocked"),
                         template_of(F.col("host"), F.col("path")).alias("template"))
    rejected = rejected_templates(ruled).select(F.col("template").alias("rejected"))
    verdict = F.when(F.coalesce(F.col("blocked") == 1, F.col("rejected").isNotNull()), "block").otherwise("allow")
    return (ruled.join(rejected, F.col("blocked").isNull() & (F.col("template") == F.col("rejected")), "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict")))
