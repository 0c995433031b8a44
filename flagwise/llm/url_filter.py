"""Judge urls by rules, and hosts without a rule by trust and distrust that spread over links.

Trust starts at hosts with allowed pages and follows links to the hosts they point to. Distrust
starts at hosts with blocked pages and runs against the links, to the hosts that point there. Both
are personalised PageRanks over host edges. A host is linked with the hosts its pages point to.
Trust also passes between a host and its parent domain, both ways. Distrust only passes from a domain
down to its subdomains: one bad host says nothing about others below the same domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.scratch import Scratch

#: Verdict by host and path; a rule holds for all subdomains and all paths that begin with its own.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

DAMPING = 0.85
STEPS = 12
#: A host is blocked when its distrust is more than this many times its trust,
DISTRUST_LIMIT = 1.0
#: and more than this share of what a host with blocked pages starts with, on average.
LEAST_DISTRUST = 0.05

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path up to a query or fragment; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Distinct edges between hosts for trust (``kind`` allow) and distrust (block).

    Columns: ``kind``, ``source``, ``target`` and ``weight``, the share of the source's edges of this kind.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1)))).alias("target"))
    links = linked.groupBy(F.col("host").alias("source"), F.lower("target").alias("target")).agg(F.count("*").alias("n"))
    hosts = pages.select("host").where("host != ''").distinct()
    # a.b.example.com belongs to b.example.com, and that to example.com.
    labels = F.split("host", r"\.")
    above = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(above(i).alias("source"), above(i + 1).alias("target")))
    # Longer names than 253 characters are no hosts.
    up = hosts.select(F.explode(F.when((F.size(labels) > 2) & (F.length("host") <= 253), steps)).alias("step")).select("step.*")
    up = up.where(F.col("target").rlike(r"^.+\..+$")).distinct()
    up = up.withColumn("n", F.lit(1).cast("long"))
    turned = lambda edges: edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    down = turned(up)
    allow = links.unionByName(up).unionByName(down).withColumn("kind", F.lit("allow"))
    block = turned(links).unionByName(down).withColumn("kind", F.lit("block"))
    edges = allow.unionByName(block).where("source != target and source != '' and target != ''").groupBy("kind", "source", "target").agg(F.sum("n").alias("n"))
    total = edges.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    return edges.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all")).alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, scratch: Scratch, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``edges`` has ``kind``, ``source``, ``target`` and ``weight``; ``seeds`` has ``kind``, ``host`` and ``seed``,
    which sums to 1 for each kind. Returns ``kind``, ``host`` and ``rank``; rank that reaches a host without
    further links leaves the graph.
    """
    rank = seeds.withColumnRenamed("seed", "rank")
    start = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("rank"))
    for step in range(1, steps + 1):
        passed = rank.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        passed = passed.select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("weight") * DAMPING).alias("rank"))
        rank = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 4 == 0 or step == steps:
            rank = scratch.save(rank, "ranks")
    return rank


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    The longest rule that fits decides; else the ranks of the host do. Hosts that hardly any distrust
    reaches are allowed, and so is a null url or one without ``://``. Repeated rows are judged alike; a null
    page has no links; other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    host, path = host_and_path(F.col(url_col))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    judged = scratch.save(parted.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule")), "pages")
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)

    edges = scratch.save(host_edges(parted), "edges")
    seeds = judged.withColumn("kind", verdict).where("kind is not null and host != ''").groupBy("kind", "host").agg(F.count("*").alias("n"))
    total = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = scratch.save(seeds.join(total, "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("seed")), "seeds")
    ranks = spread(edges, seeds, scratch).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(name) for kind, name in (("allow", "trust"), ("block", "distrust"))]
    )
    blocked_hosts = seeds.where("kind = 'block'").count()
    least = LEAST_DISTRUST * (1 - DAMPING) / max(1, blocked_hosts)
    bad = F.coalesce(F.col("distrust") > F.greatest(DISTRUST_LIMIT * F.col("trust"), F.lit(least)), F.lit(False))
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"
    )
