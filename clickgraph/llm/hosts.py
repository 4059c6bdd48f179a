"""Filtering pages by address: written rules first, then the company a host keeps.

Rules allow or block domains and folders. Hosts that no rule settles are judged
by the link graph: trust flows along links from hosts that the rules allow, and
distrust flows against them from blocked hosts, as whoever links to a bad host
is suspicious.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickgraph.llm.frames import ascii_lower
from clickgraph.sources.tables import stored

#: The host of an absolute link in a page.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
#: Second labels below which countries register names, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "ne", "net", "nom", "or", "org")
#: Domains whose hosts belong to different people.
SHARED = ("appspot.com", "blogspot.com", "github.io", "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "tumblr.com", "vercel.app", "wordpress.com")
#: The longest name that a host can have.
LONGEST_NAME = 253
#: Share of its rank that a host passes on.
DAMPING = 0.85
#: Share of all rank that may be missing when the ranks count as settled.
TOLERANCE = 1e-6


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z lower-cased; empty without it."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, with its verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules.items(), key=lambda x: len(x[0])):
        domain, _, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + folder)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def family_links(hosts: DataFrame) -> DataFrame:
    """Every host with its parent domain, up to the name that was registered: child, parent.

    That name has two labels, or three below a country's second level or a domain
    that many people share. IP addresses and names longer than a host can have get no parent.
    """
    # a.b.example.org stands below b.example.org, and that below example.org.
    labels = F.split("host", r"\.")
    size = F.size(labels)
    last = lambda n: F.array_join(F.slice(labels, size - n + 1, F.lit(n)), ".")
    country = (F.length(F.get(labels, size - 1)) == 2) & F.get(labels, size - 2).isin(*SECOND_LEVEL)
    registered = F.when(country | last(2).isin(*SHARED), 3).otherwise(2)
    named = hosts.where((F.length("host") <= LONGEST_NAME) & ~F.col("host").rlike(r"^[0-9.]+(:[0-9]*)?$|^\[") & (size > 2))
    named = named.where(size > registered)
    chain = F.transform(F.sequence(F.lit(1), size - registered), lambda i: F.struct(*[F.array_join(F.slice(labels, i + n, size), ".").alias(name) for n, name in enumerate(("child", "parent"))]))
    return named.select(F.inline(chain)).distinct()


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts: source, target, weight.

    They are the absolute links in ``html`` to other hosts, one for each page
    and target. A host and its parent domain, run by the same people, are
    linked both ways.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target"))
    links = linked.select(F.col("host").alias("source"), ascii_lower(F.col("target")).alias("target"))
    family = family_links(pages.select("host").union(links.select("target")).distinct())
    both = family.union(family.select("parent", "child")).toDF("source", "target")
    return links.union(both).where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count("*").alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank over several graphs at once: kind, host, rank.

    ``links`` has kind, source, target and weight; ``seeds`` has kind, host and
    rank, where all rank starts and to which the rest returns at each step. What
    reaches a host without links ends there.

    A host's rank is the sum of what arrives over paths of every length. Paths
    are followed until all longer ones together bring at most ``tolerance`` of
    the seeds' rank. Each step passes on ``DAMPING`` of the last at most, so
    the number of steps is bounded.
    """
    totals = links.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    shares = stored(
        links.join(totals, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("share")),
        "host-links",
    )
    start = F.col("rank") * (1 - DAMPING)

    def kept(ranks: DataFrame) -> tuple[DataFrame, float]:
        """The stored ranks with what came fresh, summed while they are written."""
        sums = Observation()
        table = stored(ranks.observe(sums, F.sum("fresh").alias("fresh")), "host-ranks")
        return table, sums.get["fresh"] or 0.0

    # ``fresh`` is the part of the rank that came with the last step.
    ranks, total = kept(seeds.select("kind", "host", start.alias("rank"), start.alias("fresh")))
    fresh = total
    while fresh * DAMPING > tolerance * total:
        share = F.col("fresh") * F.col("share") * DAMPING
        passed = ranks.where("fresh > 0").join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), share.alias("rank"), share.alias("fresh"))
        before = ranks.withColumn("fresh", F.lit(0.0))
        ranks, fresh = kept(passed.union(before).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("fresh").alias("fresh")))
    return ranks.drop("fresh")


def judge_pages(pages: DataFrame, rules: dict[str, str], threshold: float = 1.0) -> DataFrame:
    """Every page's page_id, host, path, rule, verdict, trust and distrust.

    ``rules`` gives ``allow`` or ``block`` for addresses like ``example.org/en/``.
    A rule holds for its host and all below it, where the path starts with the
    rule's; the longest rule wins. Other pages are blocked if their host's
    distrust is over ``threshold`` times its trust. Hosts that neither reaches
    are allowed, and so are pages without an address.

    Missing addresses have an empty host and path. Repeated rows are all judged,
    and columns other than page_id, url and html are left out.
    """
    parts = pages.select("page_id", "url", "html").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = parts.select("page_id", "host", "path", _matching(rules, F.col("host"), F.col("path")).alias("match"))
    links = stored(host_links(parts), "links")
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "weight")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    # A host starts with the share of its pages that the rules allow or block.
    share = lambda verdict: F.avg(F.coalesce(F.col("match.verdict") == verdict, F.lit(False)).cast("int"))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "rank").where("rank > 0").select("kind", "host", "rank")
    ranks = propagate(forward.union(backward), seeds)
    scores = ranks.groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")]
    )
    scored = judged.join(stored(scores, "host-scores"), "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_links).alias("verdict"), "trust", "distrust"
    )
