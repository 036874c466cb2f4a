"""Allowing or blocking pages by URL rules and by the company their hosts keep.

Rules decide the pages they fit. For all others the host decides: trust flows
along links from hosts with allowed pages, distrust flows against links from
hosts with blocked pages (who links to a bad host is suspect). Both are
personalised PageRanks over the host graph, taken as a share of the host's
ordinary rank, so large and small hosts are held to the same threshold.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revora.sources.tables import materialize, table_path

DAMPING = 0.8
ROUNDS = 8       # between two looks at how far the scores still move
SETTLED = 0.001  # of a score: smaller moves don't matter any more
THRESHOLD = 0.5  # block a host whose distrusted share exceeds its trusted one by more

# (verdict, host and path): a rule holds for the host and all its subdomains.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the host (in lower case) and the path of ``url``; both are empty for
    a null url or one without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns(
        {"host": ascii_lower(F.regexp_extract(url, part, 1)), "path": F.regexp_extract(url, part, 2)}
    )


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules for each host: (host, rules), found through its parent domains."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    ruled = rules.select(
        F.substring_index("rule", "/", 1).alias("suffix"),
        F.struct(
            F.length("rule").alias("length"),
            (F.col("verdict") == "block").alias("block"),  # wins between equally long rules
            "rule",
            "verdict",
            F.expr("substring(rule, locate('/', rule))").alias("path"),
        ).alias("r"),
    )
    return (
        hosts.select("host", F.explode(suffixes).alias("suffix"))
        .join(ruled, "suffix")
        .groupBy("host")
        .agg(F.collect_set("r").alias("rules"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, weight): absolute links between hosts, counted over all pages,
    and one link each way between a host and the domain above it."""
    linked = (
        pages.where(F.contains("html", F.lit("//")))
        .select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
        .select("src", ascii_lower(F.col("dst")).alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    above = (
        pages.select(F.col("host").alias("src")).distinct()
        .where(F.size(F.split("src", r"\.")) > 2)
        .select("src", F.expr("substring(src, locate('.', src) + 1)").alias("dst"), F.lit(1.0).alias("weight"))
    )
    both = linked.unionAll(above).unionAll(above.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return both.where("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _scores(state: DataFrame) -> DataFrame:
    score = F.coalesce(F.try_divide("distrust", "back"), F.lit(0.0)) - F.coalesce(F.try_divide("trust", "rank"), F.lit(0.0))
    return state.select("host", F.round(score, 9).alias("score"))


def host_scores(hosts: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(host, score): distrusted minus trusted share of each host's rank, -1 to 1.

    ``hosts`` has host, pages, allowed, blocked. All four ranks move in one join
    and one aggregation per round, until no score moves by more than SETTLED in
    ROUNDS rounds. As each round passes on less, that takes about as many rounds
    for any graph.
    """
    out = links.groupBy("src").agg(F.sum("weight").alias("out"))
    into = links.groupBy("dst").agg(F.sum("weight").alias("into"))
    shares = links.join(out, "src").join(into, "dst")
    none = F.lit(0.0)
    messages = materialize(
        shares.select("src", "dst", (F.col("weight") / F.col("out")).alias("along"), none.alias("against")).unionAll(
            shares.select("dst", "src", none, F.col("weight") / F.col("into"))
        )
    )
    ranks = {"trust": ("allowed", "along"), "rank": ("pages", "along"),
             "distrust": ("blocked", "against"), "back": ("pages", "against")}
    start = hosts.select("host", *[F.col(seed).cast("double").alias(r) for r, (seed, _) in ranks.items()])
    state = start
    while True:
        before = _scores(state).withColumnRenamed("score", "old")
        for _ in range(ROUNDS):
            moved = state.join(messages, F.col("host") == F.col("src")).select(
                F.col("dst").alias("host"), *[(F.col(r) * F.col(way) * damping).alias(r) for r, (_, way) in ranks.items()]
            )
            state = start.unionAll(moved).groupBy("host").agg(*[F.sum(r).alias(r) for r in ranks])
        state = materialize(state)
        change = _scores(state).join(before, "host", "left").agg(F.max(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0)))))
        if (change.first()[0] or 0) <= SETTLED:
            return _scores(state)


def judge_pages(pages: DataFrame, rules: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, host_score.

    ``rules`` has verdict (allow or block) and rule, a host and a path like
    ``example.com/news/``. The longest rule that fits decides; a page that none
    fits is blocked if its host's score is above ``threshold``. Null html has
    no links; a page without a host is allowed, as nothing speaks against it.
    """
    own = with_host_and_path(pages.select("page_id", "url", F.col("html").cast("string").alias("html")))
    counted = own.groupBy("host").agg(F.count("*").alias("n"))
    fitting = host_rules(counted, rules)
    judged = own.select("page_id", "host", "path").join(fitting, "host", "left").select(
        "page_id", "host", "path",
        F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"]))).alias("r"),
    )
    hosts = materialize(
        judged.groupBy("host").agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("r.verdict") == "allow").alias("allowed"),
            F.count_if(F.col("r.verdict") == "block").alias("blocked"),
        )
    )
    scores = host_scores(hosts, materialize(host_links(own)))
    by_host = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", by_host).alias("verdict"), F.col("score").alias("host_score"),
    )


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every page of the table under the standing rules."""
    rules = spark.createDataFrame(RULES, "verdict STRING, rule STRING")
    return judge_pages(spark.read.parquet(table_path(base_dir, "pages")), rules)
