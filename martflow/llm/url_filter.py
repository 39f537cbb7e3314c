"""URL filtering by rules and by the reputation of hosts.

Where no rule fits, the host decides.  Its rate of bad pages is estimated by
empirical Bayes: labelled pages update a beta prior that the registered domain
supplies, whose own prior comes from its suffix, and so on up to the rate over
all pages.  A host's own pages are left out of the priors that it gets.  How
strongly each level holds to its prior follows from how much its members
differ.  A host is blocked when the lower bound of its posterior rate exceeds
the tolerated one, so a few bad pages never block a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources import tables

# (host, path, verdict); a rule covers the host, its subdomains and all paths below.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za", "com.cn", "com.mx")
MAX_BAD_RATE = 0.5
BOUND_DEVIATIONS = 1.645
TITLE_CHARS = 60


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  A page's outcome is known where a labelled document begins
    with its title: bad if the document is of low quality.
    """
    pages = tables.read_table(spark, root, "pages")
    labels = tables.read_table(spark, root, "labels").where(F.col("quality").isNotNull())
    documents = tables.read_table(spark, root, "documents")
    outcomes = (
        documents.select("doc_id", F.substring("text", 1, TITLE_CHARS).alias("title"))
        .join(labels.select("doc_id", (1 - F.col("quality")).alias("bad")), "doc_id")
        .groupBy("title")
        .agg(F.avg("bad").alias("bad"))
    )
    titled = pages.select("page_id", "url", _title(F.col("html")).alias("title"))
    return judge(titled.join(outcomes, "title", "left"))


def _title(html: Column) -> Column:
    title = F.regexp_extract(html, "<title>([^<]*)", 1)
    for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(reference), F.lit(character))
    return title


def judge(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", bad_column: str = "bad", rules: tuple = RULES
) -> DataFrame:
    """The id column, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``bad_column`` is a page's outcome from 0 to 1, null where unknown.  A URL
    that is null or without ``://`` has an empty host and path.  The longest
    rule that fits decides, else the host's reputation.  Every input row gives
    one output row.
    """
    rest = F.when(F.instr(url_column, "://") > 0, F.expr(f"substring(`{url_column}`, instr(`{url_column}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    located = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower()).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
        F.col(bad_column).cast("double").alias("bad"),
    )
    longest_first = sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    rule = F.coalesce(*(F.when(_fits(host, path), F.lit(host + path)) for host, path, _ in longest_first), F.lit(None))
    ruled = F.coalesce(*(F.when(_fits(host, path), F.lit(verdict)) for host, path, verdict in longest_first), F.lit(None))
    blocked = host_reputation(located.select("host", "bad")).select("host", (F.col("least_rate") > MAX_BAD_RATE).alias("blocked"))
    return located.join(blocked, "host", "left").select(
        id_column,
        "host",
        "path",
        rule.cast("string").alias("rule"),
        F.coalesce(ruled, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
    )


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, its posterior ``rate`` of bad pages and that rate's lower bound ``least_rate``.

    ``outcomes`` has ``host`` and ``bad`` (null where unknown).  Hosts without
    known outcomes take their domain's rate, with its uncertainty.  Without
    any outcome every rate is 0.
    """
    labels = F.split("host", "\\.")
    length = F.when(F.substring_index("host", ".", -2).isin(*LONG_SUFFIXES), 2).otherwise(1)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
        .withColumn("suffix", F.array_join(F.slice(labels, -F.least(length, F.size(labels)), length), "."))
        .withColumn("domain", F.array_join(F.slice(labels, -F.least(length + 1, F.size(labels)), length + 1), "."))
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0.0))).first()
    rate = bad / n if n else 0.0

    # Each prior comes from the other members of a group, so no page counts twice for its own host.
    other_suffixes = F.when(n > F.col("n"), (bad - F.col("bad")) / (n - F.col("n"))).otherwise(0.0)
    by_suffix = suffixes.select("suffix", F.col("n").alias("all_n"), F.col("bad").alias("all_bad"), other_suffixes.alias("prior"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "domain", F.col("n").alias("all_n"), F.col("bad").alias("all_bad"), _of_others(_hold(suffixes, rate)).alias("prior")
    )
    hold = _hold(hosts, rate)
    mean = (F.col("bad") + _of_others(_hold(domains, rate)) * hold) / (F.col("n") + hold)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + hold + 1))
    return hosts.join(by_domain, "domain").select(
        "host", mean.alias("rate"), F.greatest(F.lit(0.0), mean - BOUND_DEVIATIONS * deviation).alias("least_rate")
    )


def _of_others(hold: float) -> Column:
    """The posterior rate of a group without the member it is joined to."""
    return (F.col("all_bad") - F.col("bad") + F.col("prior") * hold) / (F.col("all_n") - F.col("n") + hold)


def _hold(groups: DataFrame, rate: float) -> float:
    """How many pages the prior of a level weighs, by the method of moments.

    The more the groups' rates differ beyond chance, the less it weighs.
    """
    count, total, squares, spread = (
        groups.where("n > 0")
        .agg(
            F.count(F.lit(1)),
            F.coalesce(F.sum("n"), F.lit(0)),
            F.coalesce(F.sum(F.col("n").cast("double") * F.col("n")), F.lit(0.0)),
            F.coalesce(F.sum(F.col("n") * (F.col("bad") / F.col("n") - rate) ** 2), F.lit(0.0)),
        )
        .first()
    )
    free = total - squares / total - (count - 1) if total else 0.0
    if count < 2 or free <= 0 or not 0 < rate < 1:
        return 10.0
    correlation = (spread / (rate * (1 - rate)) - (count - 1)) / free
    return 1 / min(max(correlation, 1e-3), 0.5) - 1
