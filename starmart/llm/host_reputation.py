"""Judge urls by rules, and by the reputation of their hosts.

A host with few labelled pages says little by itself.  Its share of bad pages
is drawn towards that of its registered domain, which is drawn towards that of
its suffix, which is drawn towards that of all pages.  How strongly is learnt
from how much the shares at each level differ (a beta-binomial prior fitted by
moments).  A host is blocked when even a cautious lower bound of its share of
bad pages is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import table_path

#: Host, path and verdict; the longest rule that fits decides.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "co.za"]
MAX_BAD = 0.5
#: Standard deviations between the posterior's mean and its lower bound (about 5 %).
CAUTION = 1.645
#: A prior is worth this many labelled pages at least and at most, so a single label never decides.
LEAST_PAGES, MOST_PAGES = 5.0, 1000.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; null if none does."""
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for h, p, _ in longest]
    return (F.coalesce(*[F.when(f, F.lit(h + p)) for f, (h, p, _) in zip(fits, longest)]),
            F.coalesce(*[F.when(f, F.lit(v)) for f, (_, _, v) in zip(fits, longest)]))


def _levels(hosts: DataFrame) -> DataFrame:
    """``hosts`` with the registered domain and the suffix of each host."""
    long = F.substring_index("host", ".", -2).isin(LONG_SUFFIXES)
    return hosts.withColumn("domain", F.when(long, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))) \
        .withColumn("suffix", F.when(long, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1)))


def prior_strength(groups: DataFrame) -> float:
    """Pages that a prior is worth, from how much the shares of ``groups`` (n, bad) differ beyond chance."""
    k, n, n2, bad, spread = groups.where("n > 0").agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum("bad"), F.sum(F.col("bad") * F.col("bad") / F.col("n"))).first()
    if k < 2 or not 0 < bad < n:
        return 10.0
    share = bad / n
    chance = share * (1 - share)
    room = n - n2 / n - (k - 1)
    same = (spread - n * share * share - chance * (k - 1)) / (chance * room) if room > 0 else 0.0
    return min(MOST_PAGES, max(LEAST_PAGES, 1 / max(same, 1e-3) - 1))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """(host, pages, bad, share, low): posterior share of bad pages and its lower bound.

    ``outcomes`` has a row for each page: host and bad (1, 0, or null where the
    page has no label).  Only one number for each level reaches the driver.
    """
    hosts = _levels(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    prior = F.lit((bad + 0.5) / (n + 1))

    def drawn(level: DataFrame, prior: Column, strength: float, name: str) -> DataFrame:
        return level.withColumn(name, (F.col("bad") + strength * prior) / (F.col("n") + strength))

    by_suffix = drawn(suffixes, prior, prior_strength(suffixes), "suffix_share").select("suffix", "suffix_share")
    by_domain = drawn(domains.join(by_suffix, "suffix"), F.col("suffix_share"), prior_strength(domains), "domain_share") \
        .select("domain", "suffix", "domain_share")
    strength = prior_strength(hosts)
    weight = F.col("n") + strength
    return drawn(hosts.join(by_domain, ["domain", "suffix"]), F.col("domain_share"), strength, "share") \
        .withColumn("low", F.greatest(F.lit(0.0), F.col("share") - CAUTION * F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + 1)))) \
        .select("host", F.col("n").alias("pages"), "bad", "share", "low")


def judged_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] = RULES,
                max_bad: float = MAX_BAD, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, bad_share, bad_low) for every row of ``pages``.

    ``labels`` has the key and ``bad`` (1 or 0); of several labels the worst
    counts.  A page without a url, or with one that has no ``://``, has an
    empty host, which is judged like any other.  Repeated rows are pages; other
    columns are ignored, whatever their names.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    worst = labels.groupBy(F.col(key).alias("key")).agg(F.max("bad").alias("bad"))
    known = host_reputations(pages.join(worst, "key", "left").select("host", "bad"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("low") > max_bad, "block").otherwise("allow")
    return pages.join(known, "host").select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"),
        F.col("share").alias("bad_share"), F.col("low").alias("bad_low"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's url; a page is bad if its document is labelled toxic or of low quality."""
    labels = spark.read.parquet(table_path(source_dir, "labels")).select(
        F.col("doc_id").alias("page_id"), F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0).alias("bad"))
    return judged_urls(spark.read.parquet(table_path(source_dir, "pages")), labels)
