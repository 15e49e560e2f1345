"""Allow or block URLs by rules, with built-in functions only.

Each rule is a regular expression over ``host + path``.  It is indexed by its
rarest literal token, counted over the URLs at hand; the tokens of a URL
fetch candidate rules, and only those run their expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Site rules: host and path prefix; a rule covers its host and all subdomains.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Pattern rules decide where no site rule fits: (name, expression over host + path, its literal tokens, verdict).
PATTERN_RULES = (
    ("ad tracker host", r"^(?:[^/]*\.)?ads?-track\.", ("track",), "block"),
    ("ad server path", r"/adserver/", ("adserver",), "block"),
    ("tracking pixel", r"/pixel\.gif$", ("pixel",), "block"),
)
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to ``?`` or ``#``; empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, sites: Sequence = SITE_RULES, patterns: Sequence = PATTERN_RULES) -> DataFrame:
    """Rules as rows: rule, verdict, is_site, pattern, tokens (literals that every fitting URL holds as whole tokens)."""
    site = spark.createDataFrame(list(sites), "rule string, verdict string")
    escaped = F.regexp_replace("rule", r"([^A-Za-z0-9/])", r"\\$1")
    site = site.select(
        "rule", "verdict", F.lit(True).alias("is_site"),
        F.concat(F.lit("^(?:[^/]*\\.)?"), escaped).alias("pattern"),
        F.regexp_extract_all("rule", F.lit("[A-Za-z0-9]+(?=[^A-Za-z0-9])"), F.lit(0)).alias("tokens"),
    )
    rows = [(name, verdict, False, pattern, list(tokens)) for name, pattern, tokens, verdict in patterns]
    return site.unionByName(spark.createDataFrame(rows, site.schema)) if rows else site


def judge(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern_rule`` to each row.

    The longest fitting site rule decides (ties: the smaller rule text), else
    the first fitting pattern rule by name, else ``DEFAULT_VERDICT``.  A null
    URL, or one without ``://``, has an empty host and path and fits no site
    rule.  Input columns with these names are replaced; repeated rows stay.
    """
    host, path = host_and_path(df[url])
    outputs = ("host", "path", "rule", "verdict", "pattern_rule")
    kept = [c for c in df.columns if c not in outputs]
    # A null character never stands in a column name of the caller, so "\0key" is free.
    df = df.select(*[df[c] for c in kept], host.alias("host"), path.alias("path"))
    df = df.withColumn("\0key", F.concat("host", "path"))
    words = F.array_distinct(F.split("target", "[^A-Za-z0-9]+"))
    tokens = df.select(F.col("\0key").alias("target")).distinct().select("target", F.explode(words).alias("token"))

    literals = rules.select("rule", "is_site", F.explode("tokens").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (
        literals.join(seen, "token", "left")
        .groupBy("rule", "is_site")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
        .join(rules.drop("tokens"), ["rule", "is_site"])
    )
    # The least struct wins: site rules first, longest first, then by name.
    size = F.when(F.col("is_site"), -F.length("rule")).otherwise(0)
    best = (
        tokens.join(index, "token")
        .where(F.expr("target rlike pattern"))
        .groupBy("target")
        .agg(F.min(F.struct((~F.col("is_site")).alias("late"), size.alias("size"), "rule", "verdict")).alias("best"))
    )
    joined = df.join(best, df["\0key"] == best["target"], "left")
    is_site = ~F.col("best.late")
    return joined.select(
        *[df[c] for c in kept], "host", "path",
        F.when(is_site, F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        F.when(~is_site, F.col("best.rule")).alias("pattern_rule"),
    )
