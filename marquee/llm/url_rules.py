"""Judging page addresses by domain rules and indexed pattern rules.

Domain rules fit a host with all its subdomains below a path; the longest one
decides.  Addresses that none fits go to the pattern rules.  Each pattern names
literal tokens that any match contains and is indexed under the one rarest in
the corpus; an address's own tokens fetch the patterns worth running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host/path, verdict)
DOMAIN_RULES = (("net/", "block"), ("example.net/en/", "allow"),
                ("example.com/de/", "block"), ("org/fr/", "allow"))
# (pattern, tokens that stand in every match, verdict); the first that matches decides.
PATTERN_RULES = (
    (r"://[^/?#]*\bfamily\b[^/?#]*/", ("family",), "allow"),
    (r"://[^/?#]*\bcasino\b", ("casino",), "block"),
    (r"://[^/?#]*\bcasinos\b", ("casinos",), "block"),
    (r"/online[-_]poker\b", ("online", "poker"), "block"),
    (r"\bsports?[-_]betting\b", ("betting",), "block"),
    (r"/free[-_]porn\b", ("free", "porn"), "block"),
    (r"\bxxx\b[^?#]*\bvideos?\b", ("xxx",), "block"),
    (r"/buy[-_](cheap[-_])?viagra\b", ("buy", "viagra"), "block"),
    (r"/wp-login\.php\b", ("wp", "login", "php"), "block"),
    (r"[?&]sessionid=", ("sessionid",), "block"),
    (r"/tag/[^/]+/page/\d+", ("tag", "page"), "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null address or one without ``://``."""
    marker = F.instr(url, "://")
    rest = F.when(marker > 0, F.substring(url, marker + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    return (F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")),
            F.coalesce(path, F.lit("")))


def domain_rule(host: Column, path: Column, rules=DOMAIN_RULES) -> Column:
    """The longest rule that fits as ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda each: len(each[0])):
        domain, _, below = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(
            path, F.lit("/" + below))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    return F.array_distinct(F.split(F.translate(url, UPPER, LOWER), "[^a-z0-9]+"))


def rule_index(pages: DataFrame, patterns=PATTERN_RULES) -> dict[str, list[int]]:
    """Pattern numbers under their rarest token, by how many addresses hold each.

    Only tokens that patterns name are counted, so the counts are as many as those.
    """
    named = F.array(*(F.lit(t) for t in sorted({t for _, own, _ in patterns for t in own})))
    held = pages.select(F.explode(F.array_intersect(url_tokens(F.col("url")), named)).alias("token"))
    counts = {row["token"]: row["count"] for row in held.groupBy("token").count().collect()}
    index: dict[str, list[int]] = {}
    for number, (_, tokens, _) in enumerate(patterns):
        index.setdefault(min(tokens, key=lambda t: (counts.get(t, 0), t)), []).append(number)
    return index


def pattern_verdict(url: Column, index: dict[str, list[int]], patterns=PATTERN_RULES) -> Column:
    """Verdict of the first matching pattern; ``allow`` where none matches."""
    rules = F.create_map(*(part for token, numbers in index.items() for part in (
        F.lit(token), F.array(*(F.struct(F.lit(n).alias("number"), F.lit(patterns[n][0]).alias(
            "pattern"), F.lit(patterns[n][2]).alias("verdict")) for n in numbers)))))
    indexed = F.array(*(F.lit(token) for token in index))
    fetched = F.flatten(F.transform(F.array_intersect(url_tokens(url), indexed),
                                    lambda token: rules[token]))
    lowered = F.translate(url, UPPER, LOWER)
    matching = F.filter(fetched, lambda rule: F.rlike(lowered, rule["pattern"]))
    return F.coalesce(F.array_min(matching)["verdict"], F.lit("allow"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the domain ``rule`` and the ``verdict`` per page.

    Needs ``page_id`` and ``url``; other columns are ignored.  Repeated rows are
    judged alike, and a null address is allowed, with empty host and path.
    """
    index = rule_index(pages)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("ruling", domain_rule(F.col("host"), F.col("path")))
    return ruled.select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"),
        F.coalesce("ruling.verdict", pattern_verdict(F.col("url"), index)).alias("verdict"))
