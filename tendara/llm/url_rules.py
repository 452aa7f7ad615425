"""URL filter whose pattern rules are found by their rarest literal token.

A rule names a host and a path prefix and fits the host, its subdomains and every path that
starts so; the longest fitting rule gives the verdict. URLs that no such rule fits are judged by
pattern rules: regular expressions over the whole URL, each with the literal tokens a match must
contain. All rules are indexed by whichever of their tokens the fewest URLs have. The tokens of a
URL fetch their rules, and only those are tried. Rules without a token are tried on every URL.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[^0-9a-z]+"
# The token of rules that have none; all URLs have it.
EVERY_URL = ""
# The rule table is broadcast up to this many rules; a larger one is joined by a shuffle.
MAX_BROADCAST_RULES = 100_000


class PrefixRule(NamedTuple):
    verdict: str
    host: str
    path: str


class PatternRule(NamedTuple):
    """``pattern`` is matched against the lower-cased URL; ``literals`` occur in every match as whole tokens."""

    verdict: str
    pattern: str
    literals: tuple[str, ...]


# Words that name a kind of site when they stand in its host.
HOST_WORDS = {
    "adult": ("porn", "porno", "xxx", "sex", "nude", "nudes", "erotic", "erotica", "hentai", "milf", "escort", "escorts", "camgirls", "sexcam", "nsfw", "fetish"),
    "gambling": ("casino", "casinos", "poker", "roulette", "blackjack", "slots", "jackpot", "betting", "sportsbook", "bingo", "gambling"),
    "drug shops": ("viagra", "cialis", "levitra", "tramadol", "xanax", "phentermine", "pills"),
    "pirated copies": ("warez", "torrent", "torrents", "keygen", "cracked", "nulled", "serialz"),
    "malware": ("malware", "spyware", "ransomware", "phishing", "botnet"),
    "advertising": ("adserver", "doubleclick", "popunder", "clickbank"),
    "loans and fakes": ("payday", "replica", "replicas", "essaywriting"),
}
PATTERN_RULES = (
    *(PatternRule("block", rf"://[^/?#]*\b{word}\b", (word,)) for words in HOST_WORDS.values() for word in words),
    # Schools and services for adults aren't meant.
    PatternRule("block", r"://[^/?#]*\badult\b(?![.-](education|learning|literacy|school|college|care|services|health)\b)", ("adult",)),
    *(PatternRule("block", rf"://[^/?#]*\b(account|login|secure|signin|wallet)-{word}\b", (word,)) for word in ("verify", "update", "confirm", "unlock")),
    *(PatternRule("block", rf"://[^?#]*\.{ending}([?#]|$)", (ending,)) for ending in ("exe", "msi", "scr", "apk")),
    PatternRule("block", r"[?&]malware=", ("malware",)),
)
DEFAULT_VERDICT = "allow"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_rows(prefixes: tuple[PrefixRule, ...], patterns: tuple[PatternRule, ...]) -> list[tuple]:
    rows = [(f"{r.host}{r.path}", r.verdict, r.host, r.path, None, len(r.host) + len(r.path),
             [t for t in re.split(TOKEN, r.host.lower()) if t]) for r in prefixes]
    return rows + [(r.pattern, r.verdict, None, None, r.pattern, 0, list(r.literals)) for r in patterns]


def index_rules(urls: DataFrame, prefixes: tuple[PrefixRule, ...], patterns: tuple[PatternRule, ...]) -> DataFrame:
    """The rules with ``token``: their literal token that the fewest rows of ``urls`` (tokens) have, or ``EVERY_URL``."""
    schema = "rule string, verdict string, rule_host string, rule_path string, pattern string, length int, tokens array<string>"
    rules = urls.sparkSession.createDataFrame(_rule_rows(prefixes, patterns), schema)
    asked = rules.select(F.explode("tokens").alias("token")).distinct()
    seen = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    counts = asked.join(seen, "token", "left").fillna(0, ["count"])
    rarest = (rules.select("rule", "tokens", F.explode("tokens").alias("token")).join(counts, "token")
              .groupBy("rule", "tokens").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    return rules.join(rarest, ["rule", "tokens"], "left").drop("tokens").fillna(EVERY_URL, ["token"])


def judge_urls(pages: DataFrame, prefixes: tuple[PrefixRule, ...] = (),
               patterns: tuple[PatternRule, ...] = PATTERN_RULES) -> DataFrame:
    """page_id, host, path, the prefix rule that fits best (else null) and the verdict of every row.

    Null URLs and URLs without ``://`` have an empty host and path and get the default verdict.
    A pattern's block outranks its allow where both match.
    """
    urls = (pages.select("url").filter(F.col("url").contains("://")).distinct()
            .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("tokens", F.array_union(F.split(F.lower("url"), TOKEN), F.array(F.lit(EVERY_URL)))))
    rules = index_rules(urls, prefixes, patterns)
    if len(prefixes) + len(patterns) <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    on_host = (F.col("host") == F.col("rule_host")) | F.col("host").endswith(F.concat(F.lit("."), F.col("rule_host")))
    fits = F.when(F.col("pattern").isNull(), on_host & F.col("path").startswith(F.col("rule_path"))).otherwise(
        F.expr("lower(url) rlike pattern"))
    best = (urls.select("url", "host", "path", F.explode("tokens").alias("token")).join(rules, "token").filter(fits)
            .groupBy("url").agg(F.max(F.struct("length", F.col("verdict") == "block", "rule", "verdict", "pattern")).alias("best")))
    return (pages.select("page_id", "url").join(best, "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.when(F.col("best.pattern").isNull(), F.col("best.rule")).alias("rule"),
                    F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))
