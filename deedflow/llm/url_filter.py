"""Filter pages by URL: rules for hosts and paths, then a list of blocked URLs.

The list may hold any number of URLs.  A blocked Bloom filter of it (each URL
sets its bits inside one small block, so a probe reads one row) lets almost all
other pages pass at once; only possible hits are compared with the list itself,
by an exact join.  Everything runs on built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.storage import stored

# (action, host and path): a rule fits its host and all subdomains, if the path starts with the rule's.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

WORDS = 4
BITS_PER_URL = 20
# A filter of at most this many bytes is sent to all executors; a larger one is joined by block.
MAX_BROADCAST_BYTES = 64 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    pattern = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, pattern, 2), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, query, fragment or closing slash."""
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", "")))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its action; null where none does."""
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for does, text in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        rule, action = F.when(fits, text).otherwise(rule), F.when(fits, does).otherwise(action)
    return rule, action


def _bits(url: Column) -> list[Column]:
    """Two bits in each word of a block."""
    digest = F.xxhash64(F.lit("bits"), url)

    def bit(k: int) -> Column:
        at = F.shiftrightunsigned(digest, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), at)

    return [bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k in range(WORDS)]


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    ``listed(url)`` holds the blocked URLs in canonical form.  The longest rule
    that fits a page decides; without one, a listed URL is blocked and any other
    allowed.  A page without a host is allowed.  Repeated rows and repeated or
    null list entries change nothing.
    """
    listed = stored(listed.select(F.col("url").alias("listed_url")).where("listed_url is not null").distinct(), "listed-urls")
    blocks = 1 + listed.count() * BITS_PER_URL // (64 * WORDS)

    def block(url: Column) -> Column:
        return F.pmod(F.xxhash64(url), F.lit(blocks))

    names = [f"word_{k}" for k in range(WORDS)]
    bloom = listed.groupBy(block(F.col("listed_url")).alias("block")).agg(
        *(F.bit_or(bits).alias(name) for name, bits in zip(names, _bits(F.col("listed_url")), strict=True))
    )
    if blocks * 8 * (WORDS + 1) <= MAX_BROADCAST_BYTES:
        bloom = F.broadcast(bloom)

    host, path = url_parts(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, action = longest_rule(F.col("host"), F.col("path"), rules)
    read = read.select("*", rule.alias("rule"), action.alias("action"))
    address = canonical_url(F.col("host"), F.col("path"))
    result = ["page_id", "host", "path", "rule"]
    ruled = read.where("action is not null or host = ''").select(*result, F.coalesce("action", F.lit("allow")).alias("verdict"))

    probed = read.where("action is null and host != ''").select(*result, address.alias("address"))
    probed = probed.withColumn("block", block(F.col("address"))).join(bloom, "block", "left")
    inside = [F.col(name).bitwiseAND(bits) == bits for name, bits in zip(names, _bits(F.col("address")), strict=True)]
    possible = F.coalesce(inside[0] & inside[1] & inside[2] & inside[3], F.lit(False))
    passed = probed.where(~possible).select(*result, F.lit("allow").alias("verdict"))
    hits = probed.where(possible).join(listed, F.col("address") == F.col("listed_url"), "left")
    hits = hits.select(*result, F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow").alias("verdict"))
    return ruled.unionByName(passed).unionByName(hits)
