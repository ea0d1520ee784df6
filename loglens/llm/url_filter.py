"""Judging URLs by host and path rules and by a list of unwanted pages.

A listed page is found by its canonical URL. The list first becomes a blocked
Bloom filter: each URL sets a few bits of one 64-bit word. The filter has a
fixed number of words, so it can be sent to every executor however long the
list is. It passes every listed URL and a few others; only those are joined
with the list itself, which settles them exactly. All of it is native SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: 64-bit words of the filter, 8 MB of bits; beyond some 5 million URLs more others pass.
FILTER_WORDS = 1 << 20

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between `://` and the path, in lower case; empty when there's no `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path, up to `?` or `#`; empty when there's no `://`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page; null when there's no host.

    Scheme, user name, default port, fragment, a leading `www.` and `m.`, a
    trailing slash and query parameters that only track visits are dropped.
    """
    host = F.regexp_replace(url_host(url), r"^.*@|:(80|443)?$", "")
    host = F.regexp_replace(host, r"^(www|m)\.|\.$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|gclid|fbclid)(=[^&]*)?(?=&|$)", "")
    kept = F.regexp_replace(kept, r"^&+", "")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null when none does.

    Rules are (verdict, `host/path`): they fit the host and all its subdomains
    where the URL's path starts with theirs.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        name = F.when(fits, rule).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _word(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(FILTER_WORDS))


def _bits(url: Column) -> Column:
    """Four bits of a 64-bit word, from a second hash of the URL."""
    spread = F.xxhash64(url, F.lit("bits"))
    bits = F.lit(0).cast("bigint")
    for place in (0, 6, 12, 18):
        at = F.shiftrightunsigned(spread, place).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), at))
    return bits


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `listed` for every row of `pages`.

    `pages` has page_id and url; `listed` has the urls of unwanted pages, in any
    spelling and order, repeats allowed. The longest rule that fits decides;
    where none does, a listed page is blocked and any other allowed. A null url,
    or one without `://`, has no host or path and is never listed.
    """
    unwanted = listed.select(canonical_url(listed["url"]).alias("canonical")).filter("canonical is not null")
    words = (
        unwanted.groupBy(_word(F.col("canonical")).alias("word"))
        .agg(F.bit_or(_bits(F.col("canonical"))).alias("set_bits"))
    )
    rows = pages.select("page_id", "url", canonical_url(pages["url"]).alias("canonical"))
    # At most FILTER_WORDS rows of two numbers are broadcast.
    probed = rows.join(F.broadcast(words), _word(F.col("canonical")) == F.col("word"), "left")
    bits = _bits(F.col("canonical"))
    possible = F.coalesce(F.col("set_bits").bitwiseAND(bits) == bits, F.lit(False))
    exact = unwanted.distinct().select("canonical", F.lit(True).alias("found")).hint("shuffle_hash")
    sure = probed.filter(~possible).select("page_id", "url", F.lit(False).alias("listed"))
    checked = probed.filter(possible).join(exact, "canonical", "left").select(
        "page_id", "url", F.coalesce("found", F.lit(False)).alias("listed")
    )
    split = sure.union(checked).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "listed"
    )
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(decision, F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
    return split.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "listed")
