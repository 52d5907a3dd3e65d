"""URL verdicts: host and path rules first, then exact membership in a list of hosts.

The list is kept as a cascade of Bloom filters over the complete set of hosts of the corpus. The
first filter encodes the listed hosts, the second the unlisted hosts that the first one lets through,
the third the listed hosts that the second one lets through, and so on until no host is left over.
For every host of the corpus the walk through the levels ends at the right answer, so the test is
exact, needs no join and costs a few bit look-ups per row inside the scan.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule and are allowed.
Repeated pages are judged row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import written
from sparkwise.sources.tables import read_table

#: Verdict, host and path of each rule; a rule also holds for subdomains of its host.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Words that mark a host as unwanted when they stand as a whole part of its name.
UNWANTED = [
    "ad", "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "loans", "pill", "pills", "poker", "porn",
    "sex", "spam", "tracker", "viagra", "xxx",
]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower()), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``bits`` bits in ``words`` of 64, tested at ``hashes`` places."""

    number: int
    bits: int
    hashes: int
    words: dict[int, int]

    def holds(self, key: Column) -> Column:
        # The text is a constant that Spark parses once into an array, whatever the number of rows.
        texts = ",".join(str(self.words.get(i, 0)) for i in range(self.bits // 64))
        words = F.split(F.lit(texts), ",").cast("array<bigint>")
        out = F.lit(True)
        for place in _places(key, self.number, self.bits, self.hashes):
            word = F.get(words, F.floor(place / 64).cast("int"))
            out = out & (F.getbit(word, (place % 64).cast("int")) == 1)
        return out


def _places(key: Column, number: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(number * 64 + j), key), F.lit(bits)) for j in range(hashes)]


def _encode(keys: DataFrame, number: int, count: int, bits_per_key: int, hashes: int) -> Level:
    bits = -(-max(count * bits_per_key, 64) // 64) * 64
    place = F.col("place")
    rows = (
        keys.select(F.explode(F.array(*_places(F.col("key"), number, bits, hashes))).alias("place"))
        .groupBy(F.floor(place / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        .collect()
    )
    return Level(number, bits, hashes, {r["word"]: r["bits"] for r in rows})


def bloom_cascade(
    keys: DataFrame, bits_per_key: int = 12, hashes: int = 8, max_bytes: int = 64 << 20
) -> list[Level] | None:
    """Filter levels for ``keys``: a column ``key`` of distinct values and a boolean ``listed``.

    Only filters reach the driver, never keys. If the first filter alone would exceed ``max_bytes``
    the result is None, and the caller joins with the list instead.
    """
    own, other = keys.where("listed"), keys.where("not listed")
    levels: list[Level] = []
    while count := own.count():
        if count * bits_per_key > 8 * max_bytes:
            return None
        level = _encode(own, len(levels), count, bits_per_key, hashes)
        levels.append(level)
        own, other = other.where(level.holds(F.col("key"))), own
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed."""
    out = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        out = F.when(level.holds(key), out).otherwise(F.lit(level.number % 2 == 1))
    return out


def judge_urls(pages: DataFrame, listed, url: str = "url", rules=RULES, max_bytes: int = 64 << 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to ``pages``.

    ``listed`` is a function of a host column that says whether a host is on the list. It runs once
    per distinct host; the rows themselves only meet the filter cascade.
    """
    host, path = host_and_path(F.col(url))
    named = pages.withColumns({"host": host, "path": path})
    hosts = written(
        named.groupBy(F.col("host").alias("key")).agg(F.lit(1).alias("one")).select("key", listed(F.col("key")).alias("listed")),
        "hosts",
    )
    levels = bloom_cascade(hosts, max_bytes=max_bytes)
    if levels is None:
        marks = hosts.where("listed").select(F.col("key").alias("host"), F.lit(True).alias("listed"))
        named = named.join(marks, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    else:
        named = named.withColumn("listed", in_cascade(F.col("host"), levels))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        named.withColumn("found", found)
        .withColumn("rule", F.col("found.rule"))
        .withColumn("verdict", F.coalesce(F.col("found.verdict"), F.when(F.col("listed"), "block").otherwise("allow")))
        .drop("found")
    )


def unwanted_host(host: Column, words=UNWANTED) -> Column:
    """Whether a part of the host's name, between dots and hyphens, is an unwanted word."""
    return host.rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of ``pages`` by rule, else by its host's place on the unwanted list."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, unwanted_host).select("page_id", "host", "path", "rule", "verdict", "listed")
