"""URL filter lists as a cascade of Bloom filters.

One Bloom filter over the listed keys also accepts some keys that are not
listed. If all keys that will ever be asked are known, those false positives
can be found and put into a second filter, the listed keys that the second
filter wrongly accepts into a third, and so on until none is left. The cascade
then answers exactly for every key of the corpus, and a lookup needs neither
the list nor a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table, lower_ascii, saved

BITS_PER_KEY = 10
HASHES = 5
# Largest filter sent to the executors, in bits (32 MB). Longer lists are split
# by key hash into parts that are looked up one after another.
MAX_BITS = 1 << 28

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Words in a host name that put the host on the block list: gambling, adult sites, ad servers.
BLOCKED_HOST_WORDS = ("ads", "adserver", "bet", "bets", "casino", "poker", "porn", "sex", "track", "tracker", "xxx")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(first: np.ndarray, second: np.ndarray, size: int) -> list[np.ndarray]:
    """Positions of a key in a filter of ``size`` bits."""
    a, b = first.astype(np.uint64), second.astype(np.uint64) | np.uint64(1)
    return [((a + np.uint64(i) * b) >> np.uint64(11)) % np.uint64(size) for i in range(HASHES)]


@dataclass
class Part:
    """Filters of one part of the list; odd levels hold keys, even ones false positives."""

    levels: list[np.ndarray]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        depth = np.zeros(len(first), np.int64)
        alive = np.ones(len(first), bool)
        for level in self.levels:
            for bit in _bits(first, second, len(level) * 8):
                alive &= (level[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            depth += alive
        # A key stopped by an even level passed an odd number of levels and is listed.
        return depth % 2 == 1

    def lookup(self, spark: SparkSession, first: Column, second: Column) -> Column:
        """:meth:`contains` for two columns of key hashes; the filters are broadcast."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("boolean")
        def listed(first: pd.Series, second: pd.Series) -> pd.Series:
            return pd.Series(shared.value.contains(first.to_numpy(), second.to_numpy()))

        return listed(first, second)


class BloomCascade:
    """Exact membership of the universe's keys in a list."""

    def __init__(self, parts: list[Part]):
        self.parts = parts

    def contains(self, spark: SparkSession, key: Column) -> Column:
        """Whether a key is listed; null is not. Each part is a broadcast of at most a few filters."""
        found = F.lit(False)
        for number, part in enumerate(self.parts):
            own = F.pmod(F.xxhash64(key, F.lit(2)), F.lit(len(self.parts))) == number
            found = found | (own & part.lookup(spark, F.xxhash64(key), F.xxhash64(key, F.lit(1))))
        return key.isNotNull() & found


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Cascade of the keys ``listed (key)`` that is exact for every key of ``universe (key)``.

    Keys in both tables may repeat; nulls are left out. An empty list gives a
    cascade that accepts nothing.
    """
    listed = saved(_hashed(listed), "listed-keys")
    others = saved(_hashed(universe).join(listed, "key", "left_anti"), "other-keys")
    count = listed.count()
    parts = -(-count * BITS_PER_KEY // MAX_BITS)
    return BloomCascade([_build_part(_part(listed, i, parts), _part(others, i, parts)) for i in range(parts)])


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.where("key IS NOT NULL").select("key").distinct().select(
        "key", F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit(1)).alias("second")
    )


def _part(keys: DataFrame, number: int, parts: int) -> DataFrame:
    return keys.where(F.pmod(F.xxhash64("key", F.lit(2)), F.lit(parts)) == number)


def _build_part(inside: DataFrame, outside: DataFrame) -> Part:
    levels: list[np.ndarray] = []
    count = inside.count()
    while count:
        level = _filter_of(inside, count)
        levels.append(level)
        passes = Part([level]).lookup(inside.sparkSession, F.col("first"), F.col("second"))
        inside, outside = saved(outside.where(passes), "false-positives"), inside
        count = inside.count()
    return Part(levels)


def _filter_of(keys: DataFrame, count: int) -> np.ndarray:
    """Filter of some keys; tasks send the filter's set bytes, not the keys."""
    size = max(64, -(-count * BITS_PER_KEY // 8) * 8)

    def set_bits(batches):
        filled = np.zeros(size // 8, np.uint8)
        for batch in batches:
            for bit in _bits(batch["first"].to_numpy(), batch["second"].to_numpy(), size):
                np.bitwise_or.at(filled, bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        at = np.flatnonzero(filled)
        yield pd.DataFrame({"at": at, "bits": filled[at].astype(np.int64)})

    rows = keys.select("first", "second").mapInPandas(set_bits, "at long, bits long")
    table = rows.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    level = np.zeros(size // 8, np.uint8)
    level[table["at"].to_numpy()] = table["bits"].to_numpy()
    return level


def judge(urls: DataFrame, rules: list[tuple[str, str, str]], blocked_hosts: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table with a column ``url``.

    A rule ``(host, path prefix, allow or block)`` fits its host and all
    subdomains; the longest fitting rule decides. Where none fits, hosts listed
    in ``blocked_hosts (key)`` are blocked and all others allowed.
    """
    spark = urls.sparkSession
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    # The forms a rule can take: so many host labels, so many characters of path.
    forms = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    universe = urls.select("host", "path").distinct()
    keys = universe.select(F.explode(F.array(*[_rule_key(*form) for form in forms])).alias("key")) if forms else None
    cascades = {
        verdict: build_cascade(_rule_list(spark, rules, verdict), keys) for verdict in ("allow", "block") if forms
    }
    hosts = build_cascade(blocked_hosts, universe.select(F.col("host").alias("key")))
    fits = []
    for form in forms:
        key = _rule_key(*form)
        for verdict, cascade in cascades.items():
            fit = F.struct(F.char_length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict"))
            fits.append(F.when(cascade.contains(spark, key), fit))
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    judged = urls.withColumns({
        "fit": F.greatest(*fits, nothing, nothing),
        "otherwise": F.when(hosts.contains(spark, F.col("host")), "block").otherwise("allow"),
    })
    return judged.withColumns({
        "rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", "otherwise")
    }).drop("fit", "otherwise")


def _rule_key(labels: int, chars: int) -> Column:
    """The only rule of a form that could fit a URL; null if its host or path is shorter."""
    enough = (F.size(F.split("host", r"\.")) >= labels) & (F.char_length("path") >= chars)
    return F.when(enough, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))


def _rule_list(spark: SparkSession, rules: list[tuple[str, str, str]], verdict: str) -> DataFrame:
    return spark.createDataFrame([(h + p,) for h, p, v in rules if v == verdict], "key string")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, by the rules above and a list of unwanted hosts."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url")
    hosts = pages.select(host_of(F.col("url")).alias("key")).distinct()
    words = "|".join(BLOCKED_HOST_WORDS)
    blocked = hosts.where(F.col("key").rlike(rf"(^|[.-])({words})([.-]|$)"))
    return judge(pages, list(RULES), blocked).select("page_id", "host", "path", "rule", "verdict")
