"""Exact URL rules by a cascade of Bloom filters, without joining the pages.

A rule names a host, which covers its subdomains, and the start of a path. The
keys a URL could match are its host and parent domains, each with every start of
its path; all keys of the whole corpus are the universe. The first filter holds
the listed keys, the next the universe's keys that the first one takes for
listed, the next the listed keys that the second one takes for those, and so on
until no mistake is left. Over this universe the answer is then exact: a key is
listed when the first filter that denies it has an even number.

Filters are arrays of 64-bit words whose size follows from the number of keys
they hold, at most the rule list plus its few mistakes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import written

BITS_PER_KEY = 10
HASHES = 5


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and path of a URL; both empty for NULL or a URL without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, capitals, small), path


def domains(host: Column) -> Column:
    """The host and its parent domains, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def bits_of(key: Column, n_words: int) -> list[Column]:
    """The bit numbers of a key in a filter of so many 64-bit words."""
    one, two = F.xxhash64(key), F.xxhash64(F.lit(7), key)
    return [F.pmod(one.bitwiseXOR(F.shiftleft(two, i)) if i else one, F.lit(n_words * 64)) for i in range(HASHES)]


class BloomFilter:
    """A Bloom filter over the column ``key`` of a table, usable inside any expression."""

    def __init__(self, keys: DataFrame, n_keys: int):
        self.n_words = max(1, -(-n_keys * BITS_PER_KEY // 64))
        set_bits = keys.select(F.explode(F.array(*bits_of(F.col("key"), self.n_words))).alias("bit"))
        one = F.lit(1).cast("long")
        words = set_bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", one, (F.col("bit") % 64).cast("int"))).alias("bits"))
        found = {r.word: r.bits for r in words.collect()}
        # Spark turns this text into one constant array before the job starts.
        text = ",".join(str(found.get(i, 0)) for i in range(self.n_words))
        self.words = F.split(F.lit(text), ",").cast("array<long>")

    def may_hold(self, key: Column) -> Column:
        held = F.lit(True)
        for bit in bits_of(key, self.n_words):
            word = F.get(self.words, F.floor(bit / 64).cast("int"))
            held = held & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
        return held


def build_cascade(listed: DataFrame, others: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from those of ``others`` without mistakes."""
    levels: list[BloomFilter] = []
    inside, outside = written(listed, "url-keys"), others
    while n := inside.count():
        levels.append(BloomFilter(inside, n))
        inside, outside = written(outside.where(levels[-1].may_hold(F.col("key"))), "url-keys"), inside
    return levels


def is_listed(levels: Sequence[BloomFilter], key: Column) -> Column:
    """Exact membership of a key of the universe: decided by the first filter that denies it."""
    answer = F.lit(len(levels) % 2 == 1)
    for number, level in reversed(list(enumerate(levels))):
        answer = F.when(level.may_hold(key), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` plus the struct ``url_rule``: host, path, rule, verdict.

    ``rules`` has host, path and verdict (block or allow). A rule fits its host and all
    subdomains when the URL's path starts with its path; of several the longest wins, then the
    longer host. Of rules with the same host and path, block wins. A URL that no rule fits gets
    ``default``. The list of rules must fit on the driver as bits (about 10 per rule); the
    pages are never joined or shuffled.
    """
    wanted = written(rules.select(F.concat("host", "path").alias("key"), F.char_length("path").alias("n"),
                                  "verdict").where("key IS NOT NULL"), "url-rules")
    lengths = [r.n for r in wanted.select("n").distinct().collect()]
    host, path = host_and_path()
    starts = F.filter(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"),
                                  lambda n: F.when(n <= F.char_length("_path"), F.substr("_path", F.lit(1), n))),
                      lambda x: x.isNotNull())
    keys = F.flatten(F.transform(domains(F.col("_host")), lambda h: F.transform("_starts", lambda p: F.concat(h, p))))
    longest = F.array_sort(keys, lambda a, b: F.char_length(b) - F.char_length(a))
    judged = pages.withColumn("_host", host).withColumn("_path", path)
    judged = judged.withColumn("_starts", starts).withColumn("_keys", longest)
    universe = written(judged.select(F.explode("_keys").alias("key")).distinct(), "url-universe")
    rule_keys = wanted.select("key").distinct()
    blocked = wanted.where("verdict = 'block'").select("key").distinct()
    listed = build_cascade(rule_keys, universe.join(rule_keys, "key", "left_anti"))
    blocks = build_cascade(blocked, rule_keys.join(blocked, "key", "left_anti"))
    judged = judged.withColumn("_rule", F.get(F.filter("_keys", lambda k: is_listed(listed, k)), F.lit(0)))
    verdict = F.when(F.col("_rule").isNull(), F.lit(default)).when(is_listed(blocks, F.col("_rule")), "block")
    return judged.withColumn("url_rule", F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        verdict.otherwise("allow").alias("verdict"))).drop("_host", "_path", "_starts", "_keys", "_rule")
