"""URL rules found through the rarest literal word of each rule.

Every rule is a regular expression with some literal words that any matching URL must contain.
It is filed under the one that is rarest in the URLs at hand.  The words of a URL fetch its
candidate rules, and only those run their expressions.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.session import table_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; all ``words`` occur in every match."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int  # of several rules that match, the one with the highest rank decides


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains and all paths that start with ``path``; longer rules win."""
    words = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    escaped = lambda x: re.sub(r"([^A-Za-z0-9/])", r"\\\1", x)
    return Rule(host + path, verdict, rf"^(?:[^/?#]*\.)?{escaped(host)}{escaped(path)}", tuple(words), 1000 + len(host + path))


# Words that mark spam and adult sites when they stand alone in a host name.
SPAM_WORDS = ("casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
SPAM_HOSTS = tuple(Rule(f"*{w}*", "block", rf"^(?:[^/]*[.-])?{w}[.-]", (w,), 0) for w in SPAM_WORDS)

SITE_RULES = (
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty if it is null or has no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def _words(target: Column) -> Column:
    return F.array_distinct(F.split(F.translate(target, _UPPER, _LOWER), "[^a-z0-9]+"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path`` and ``match`` (name and verdict of the deciding rule, or null).

    The rules live on the driver as a list; the index built from them has one entry per rule.
    Repeated, null and malformed URLs each get a row; of the latter two, none matches.
    """
    if bare := [r.name for r in rules if not r.words]:
        raise ValueError(f"rules without a literal word can't be indexed: {bare}")
    host, path = host_and_path(url)
    wanted = sorted({w for r in rules for w in r.words})
    counted = pages.select(F.explode(_words(F.concat(host, path))).alias("word"))
    often = dict(counted.where(F.col("word").isin(wanted)).groupBy("word").count().collect())

    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) or 1)]
    for r in rules:
        word = min(r.words, key=lambda w: (often.get(w, 0), w))
        slots[zlib.crc32(word.encode()) % len(slots)].append(
            {"word": word, "pattern": r.pattern, "rank": r.rank, "name": r.name, "verdict": r.verdict})
    index = F.from_json(F.lit(json.dumps(slots)), "array<array<struct<word:string,pattern:string,rank:int,name:string,verdict:string>>>")

    out = pages.withColumns({"host": host, "path": path})
    target = F.concat("host", "path")
    fetched = F.flatten(F.transform(_words(target), lambda w: F.filter(
        F.element_at(index, (F.crc32(w.cast("binary")) % len(slots) + 1).cast("int")), lambda r: r["word"] == w)))
    matching = F.filter(fetched, lambda r: F.rlike(target, r["pattern"]))
    best = F.array_max(F.transform(matching, lambda r: F.struct(r["rank"].alias("rank"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return out.withColumn("match", best)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the site rules; where none fits, by words that mark spam hosts."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    found = judge_urls(pages, SITE_RULES + SPAM_HOSTS)
    return found.select("page_id", "host", "path", F.when(F.col("match.rank") > 0, F.col("match.name")).alias("rule"),
                        F.coalesce("match.verdict", F.lit("allow")).alias("verdict"))
