"""URL filters: allow and block rules found by their rarest literal token.

A rule is a regular expression with the literal tokens that every matching URL must hold.
Tokens are runs of letters and digits, in lower case. Each rule is filed under the one of its
tokens that the fewest URLs hold, counted over the whole table. A URL's own tokens then fetch
its candidate rules, and only those run their regular expressions.

There are two kinds of rule. A site rule fits a host with its subdomains and a path prefix;
the longest one that fits decides. Where none fits, a page is blocked if a word rule fits, and
allowed otherwise.

Rules for odd input: a null URL, or one without `://`, has an empty host and path, fits no
site rule and is allowed. Repeated rows each get their answer. The rules are a short list held
in memory by every task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+")


class Rule(NamedTuple):
    """`name` and `verdict` are reported; `pattern` runs on host and path; `length` ranks."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    length: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as `example.com/en/`: this host and its subdomains, paths from `/en/` on.
    The last token of a path that doesn't end in a separator may go on in a URL, so it is no
    literal token."""
    host, slash, path = site.partition("/")
    prefix = slash + path
    closed = prefix[:len(prefix) - len(re.search(r"[^\W_]*$", prefix)[0])]
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(prefix)}",
                tuple(TOKEN.findall(f"{host}{closed}".lower())), len(site))


def word_rule(word: str) -> Rule:
    """Blocks URLs that hold `word` as a token of its own."""
    return Rule(None, "block", rf"(?is).*(?<![^\W_]){re.escape(word)}(?![^\W_])", (word.lower(),), 0)


SITE_RULES = [
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
]

# Words of gambling, adult and piracy sites.
WORD_RULES = [word_rule(w) for w in ("casino", "betting", "porn", "xxx", "viagra", "torrent")]


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z only) and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def rarest_tokens(urls: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """File each rule under the one of its tokens that the fewest URLs hold."""
    known = sorted({t for rule in rules for t in rule.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(r"([\p{L}\p{N}]+)")))
    counts = {row.token: row["count"] for row in
              urls.select(F.explode(tokens).alias("token")).filter(F.col("token").isin(known))
              .groupBy("token").count().collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(rule)
    return dict(index)


def judge(url: str | None, index: dict[str, list[Rule]]) -> tuple[str, str, str | None, str]:
    """Host, path, deciding site rule and verdict of one URL."""
    host, path = host_and_path(url)
    target = host + path
    best = None
    for token in set(TOKEN.findall(target.lower())):
        for rule in index.get(token, ()):
            if (best is None or rule.length > best.length) and re.match(rule.pattern, target):
                best = rule
    return host, path, best and best.name, best.verdict if best else "allow"


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, `rule`, `verdict`."""
    urls = pages.select("page_id", "url")
    index = rarest_tokens(urls, rules)
    names = ["host", "path", "rule", "verdict"]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(url, index) for url in batch["url"].to_pylist()]
            columns = [pa.array([row[k] for row in judged], pa.string()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *columns], ["page_id", *names])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(decide, f"page_id {id_type}, " + ", ".join(f"{n} string" for n in names))
