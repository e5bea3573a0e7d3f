"""Allows or blocks web addresses by pattern rules, of which only a few are tried on each address.

An address is split into tokens, its runs of letters and digits. A pattern can only match where its own whole tokens
stand, so each rule is filed under the one of them that the fewest addresses hold. An address fetches the rules filed
under its tokens, and only these run their regular expression. So the time an address takes hardly depends on how many
rules there are. A pattern without a whole token is tried on every address.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import small_batches

ALLOW, BLOCK = "allow", "block"
_TOKEN = re.compile("[A-Za-z0-9]+")
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_CAPITALS = re.compile("[A-Z]+")
_EDGE = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


class Rule(NamedTuple):
    """``expression`` is searched in an address without its scheme; ``tokens`` are in lower case."""
    text: str
    verdict: str
    expression: str
    tokens: tuple[str, ...]


def site_rule(text: str, verdict: str) -> Rule:
    """A rule such as ``example.org/news/``: a host with all its subdomains, and how the path begins (letter by letter)."""
    host, slash, path = text.partition("/")
    if not host or not slash:
        raise ValueError(f"a site rule names a host and a path that begins with '/', not {text!r}")
    host = host.lower()
    whole = [m[0].lower() for m in _TOKEN.finditer(text) if m.end() < len(text)]
    return Rule(text, verdict, rf"^(?:[^/?#]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole))


def pattern_rule(text: str, verdict: str) -> Rule:
    """A rule that may match anywhere in an address, in any case: ``*`` stands for any characters and ``^`` for an end of
    a run of letters and digits."""
    parts = {"*": ".*", "^": _EDGE}
    whole = [m[0].lower() for m in _TOKEN.finditer(text)
             if 0 < m.start() and m.end() < len(text) and "*" not in (text[m.start() - 1], text[m.end()])]
    return Rule(text, verdict, "(?i)" + "".join(parts.get(c) or re.escape(c) for c in text), tuple(whole))


# Words in addresses of pages that a text corpus does without: betting, adult, medicine spam, adverts, accounts.
UNWANTED = [pattern_rule(f"^{word}^", BLOCK) for word in (
    "ads", "adserver", "bets", "betting", "cart", "casino", "checkout", "cialis", "escort", "jackpot", "login", "poker", "porn",
    "signup", "slots", "spam", "torrent", "viagra", "warez", "xxx")] + [
    pattern_rule("^free-*-download^", BLOCK), pattern_rule("^sessionid=", BLOCK), pattern_rule("^wp-admin^", BLOCK)]


def token_counts(rows: DataFrame, url: Column, tokens: list[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' tokens. At most one row for each token reaches the driver."""
    found = rows.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit("([a-z0-9]+)"), 1))).alias("token"))
    return {r["token"]: r["count"] for r in found.where(F.col("token").isin(tokens)).groupBy("token").count().collect()}


def file_rules(lists: list[list[Rule]], held_by: dict[str, int]) -> dict[str | None, list[tuple]]:
    """Each rule under its rarest token, or under None without one: ``(list, minus length, number, text, verdict, expression)``.

    The smallest entry that matches an address is the one that decides."""
    filed = defaultdict(list)
    for level, rules in enumerate(lists):
        for number, rule in enumerate(rules):
            rarest = min(rule.tokens, key=lambda t: (held_by.get(t, 0), t), default=None)
            filed[rarest].append((level, -len(rule.text), number, rule.text, rule.verdict, rule.expression))
    return dict(filed)


def matcher(filed: dict[str | None, list[tuple]]) -> Callable[[str | None], tuple]:
    """A function from an address to its host, path and the deciding rule's entry (None if no rule matches)."""
    compiled = functools.cache(lambda expression: re.compile(expression, re.ASCII | re.DOTALL))
    always = filed.get(None, [])

    def judge(url: str | None) -> tuple:
        parts = _ADDRESS.search(url or "")
        if not parts:
            return "", "", None
        host, path = _CAPITALS.sub(lambda m: m[0].lower(), parts[1]), parts[2]
        address = host + url[parts.end(1):]
        tokens = {t.lower() for t in _TOKEN.findall(address)}
        candidates = sorted([*always, *(rule for t in tokens & filed.keys() for rule in filed[t])])
        return host, path, next((rule for rule in candidates if compiled(rule[5]).search(address)), None)

    return judge


def judge_addresses(rows: DataFrame, url: Column, lists: list[list[Rule]], keep: list[str], otherwise: str = ALLOW) -> DataFrame:
    """Columns ``keep`` of ``rows`` with ``host, path, level, rule, verdict``.

    An earlier one of ``lists`` outranks later ones; within a list the longest matching rule decides, the first of
    equally long ones. ``level`` is that list's number, from 0, and ``rule`` the rule's text; both are NULL where no rule
    matches and the verdict is ``otherwise``. The host stands after the first ``://`` and has no capitals A-Z, the path
    ends before a query or fragment. A NULL or empty address, or one without ``://``, has an empty host and path and
    matches no rule. Repeated rows are judged alike. Names in ``keep`` may clash with none of the new columns."""
    tokens = sorted({t for rules in lists for rule in rules for t in rule.tokens})
    filed = file_rules(lists, token_counts(rows, url, tokens))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = matcher(filed)
        for batch in small_batches(batches, 10_000):
            hosts, paths, rules = zip(*map(judge, batch.column("_url").to_pylist()), strict=True)
            found = [pa.array([rule and rule[0] for rule in rules], pa.int32()), pa.array([rule and rule[3] for rule in rules], pa.string()),
                     pa.array([rule[4] if rule else otherwise for rule in rules])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(hosts), pa.array(paths), *found],
                                             names=[*keep, "host", "path", "level", "rule", "verdict"])

    return rows.select(*keep, url.alias("_url")).mapInArrow(run, f"{schema}, host string, path string, level int, rule string, verdict string")


# The sites whose pages a corpus takes or leaves whatever their addresses hold.
SITES = [site_rule("org/", ALLOW), site_rule("example.org/es/", BLOCK), site_rule("example.org/en/1", BLOCK),
         site_rule("com/fr/", ALLOW), site_rule("com/de/", BLOCK)]


def page_verdicts(spark, root: str) -> DataFrame:
    """Whether each web page may enter the corpus: ``page_id, host, path, rule, verdict, pattern``.

    ``rule`` is the site rule that decides. Where there is none, ``pattern`` is the unwanted word found, if any."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    judged = judge_addresses(pages, F.col("url"), [SITES, UNWANTED], ["page_id"])
    return judged.select("page_id", "host", "path", F.when(F.col("level") == 0, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("level") == 1, F.col("rule")).alias("pattern"))
