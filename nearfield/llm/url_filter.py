"""Judging page addresses by explicit rules and a weighted vocabulary.

A rule names a host (and so all its subdomains) and the start of a path; the
longest rule that fits decides.  Addresses that no rule covers are searched
for vocabulary terms with an Aho-Corasick automaton.  A term counts only as a
whole word of the address; one strict term or several different soft terms
reject the address.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: One of these words is enough to reject an address.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "milf", "camgirls", "sexcam", "escorts", "warez", "malware")
#: These words also occur in harmless addresses, so it takes several different ones.
SOFT_TERMS = ("adult", "sex", "sexy", "nude", "naked", "erotic", "fetish", "casino", "poker", "betting",
              "jackpot", "viagra", "crack", "keygen", "torrent", "payday")
SOFT_LIMIT = 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for a null address or one without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), "^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: Sequence[Rule], field: str) -> Column:
    """``field`` (``name`` or ``verdict``) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: len(r.name))
    return reduce(
        lambda rest, r: F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.lit(getattr(r, field))).otherwise(rest),
        ordered, F.lit(None).cast("string"))


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def vocabulary_hits(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Numbers of different strict and soft terms that occur as whole words."""
    if not url:
        return 0, 0
    text = url.lower()
    hits = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text):
        start = end + 1 - len(term)
        if not (start and text[start - 1].isalpha()) and not text[end + 1 : end + 2].isalpha():
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[Rule] = (),
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits`` and ``verdict``.

    Columns of these names are replaced.  A null or malformed address has an
    empty host and path, fits no rule, and is allowed unless its text holds
    vocabulary terms.  Rows are judged one by one: repeated rows get equal
    verdicts and an empty table gives an empty result.
    """
    strict, soft = tuple(strict), tuple(soft)
    _automaton(strict, soft)  # fails here, not in a task, if a term can't be used

    @F.arrow_udf("struct<strict_hits:int,soft_hits:int>")
    def hits(urls: pa.Array) -> pa.Array:
        found = [vocabulary_hits(u, strict, soft) for u in urls.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x[i] for x in found], pa.int32()) for i in (0, 1)], ["strict_hits", "soft_hits"])

    host, path = host_of(F.col(url)), path_of(F.col(url))
    found = pages.withColumn("_hits", hits(F.col(url))).withColumns({"host": host, "path": path})
    rejected = (F.col("_hits.strict_hits") >= 1) | (F.col("_hits.soft_hits") >= soft_limit)
    return found.withColumns({
        "rule": rule_for(F.col("host"), F.col("path"), rules, "name"),
        "strict_hits": F.col("_hits.strict_hits"),
        "soft_hits": F.col("_hits.soft_hits"),
        "verdict": F.coalesce(rule_for(F.col("host"), F.col("path"), rules, "verdict"),
                              F.when(rejected, "block").otherwise("allow")),
    }).drop("_hits")
