"""URL filtering with one bit-parallel automaton for all glob rules.

Each rule becomes a glob over the canonical address ``.host/path``: ``example.com/en/`` turns into
``*.example.com/en/*``.  The globs are packed side by side into 64-bit words, one bit for each
position.  Reading a character shifts every pattern at once (Shift-And); a star is a position that
keeps its bit, for any character in the path but never past the first ``/`` in the host.  The
cost per character depends on the number of words, not on how many rules come close to matching,
and the addresses of a batch advance together.

Defined cases: a NULL address, or one without ``://``, has an empty host and path and matches no
rule; an address that no rule matches gets the default verdict; of the rules that match, the
longest wins, and of equally long ones the first given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.sources.files import load_table


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, below a path prefix that starts with ``/``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


LANGUAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_ONE = np.uint64(1)
_TOP = np.uint64(63)
# Addresses that advance together; bounds the memory of a batch with one very long address.
_BLOCK = 4096


class GlobAutomaton:
    """Shift-And over several words for patterns ``*.host/path*``."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [f".{rule.text}".encode() for rule in rules]
        # A pattern takes one position for its leading star and one for each character; the last
        # position keeps its bit whatever follows, which is the closing star.
        size = sum(len(p) + 1 for p in patterns)
        self.words = max(1, -(-size // 64))
        self.step = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        self.start = np.zeros(self.words, dtype=np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        place = 0
        for pattern in patterns:
            word, bit = self._at(place)
            self.start[word] |= bit
            self.stay[[c for c in range(256) if c != ord("/")], word] |= bit
            for character in pattern:
                place += 1
                word, bit = self._at(place)
                self.step[character, word] |= bit
            self.stay[:, word] |= bit
            self.ends.append((word, bit))
            place += 1

    @staticmethod
    def _at(place: int) -> tuple[int, np.uint64]:
        return place // 64, _ONE << np.uint64(place % 64)

    def matches(self, addresses: list[bytes]) -> np.ndarray:
        """For each address a row of flags, one for each rule."""
        found = np.zeros((len(addresses), len(self.ends)), dtype=bool)
        order = sorted(range(len(addresses)), key=lambda i: -len(addresses[i]))
        for first in range(0, len(order), _BLOCK):
            rows = order[first : first + _BLOCK]
            lengths = np.array([len(addresses[i]) for i in rows])
            state = np.tile(self.start, (len(rows), 1))
            for place in range(int(lengths[0])):
                # The longest come first, so those that still have characters lead the block.
                active = int(np.searchsorted(-lengths, -place, side="left"))
                characters = np.fromiter((addresses[i][place] for i in rows[:active]), np.uint8, active)
                now = state[:active]
                moved = now << _ONE
                moved[:, 1:] |= now[:, :-1] >> _TOP
                state[:active] = (moved & self.step[characters]) | (now & self.stay[characters])
            for rule, (word, bit) in enumerate(self.ends):
                found[rows, rule] = (state[:, word] & bit) != 0
        return found


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(spark: SparkSession, host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Position in ``rules`` of the rule that decides each address, or NULL."""
    shared = spark.sparkContext.broadcast(GlobAutomaton(rules))
    # Longest first; a stable sort keeps the given order among equals.
    ranked = np.array(sorted(range(len(rules)), key=lambda i: -len(rules[i].text)), dtype=np.int64)

    @F.arrow_udf("int")
    def decide(addresses: pa.Array) -> pa.Array:
        flags = shared.value.matches([text.as_py().encode() for text in addresses])[:, ranked]
        return pa.array(ranked[flags.argmax(axis=1)].astype(np.int32), mask=~flags.any(axis=1))

    return decide(F.concat(F.lit("."), host, path))


def judge(
    pages: DataFrame, url: str = "url", rules: Sequence[Rule] = LANGUAGE_RULES, default: str = "allow"
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` in place of columns of those names."""
    if not rules:
        raise ValueError("at least one rule is needed")
    host, path = address_parts(pages[url])
    place = matching_rule(pages.sparkSession, host, path, rules)
    texts = F.array(*[F.lit(rule.text) for rule in rules])
    verdicts = F.array(*[F.lit(rule.verdict) for rule in rules])
    others = [pages[c] for c in pages.columns if c not in {"host", "path", "rule", "verdict"}]
    decided = pages.select(*others, host.alias("host"), path.alias("path"), place.alias("rule"))
    return decided.withColumn("verdict", F.coalesce(F.get(verdicts, "rule"), F.lit(default))).withColumn(
        "rule", F.get(texts, "rule")
    )


def url_verdict_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page by the language rules."""
    return judge(load_table(spark, root, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict"
    )
