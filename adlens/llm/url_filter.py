"""URL filters: many wildcard rules matched at once by a bit-parallel automaton.

All rules are packed into one Shift-And automaton: every rule character owns
a bit, and a step over one URL character shifts the bits and keeps those
whose rule character matches. The bits fill as many 64-bit words as the rules
need, and a whole batch of URLs takes each step together.

In a rule `*` stands for any run of characters but `/`, `**` for any run at all,
and `^` for one character that is no part of a word. Rules see the URL as a dot,
the lower-case host, then the path. Word rules see its canonical form, in which
percent-encoded characters are decoded, letters are lower-case and a slash ends the path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """A wildcard rule. Of the matching rules the highest rank decides, then the first listed."""

    pattern: str
    verdict: str
    name: str | None = None
    rank: int = 0
    canonical: bool = False


def site_rule(place: str, verdict: str) -> UrlRule:
    """A rule for `host/path`: the host with all its subdomains, paths that start with the path.

    Longer places outrank shorter ones and all plain patterns.
    """
    return UrlRule(f"*.{place}**", verdict, place, len(place))


def word_rule(phrase: str, verdict: str = "block") -> UrlRule:
    """A rule for URLs with these words, which stand by themselves: "cialis" is not found in "specialist"."""
    return UrlRule(f"**^{phrase}^**", verdict, canonical=True)


def rules_from(table: DataFrame) -> list[UrlRule]:
    """The word rules of a table of (phrase, verdict), such as a maintained block list of some thousand rows."""
    return [word_rule(r["phrase"].lower(), r["verdict"]) for r in table.orderBy("phrase", "verdict").collect()]


# Words and phrases that mark gambling, adult, pharmacy and download sites anywhere in the URL.
BLOCKED_WORDS = ["casino", "casinos", "sportsbook", "sportsbet", "online-poker", "online-betting", "slot-machines", "jackpots", "porn", "porno",
                 "xxx", "sex-cams", "escort-service", "viagra", "cialis", "online-pharmacy", "payday-loan", "payday-loans", "warez",
                 "crack-download", "keygen-download"]
SPAM_RULES = [word_rule(word) for word in BLOCKED_WORDS]

ADDED = ["host", "path", "rule", "verdict"]
# ASCII characters but letters and digits.
BETWEEN_WORDS = {c for c in range(128) if not chr(c).isalnum()}


def canonical_place(place: bytes) -> bytes:
    """A host and path with percent-encoded characters decoded, A-Z in lower case, and a slash at the end."""
    return unquote_to_bytes(place).lower() + b"/"


class RuleAutomaton:
    """Shift-And masks of a list of rules."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.rules = list(rules)
        chars, first, last, loops = [], [], [], []
        for rule in self.rules:
            start = len(chars)
            # The bit before a rule's first character stands for "nothing read yet".
            chars.append(set())
            loops.append("")
            for part in rule.pattern.replace("**", "\0").encode():
                if part == 0:
                    loops[-1] = "all"
                elif part == ord("*"):
                    loops[-1] = loops[-1] or "segment"
                else:
                    chars.append(BETWEEN_WORDS if part == ord("^") else {part})
                    loops.append("")
            first.append(start)
            last.append(len(chars) - 1)
        self.words = max(1, -(-len(chars) // 64))
        self.first, self.last = self._mask(first), last
        self.match = np.stack([self._mask([i for i, x in enumerate(chars) if c in x]) for c in range(256)])
        segment = self._mask([i for i, x in enumerate(loops) if x])
        self.stay = np.tile(segment, (256, 1))
        self.stay[ord("/")] = self._mask([i for i, x in enumerate(loops) if x == "all"])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for b in bits:
            out[b // 64] |= np.uint64(1 << (b % 64))
        return out

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text and a column per rule: does the rule match the whole text?"""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        falling = -lengths[order]
        state = np.tile(self.first, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for step in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(falling, -step, side="left"))  # texts longer than `step`
            read, now = data[starts[:n] + step], state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = (moved & self.match[read]) | (now & self.stay[read])
        found = np.empty((len(texts), len(self.last)), dtype=bool)
        for column, bit in enumerate(self.last):
            found[order, column] = (state[:, bit // 64] >> np.uint64(bit % 64)) & one
        return found

    def decide(self, texts: Sequence[bytes]) -> np.ndarray:
        """Index of the deciding rule of each text, -1 where none matches."""
        order = sorted(range(len(self.rules)), key=lambda i: -self.rules[i].rank)
        canonical = np.array([rule.canonical for rule in self.rules], dtype=bool)
        both = self.matches([*texts, *map(canonical_place, texts)] if canonical.any() else texts)
        found = np.where(canonical, both[-len(texts):], both[:len(texts)])[:, order]
        return np.where(found.any(axis=1), np.array(order)[found.argmax(axis=1)], -1)


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, the deciding `rule` and the `verdict` on their URL.

    `rule` is the name of the deciding rule, NULL for unnamed ones. A URL that no
    rule matches gets the default verdict, as does a NULL or malformed one, whose
    host and path are empty. Columns named like an added one are replaced; repeated
    rows are judged alike.
    """
    rules = list(rules)
    kept = pages.select(*[c for c in pages.columns if c not in ADDED or c == url_col])
    placed = kept.withColumn("_host", url_host(F.col(url_col))).withColumn("_path", url_path(F.col(url_col)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RuleAutomaton(rules)
        names, verdicts = [r.name for r in rules] + [None], [r.verdict for r in rules] + [default]
        for batch in batches:
            hosts, paths = batch.column("_host").to_pylist(), batch.column("_path").to_pylist()
            picked = automaton.decide([f".{h}{p}".encode() if h or p else b"" for h, p in zip(hosts, paths)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[i] for i in picked], pa.string()),
                 pa.array([verdicts[i] for i in picked], pa.string())],
                names=[*batch.schema.names, "_rule", "_verdict"])

    schema = placed.withColumn("_rule", F.lit("")).withColumn("_verdict", F.lit("")).schema
    for field in schema:
        field.nullable = True
    judged = placed.mapInArrow(judge, schema)
    return judged.select(*[c for c in kept.columns if c not in ADDED], *[F.col(f"_{c}").alias(c) for c in ADDED])
