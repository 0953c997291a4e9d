"""Secrets in source code, configuration and prose.

Three fixed patterns find assignments to telling names, access keys and long
hexadecimal runs.  A lexer adds what they miss: it reads assignments in common
source and configuration syntax into names and literals, follows names that
were given a literal earlier in the text, joins concatenated literals, and
scores each value by how sensitive its target's name is and how random the
value looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "named")
SPAN = ("kind", "start", "end")

# How much the parts of a name say that it holds a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 0.9,
    "auth": 0.6, "bearer": 0.7, "signature": 0.5, "salt": 0.5, "key": 0.5, "api": 0.3, "private": 0.4, "access": 0.3,
}
LEAST_SCORE = 0.55
OPERATOR = re.compile(r":=|=>|(?<![=!<>+*/-])[=:](?![=:/])")
# A target's name, read backwards from its operator.
TARGET = re.compile(r"""[\x20\t]*["'\]]?([A-Za-z0-9_.-]*[A-Za-z_])""")
BLANKS = re.compile(r"[\x20\t]*")
# What ends a value without quotes: also the next parameter of a URL, a tag, and a closing backtick.
STOP = re.compile(r"""[\s"',;(){}\[\]]|&[A-Za-z_][\w.-]*=|</?[A-Za-z]|`(?!\w)|\Z""")
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*")
# What a quoted literal holds, by its quote.
QUOTED = {'"': re.compile(r'(?:\\.|[^"\\\n])*+(?=")'), "'": re.compile(r"(?:\\.|[^'\\\n])*+(?=')")}
PLUS = re.compile(r"[\x20\t]*[+.][\x20\t]*(?=[\"'A-Za-z_])")
PLACEHOLDER = re.compile(r"^(?:\$|<|\{|%|x{3,}|\*{3,}|example|changeme|placeholder|your[_-])", re.IGNORECASE)
HEAD = 12


@lru_cache(maxsize=10_000)
def name_score(name: str) -> float:
    """Sum over the parts of ``db_apiKey``-like names, at most 1."""
    parts = [p.lower() for p in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    joined = ["".join(p) for p in zip(parts, parts[1:], strict=False)]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts + joined))


@dataclass(frozen=True)
class Value:
    """A literal or several joined ones: character counts, first characters, and the spans or values it is made of."""

    counts: Counter
    head: str
    parts: tuple

    def score(self) -> float:
        """0 for placeholders, phrases and plain words, towards 1 for long random text."""
        size = self.counts.total()
        if size < 6 or PLACEHOLDER.match(self.head) or self.counts[" "]:
            return 0.0
        present = {c: n for c, n in self.counts.items() if n > 0}
        bits = -sum(n / size * math.log2(n / size) for n in present.values())
        kinds = {0 if "a" <= c <= "z" else 1 if "A" <= c <= "Z" else 2 if "0" <= c <= "9" else 3 for c in present}
        return min(1.0, bits / 4) * (1.0 if len(kinds) > 1 else 0.5)


class Values:
    """Reads the values of one text from left to right, so that no place is read again for every assignment before it."""

    def __init__(self, text: str):
        self.text, self.stopped, self.counted = text, (0, -1), (0, -1, Counter())

    def bare_end(self, start: int) -> int:
        """Where a value without quotes ends."""
        since, end = self.stopped
        if not since <= start <= end:
            end = STOP.search(self.text, start).start()
            self.stopped = (start, end)
        return end

    def literal(self, start: int, end: int) -> Value:
        since, until, counts = self.counted
        if until == end and since <= start:  # a later part of the same run of characters
            counts = counts.copy()
            counts.subtract(self.text[since:start])
        else:
            counts = Counter(self.text[start:end].strip())
        self.counted = (start, end, counts)
        return Value(counts, self.text[start:start + HEAD], ((start, end),))

    def whole_value(self, start: int) -> tuple[int, int]:
        """The span of the literal or bare word that starts at ``start``."""
        quoted = QUOTED.get(self.text[start - 1])
        found = quoted and quoted.match(self.text, start)
        return found.span() if found else (start, self.bare_end(start))


def joined(values: list[Value]) -> Value:
    if len(values) == 1:
        return values[0]
    return Value(sum((v.counts for v in values), Counter()), "".join(v.head for v in values)[:HEAD], tuple(values))


def named_literals(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    constants: dict[str, Value] = {}
    values, backwards, secret = Values(text), text[::-1], []
    for operator in OPERATOR.finditer(text):
        target = TARGET.match(backwards, len(text) - operator.start())
        if not target:
            continue
        name = target[1][::-1]
        sensitive, at = name_score(name), operator.end()
        found, constant, more = [], True, True
        while more:
            at = BLANKS.match(text, at).end()
            quote = QUOTED.get(text[at:at + 1])
            if quote:
                if not (inner := quote.match(text, at + 1)):
                    break
                found.append(values.literal(*inner.span()))
                at = inner.end() + 1
            elif not sensitive and not constants:
                constant = False
                break
            else:
                if (end := values.bare_end(at)) == at:
                    break
                word = IDENTIFIER.match(text, at)
                if word and word.end() == end and word[0] in constants:
                    found.append(constants[word[0]])
                elif not found or not word or word.end() != end:
                    constant = False
                    if not sensitive:
                        break
                    found.append(values.literal(at, end))
                at = end
            more = PLUS.match(text, at)
            at = more.end() if more else at
        if not found:
            continue
        value = joined(found)
        if constant:
            constants[name] = value
        if sensitive and sensitive * value.score() >= LEAST_SCORE:
            secret.append(value)
    spans, seen = set(), set()
    while secret:
        value = secret.pop()
        if isinstance(value, tuple):
            spans.add(value)
        elif id(value) not in seen:
            seen.add(id(value))
            secret.extend(value.parts)
    return spans


def uncovered(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the sorted ``spans`` that the sorted ``others`` together do not hold in full."""
    merged: list[list[int]] = []
    for a, b in others:
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    left, at = [], 0
    for start, end in spans:
        while at < len(merged) and merged[at][1] < start:
            at += 1
        if start < end and not (at < len(merged) and merged[at][0] <= start and end <= merged[at][1]):
            left.append((start, end))
    return left


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start, then kind as in ``KINDS``."""
    if not text:
        return []
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "=" in text or ":" in text:
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [("assign", *m.span()) for m in assigned]
        fixed = sorted((a, b) for _, a, b in spans)
        # the pattern stops at the first character it does not know; the value may go on
        values = Values(text)
        literals = {values.whole_value(m.start(2)) for m in assigned} | named_literals(text)
        spans += [("named", *span) for span in uncovered(sorted(literals), fixed)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, found)`` with one array of spans per document.

    A null or empty text has none.  Repeated rows each get a row.
    """
    def start():
        return lambda texts: [[[dict(zip(SPAN, s, strict=True)) for s in secret_spans(t)] for t in texts]]

    return map_texts(docs, "found array<struct<kind:string,start:long,end:long>>", start)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span in ``text`` replaced by ``mask``; all columns stay.

    Texts without secrets, and null texts, are unchanged.
    """
    def masked(text):
        if not (spans := secret_spans(text)):
            return text
        parts, at = [], 0
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join(parts) + text[at:]

    others = [c for c in docs.columns if c != "text"]
    out = map_texts(docs, "text string", lambda: lambda texts: [[masked(t) for t in texts]], keep=others)
    return out.select(*docs.columns)


def secret_summary(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed patterns' spans, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "named")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
