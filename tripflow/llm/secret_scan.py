"""Find credentials in texts with one automaton for all rules."""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column

from tripflow.llm.automaton import StartFinder, ascii_letters_either_case, compile_rules
from tripflow.llm.batches import text_udf


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose last group (or whole match) has ``least`` characters or more are secrets.

    ``rest`` is a regular expression for what belongs to the secret behind such a match.
    """

    kind: str
    pattern: str
    least: int = 0
    rest: str = ""


ASSIGNMENT = (ascii_letters_either_case("(password|passwd|secret|token|api_?key)")
              + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# The run rules state their least length in the pattern: a run that is too short holds no longer one.
BASE_RULES = (
    Rule("assign", ASSIGNMENT, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# A key reaches to its END line. Without one it is the lines or words of base64 that follow, also quoted, escaped or joined
# by "+" as in source code, and a last shorter piece that ends its line or is no plain word.
GAP = r"(?:\\[nrt]|\+(?=\s)|[^A-Za-z0-9+/=-])*+"
KEY_BODY = (r"(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
            rf"|(?:{GAP}Proc-Type:\s?4,ENCRYPTED)?(?:{GAP}DEK-Info:\s?[A-Z0-9-]+,[0-9A-Fa-f]+)?"
            rf"(?:{GAP}[A-Za-z0-9+/]{{16,}}+=*+)*+"
            rf"(?:{GAP}(?:[A-Za-z0-9+/]++=*+(?=[\"'\\]|\s*?(?:\n|\Z))|(?=[A-Za-z+/]*(?:[0-9+/=]|[a-z][A-Z]))[A-Za-z0-9+/]++=*+))?")
TOKEN_RULES = (
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY),
)
RULES = BASE_RULES + TOKEN_RULES

# Bytes that are searched at once for any match.
PART = 1024

codecs.register_error("one_byte_each", lambda e: (b"\xff" * (e.end - e.start), e.end))


class Scanner:
    """All rules compiled together; ``spans`` gives (kind, start, end) in code points."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        automaton = compile_rules([r.pattern for r in rules])
        every, until_match = automaton.rows(), automaton.until_match().rows()
        # As entry 257 each row has its twin, which stands for the same state.
        for row, twin in zip(every, until_match, strict=True):
            row.append(twin)
            twin.append(row)
        self.first_row = until_match[0]
        self.starts = [StartFinder(r.pattern) for r in rules]
        self.whole = [re.compile(r.pattern) for r in rules]
        self.rest = [re.compile(r.rest) if r.rest else None for r in rules]

    def ends(self, data: bytes) -> list[list[int]]:
        """For each rule the ends of its matches.

        One pass over the bytes tells which parts have matches, and only those are gone through byte by byte.
        """
        hits = []
        row = self.first_row
        for at in range(0, len(data), PART):
            part = data[at : at + PART]
            after = reduce(getitem, part, row)
            if after[256]:
                after = row[257]
                for end, byte in enumerate(part, at + 1):
                    after = after[byte]
                    if after[256]:
                        hits.append((end, after[256]))
                after = after[257]
            row = after
        out: list[list[int]] = [[] for _ in self.rules]
        for end, bits in hits:
            for k, ends in enumerate(out):
                if bits >> k & 1:
                    if ends and ends[-1] == end - 1:
                        ends[-1] = end
                    else:
                        ends.append(end)
        return out

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Every secret, by start and then in the order of the rules."""
        data = text.encode("latin-1", "one_byte_each")
        found = []
        for k, ends in enumerate(self.ends(data)):
            rule, least = self.rules[k], 0
            for end in ends:
                start = self.starts[k].start(data, end, least)
                least = end
                match = self.whole[k].fullmatch(text, start, end)
                if match and len(match[match.lastindex or 0]) >= rule.least:
                    if self.rest[k] and (more := self.rest[k].match(text, end)):
                        end = more.end()
                    found.append((start, k, end))
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The scanner of the rules, compiled once in each Python process."""
    return Scanner(rules)


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) for the secrets of a text column, in code points with the end exclusive.

    Null and empty texts have an empty array. Kinds may overlap each other; matches of one kind do not.
    """

    def scan(texts: list[str]) -> list:
        find = scanner(rules)
        return [[{"kind": k, "start": s, "end": e} for k, s, e in find.spans(t)] for t in texts]

    return text_udf(scan, pa.list_(SPAN), "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def redactor(rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> Callable[[Column], Column]:
    """A column function that replaces each secret, overlapping ones together, by ``mark``; null stays null."""

    def clean(texts: list[str]) -> list:
        find = scanner(rules)
        out = []
        for text in texts:
            parts, at = [], 0
            for _, start, end in find.spans(text):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join(parts) + text[at:])
        return out

    return text_udf(clean, pa.string(), "string")
