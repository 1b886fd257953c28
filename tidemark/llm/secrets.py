"""Secret scanning that understands assignments.

Fixed patterns find keys by their form.  Beyond them, assignments in source
code and configuration are lexed into names and literals.  Constants are
followed to where they are used, and a literal counts as a secret when it ends
up under a name that promises one and does not look like a placeholder.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")

# A name, also a quoted or subscripted one, perhaps with a type, and its sign.
_NAME_VALUE = re.compile(
    r"""(?<![\w.\-])([A-Za-z_][\w.\-]*+)["']?\]?[ \t]*+"""
    r"""(?::[ \t]*+[A-Za-z_][\w.\[\]|]*+[ \t]*+=(?!=)|:=|=>|=(?!=)|:(?![:/]))[ \t(]*+(?=["'\w$+/])""")
# A string with its prefix, longer quotes first, or a name.
_TERM = re.compile(
    r'''(?:[bfruBFRU]{1,2}(?=["']))?(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|"((?:[^"\\\n]|\\.)*+)"|'''
    r"""'''((?:[^'\\]|\\.|'(?!''))*+)'''|'((?:[^'\\\n]|\\.)*+)')|([A-Za-z_][\w.\-]*+)""", re.DOTALL)
_NAME = 5
_BARE = re.compile(r"[\w$+/][\w.+/~!@%^&*\-]*+={0,2}")
_PLUS = re.compile(r"[ \t]*\+[ \t]*|[ \t]+\.[ \t]+")
_LINE_END = re.compile(r"[ \t]*+(?:[#;,\r\n}]|$)")
_SENSITIVE = re.compile(
    r"pass(wd|word|phrase)?$|pwd|secret|token|credential|private|api_?key|access_?key|auth(?!or)|signing|encryption", re.I)
_PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|xxxx|\*\*\*|\$\{|<.*>|^(true|false|none|null)$|\s", re.I)
_MIN_SCORE = 2


@dataclass(slots=True, eq=False)
class _Value:
    """A literal, or several joined.  Joined ones refer to their parts, so a
    value may grow by any number of them without being copied."""

    size: int = 0
    mixed: int = 0  # 1: has a digit, 2: has a letter
    characters: frozenset[str] = frozenset()  # eight are enough to know
    placeholder: bool = False
    span: tuple[int, int] | None = None
    parts: tuple[_Value, ...] = ()

    @classmethod
    def literal(cls, text: str, start: int, end: int) -> _Value:
        own = text[start:end]
        return cls(end - start, any(map(str.isdigit, own)) | any(map(str.isalpha, own)) << 1,
                   frozenset(itertools.islice(dict.fromkeys(own), 8)), bool(_PLACEHOLDER.search(own)), (start, end))

    @classmethod
    def joined(cls, parts: list[_Value]) -> _Value:
        if len(parts) == 1:
            return parts[0]
        value = cls(parts=tuple(parts))
        for part in parts:
            value.size += part.size
            value.mixed |= part.mixed
            value.placeholder |= part.placeholder
            if len(value.characters) < 8:
                value.characters |= part.characters
        return value

    def score(self, name: str) -> int:
        """1 for a name that promises a secret, 1 each for a literal that mixes
        letters with digits and one with many different characters."""
        if self.size < 8 or self.placeholder or not _SENSITIVE.search(name):
            return 0
        return 1 + (self.mixed == 3) + (len(self.characters) >= 8)


def _named_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly, through
    other names, or as part of a joined string.  A bare word is a name if it
    was assigned before; else, up to the end of its line, it is the value of a
    configuration file, which must look like a secret in every respect."""
    constants: dict[str, _Value] = {}
    reported: set[_Value] = set()
    for found in _NAME_VALUE.finditer(text):
        at, parts, least = found.end(), [], _MIN_SCORE
        while True:
            term = _TERM.match(text, at)
            if term and term.lastindex != _NAME:
                parts.append(_Value.literal(text, *term.span(term.lastindex)))
            elif term and term[0] in constants:
                parts.append(constants[term[0]])
            elif not parts and _SENSITIVE.search(found[1]) and (bare := _BARE.match(text, at)) and _LINE_END.match(text, bare.end()):
                parts, least = [_Value.literal(text, *bare.span())], 3
            if not term or not (plus := _PLUS.match(text, term.end())):
                break
            at = plus.end()
        value = constants[found[1]] = _Value.joined(parts)
        if value.score(found[1]) >= least:
            waiting = [value]
            while waiting:
                part = waiting.pop()
                if part not in reported:
                    reported.add(part)
                    waiting += part.parts
                    if part.span:
                        yield part.span


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets in ``text``, in code points and
    by start, then kind.  A named literal inside another find is left out."""
    found = [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        fixed = sorted(found)
        starts, reach = [f[0] for f in fixed], list(itertools.accumulate((f[1] for f in fixed), max))
        for start, end in set(_named_literals(text)):
            before = bisect.bisect_right(starts, start)
            if end > start and not (before and reach[before - 1] >= end):
                found.append((start, end, "named"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: the spans found in ``text`` as
    ``kind:start:end``, joined by commas, by start and then kind.  Positions
    are code points and the end is exclusive.  A NULL, empty or clean text has
    an empty string.  Repeated rows are each scanned.  A column ``secrets`` that
    was there is replaced."""
    @F.pandas_udf("string")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: ",".join(f"{kind}:{a}:{b}" for a, b, kind in secret_spans(text or "")))
    return documents.withColumn("secrets", scan(F.col("text").cast("string")))


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``;
    overlapping finds share one mark.  Other rows and columns stay."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def cleaned(text: str | None) -> str | None:
            parts, at = [], 0
            for start, end, _ in secret_spans(text or ""):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join(parts) + text[at:] if parts else text
        return texts.map(cleaned)
    return documents.withColumn("text", redact(F.col("text").cast("string")))
