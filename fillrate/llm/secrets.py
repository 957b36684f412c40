"""Find credentials in texts that hold source code or configuration.

Fixed patterns find keys by their form.  A small lexer then reads assignments
(``name = "text"``, ``"name": value``, ``NAME=value``), follows constants from
one name to the next, and reports the literals that end up under a name that
speaks of a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of findings in the order in which ties are listed, with their patterns.
#: ``literal`` is what the lexer adds.
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
LEAST_LENGTH = {"assign": 6, "access": 20, "hex": 24}
KINDS = [*PATTERNS, "literal"]

#: Parts of a name that speak of a secret, and parts that say it is only about one.
SENSITIVE = {"password": 2, "passwd": 2, "pwd": 2, "passphrase": 2, "passcode": 2, "secret": 2, "token": 2, "apikey": 2,
             "credential": 2, "credentials": 2, "pass": 1, "auth": 1, "bearer": 1, "private": 1, "access": 1, "api": 1,
             "signing": 1, "encryption": 1, "key": 1}
HARMLESS = {"length": 2, "policy": 2, "hint": 2, "label": 2, "placeholder": 2, "url": 2, "uri": 2, "path": 2, "file": 2,
            "field": 2, "name": 2, "type": 2, "count": 2, "min": 2, "max": 2, "expiry": 2, "expires": 2, "public": 2,
            "message": 2, "prompt": 2, "title": 2, "header": 2}
SECRET_SCORE = 2
SHORTEST = 6
_PLACEHOLDER = re.compile(r"(?i)(.)\1*|.*(change[-_]?me|example|placeholder|your[-_]|<.*>|\*\*\*|xxxx|dummy|redacted).*")

_STRING = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`)"""
#: A name, perhaps quoted or in brackets, perhaps with its type, and a sign of assignment.
_TARGET = re.compile(r"""(?<![\w$.-])["'`]?(?P<name>[A-Za-z_$][\w$.-]*+)["'`]?[ \t]*+\]?[ \t]*+"""
                     r"""(?::[ \t]*+[\w.<>|\[\]]++[ \t]*+(?==))?(?::=|=>|=(?![=~])|:(?!:))[ \t]*+""")
_VALUE = re.compile(rf"""(?:[rbfuRBFU]{{1,2}}(?=["']))?(?P<text>{_STRING})|\$\{{?(?P<used>\w++)\}}?"""
                    r"""|(?P<bare>[^\s"'`,;(){}\[\]<>=:]++={0,2}+)(?![(\["'`:=])""")
_JOIN = re.compile(r"[ \t]*+(?:\+|\.\.)[ \t]*+")
_NAME = re.compile(r"[A-Za-z_$][\w$.]*+")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> int:
    """How strongly a variable's or setting's name speaks of a secret."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    return sum(SENSITIVE.get(p, 0) - HARMLESS.get(p, 0) for p in parts)


def _assignments(text: str) -> Iterator[tuple[str, list]]:
    """Names and what they are set to: spans of literals, and other names."""
    at = 0
    while target := _TARGET.search(text, at):
        at = end = target.end()
        parts: list = []
        while value := _VALUE.match(text, end):
            end = value.end()
            if value["text"] is not None:
                parts.append((value.start("text") + 1, end - 1, True))
                at = end
            elif value["used"] or _NAME.fullmatch(value["bare"]):
                parts.append((value["used"] or value["bare"], value.span()))
            else:
                parts.append((*value.span(), False))
            # a padded value ends here: going on would read later assignments again for each one
            joined = text[end - 1] != "=" and _JOIN.match(text, end)
            if not joined:
                break
            end = joined.end()
        yield target["name"], parts


def _is_secret(value: str, quoted: bool) -> bool:
    if re.search(r"\s", value) or _PLACEHOLDER.fullmatch(value):
        return False
    return quoted or bool(re.search(r"\d", value) and re.search(r"[A-Za-z]", value))


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name.

    Each assignment is a node that refers to literals and to the latest
    assignments of the names it uses, so a constant is followed over any number
    of steps and each node is visited once.
    """
    latest: dict[str, int] = {}
    nodes: list[tuple[list, list]] = []  # literals, nodes used
    lengths: list[int] = []
    reached: list[int] = []
    for name, parts in _assignments(text):
        literals, used, length = [], [], 0
        for part in parts:
            if isinstance(part[0], str) and part[0] in latest:
                used.append(latest[part[0]])
                length += lengths[used[-1]]
            else:
                # a word that no assignment explains may be a value without quotes
                span = (*part[1], False) if isinstance(part[0], str) else part
                literals.append(span)
                length += span[1] - span[0]
        latest[name] = len(nodes)
        if length >= SHORTEST and name_score(name) >= SECRET_SCORE:
            reached.append(len(nodes))
        nodes.append((literals, used))
        lengths.append(length)
    found, seen = set(), set(reached)
    while reached:
        literals, used = nodes[reached.pop()]
        found.update((a, b) for a, b, quoted in literals if b > a and _is_secret(text[a:b], quoted))
        reached += (new := set(used) - seen)
        seen |= new
    return sorted(found)


def find_in(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of all findings, by start and then kind."""
    text = text or ""
    found = [(m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if len(m[1]) >= LEAST_LENGTH[kind]]
    covered = sorted((a, b) for a, kind, b in found if KINDS[kind] == "assign")
    at = 0
    for a, b in assigned_secrets(text):
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if at == len(covered) or not (covered[at][0] <= a and b <= covered[at][1]):
            found.append((a, KINDS.index("literal"), b))
    return [(KINDS[kind], a, b) for a, kind, b in sorted(found)]


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType())]))


@F.arrow_udf(_SPANS)
def _find(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_in(t.as_py())] for t in texts],
                    pa.list_(kind))


def secret_spans(text: str | Column) -> Column:
    """Array of ``(kind, start, end)`` for each text, counted in code points.

    A null or empty text has none.  Texts are read whole, each by itself, so
    repeated rows give equal results.  A literal that an ``assign`` finding
    covers isn't listed again.
    """
    return _find(F.col(text) if isinstance(text, str) else text)
