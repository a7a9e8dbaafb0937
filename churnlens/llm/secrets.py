"""Secrets in texts, by assignment-aware lexing on top of fixed patterns.

Three patterns find the usual shapes: an assignment to a telling name, an
access key id and a long run of hex digits. The lexer then reads source and
configuration syntax (``name = "..."``, ``name: value``, ``"name": "..."``,
also with subscripts, type annotations, string prefixes, brackets and line
breaks) into pairs of names and literals, follows constants through other names and
concatenations, and scores each literal by the most sensitive name it reaches
and by how much it looks like a generated value.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.rows import text_slices

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6
# Lowest product of a name's and a literal's score that is reported.
MIN_SCORE = 0.5

# How telling a word of a name is; "key" counts only beside one of the words that qualify it.
NAME_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
    "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "auth": 0.7, "bearer": 0.7, "pass": 0.7,
}
KEY_QUALIFIERS = {"api", "access", "private", "signing", "encryption", "account", "master", "deploy"}
PLACEHOLDER = re.compile(r"(?i)x{3,}|\*{3,}|change.?me|example|placeholder|your|dummy|none|null|true|false|<[^<>]*>|\$\{[^{}]*\}")

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A name with its subscripts, then a type annotation with "=", or another sign of assignment.
_PAIR = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*(?:\[[^\[\]\n]*\])*)["']?\]?[^\S\n]*"""
    r"""(?::[^\S\n]*[&*]?[A-Za-z_][\w.]*(?:[\[<][^=:\n]*[\]>])?(?:[^\S\n]*\|[^\S\n]*[\w.]+)*\??"""
    r"""(?:[^\S\n]+=(?!=)|=(?=[^\S\n]*["'`(\[]))|:=|=>|==?|:)[^\S\n]*""",
    re.A,
)
_STRING = re.compile(
    r"""(?:[bB][rR]?|[rR][bBfF]?|[fF][rR]?|[uU]8?|[L@$])?(?:"{3}([^"\n]*)"{3}|'{3}([^'\n]*)'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`)"""
)
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>+]+""")
_BARE_CHARACTER = re.compile(_BARE.pattern[:-1])
_IDENTIFIER = re.compile(r"[^\W\d]\w*")
# What may stand between a name and its string, and what makes a string a key.
_GAP = re.compile(r"(?:\s|\\\n|[(\[{])*")
_KEY = re.compile(r"\s*(?::|=)")
# A bare value alone on the next line, as in YAML or after a backslash.
_NEXT_LINE = re.compile(r"""(?:\\|[|>][-+]?)?[^\S\n]*\n[^\S\n]*(?=[^\s"'`,;(){}\[\]<>+]+[^\S\n]*(?:\n|\Z))""")
_NEXT_ITEM = re.compile(r"\s*,?\s*")
_JOIN = re.compile(r"[^\S\n]*[+&][^\S\n]*")
# A value without quotes that names or calls something, where spaces around "=" mark source code.
_CODE_NAME = re.compile(r"[A-Za-z_]+[0-9]*(?:\.[A-Za-z_]+[0-9]*)*")
_ANY_PLACEHOLDER = re.compile(f"(?={PLACEHOLDER.pattern[4:]})", re.I)


def name_score(name: str) -> float:
    """How likely the name holds a secret, 0 to 1."""
    words = {w.lower() for w in _NAME_WORD.findall(name)}
    score = max((NAME_WORDS.get(w, 0.0) for w in words), default=0.0)
    return 1.0 if "key" in words and words & KEY_QUALIFIERS else score


def literal_score(characters: set[str], size: int) -> float:
    """How much a literal looks generated, 0 to 1: its length and its mix of characters."""
    if size < MIN_ASSIGNED or " " in characters:
        return 0.0
    kinds = {"a" if "a" <= c <= "z" else "A" if "A" <= c <= "Z" else "0" if "0" <= c <= "9" else "-" for c in characters}
    return min(1.0, 0.25 * len(kinds) + len(characters) / 40)


class Assignments:
    """The assignments of a text: where each name is given a value, read only when the name matters."""

    def __init__(self, text: str):
        self.text = text
        self.places: dict[str, list[tuple[int, bool]]] = {}
        for pair in _PAIR.finditer(text):
            end = pair.end()
            self.places.setdefault(pair[1], []).append((end, text[end - 2 : end] == "= "))
        self._run_ends: list[int] | None = None
        self._read: set[tuple[int, bool]] = set()

    def _bare(self, place: int) -> tuple[int, int] | None:
        """The value without quotes at a place, or alone on the line below."""
        below = _NEXT_LINE.match(self.text, place)
        if below:
            place = below.end()
            if _PAIR.match(self.text, place):
                return None
        if not _BARE_CHARACTER.match(self.text, place):
            return None
        if self._run_ends is None:
            # Found once: the values of many names can end with the same run.
            self._run_ends = [run.end() for run in _BARE.finditer(self.text)]
        return place, self._run_ends[bisect_right(self._run_ends, place)]

    def values(self, name: str) -> Iterator[tuple[int, int, bool, str | None]]:
        """Start and end of each value of a name, whether it is a literal, and the name it may refer to.

        Parts that were read for an earlier name are left out.
        """
        for place, spaced in self.places[name]:
            bracketed = False
            while (place, bracketed) not in self._read:
                self._read.add((place, bracketed))
                gap = _GAP.match(self.text, place)
                quoted = _STRING.match(self.text, gap.end())
                if quoted and gap[0] and _KEY.match(self.text, quoted.end()):
                    quoted = None
                bracketed = bracketed or any(c in gap[0] for c in "([{")
                span = quoted.span(quoted.lastindex or 0) if quoted else self._bare(place)
                if not span:
                    break
                start, end = span
                if quoted:
                    yield start, end, True, None
                    end = quoted.end()
                else:
                    word = _CODE_NAME.match(self.text, start, end)
                    code = self.text[end : end + 1] in ("(", "[") or (spaced and word is not None and word.end() == end)
                    refers = _IDENTIFIER.match(self.text, start, end)
                    yield start, end, not code, refers[0] if refers and refers.end() == end else None
                more = _JOIN.match(self.text, end)
                if not more and quoted and bracketed:
                    more = _NEXT_ITEM.match(self.text, end)
                    more = more if _STRING.match(self.text, more.end()) else None
                if not more:
                    break
                place = more.end()


def scored_literals(text: str) -> dict[tuple[int, int], float]:
    """Literals (start, end) that reach a telling name, directly or through constants, with the score of the best such name.

    A bare word that names something assigned elsewhere stands for its
    literals, else for itself. Names are followed from the most telling one
    down, each once, so the work grows with the text however long its chains
    of constants are.
    """
    assigned = Assignments(text)
    names = {name: name_score(name) for name in assigned.places}
    scores: dict[tuple[int, int], float] = {}
    seen: set[str] = set()
    for name in sorted((n for n in names if names[n]), key=names.get, reverse=True):
        open_names = [name]
        while open_names:
            current = open_names.pop()
            if current in seen:
                continue
            seen.add(current)
            for start, end, literal, refers in assigned.values(current):
                if refers in assigned.places:
                    open_names.append(refers)
                elif literal:
                    scores.setdefault((start, end), names[name])
    return scores


def secret_literals(text: str) -> list[tuple[int, int]]:
    """The literals that look generated and reach a telling name.

    Literals that end together are read from the last one back, so their
    shared part is read once.
    """
    scores, found = scored_literals(text), []
    last = None
    for start, end in sorted(scores, key=lambda span: (span[1], -span[0])):
        if end != last:
            last, read, characters, placeholder = end, end, set(), -1
        if placeholder < start:
            placeholder = max((m.start() for m in _ANY_PLACEHOLDER.finditer(text, start, read)), default=placeholder)
        characters.update(text[start:read])
        read = start
        if placeholder < start and scores[start, end] * literal_score(characters, end - start) >= MIN_SCORE:
            found.append((start, end))
    return found


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (place in KINDS) and end of every finding, sorted; offsets count characters, end exclusive."""
    spans = {(m.start(), 2, m.end()) for m in HEX.finditer(text)}
    if "AKIA" in text:
        spans |= {(m.start(), 1, m.end()) for m in ACCESS.finditer(text)}
    if "=" in text or ":" in text:
        spans |= {(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED}
        spans |= {(start, 3, end) for start, end in secret_literals(text)}
    return sorted(spans)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and findings of every document: an array of (kind, start, end) in text order.

    A null or empty text has none. Repeated rows each get their own row.
    """
    finding = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
    )
    schema = T.StructType(
        [T.StructField("doc", docs.schema[id_column].dataType), T.StructField("findings", T.ArrayType(finding))]
    )
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for rows, texts in text_slices(batches, "text"):
            found = [
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_spans(text)]
                for text in texts.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, kind)], names=schema.names)

    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(scan, schema).withColumnRenamed("doc", id_column)
