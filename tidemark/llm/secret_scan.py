"""Find credentials in texts.

An Aho-Corasick automaton finds the keywords of all kinds in one pass; regular expressions
run only where a keyword starts, and tokens with an embedded checksum must match it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_SIGNED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = digits + ascii_uppercase + ascii_lowercase


def _checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of ``body``."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _BASE62[digit] + out
    return out


#: Kinds in the order that breaks ties: keywords in lower case, pattern at the keyword, test of a match.
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), _ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (("akia",), _ACCESS, lambda m: len(m[0]) >= 18),
    "hex": (tuple(map("".join, product("0123456789abcdef", repeat=4))), _HEX, lambda m: len(m[0]) >= 16),
    "signed": (("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"), _SIGNED, lambda m: _checksum(m[1]) == m[2]),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points by start, then kind. NULL holds none.

    Matches of one kind do not overlap: a match hides later ones that start inside it,
    also when it fails the test of its kind.
    """
    text = text or ""
    hits = [(end - size + 1, kind)
            for end, (kind, size) in _automaton().iter(text.encode().lower().decode())]
    upto, spans = dict.fromkeys(KINDS, 0), []
    for start, kind in sorted(hits) if len(hits) > 1 else hits:
        if start >= upto[kind]:
            _, pattern, valid = KINDS[kind]
            if match := pattern.match(text, start):
                upto[kind] = match.end()
                if valid(match):
                    spans.append((kind, start, match.end()))
    rank = list(KINDS)
    return sorted(spans, key=lambda s: (s[1], rank.index(s[0])))


def _digest(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with counts and spans of its secrets.

    ``base_sha256`` digests the assignments, access keys and hexadecimal strings; ``spans``
    lists all, those with a valid checksum too. Empty and NULL texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_secrets(t) for t in batch.column("text").to_pylist()]
            base = [[s for s in spans if s[0] != "signed"] for spans in rows]
            count = {k: pa.array([sum(s[0] == k for s in spans) for spans in base], pa.int64())
                     for k in ("assign", "access", "hex")}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *count.values(),
                 pa.array([hashlib.sha256(_digest(s).encode()).hexdigest() for s in base], pa.string()),
                 pa.array([_digest(s) for s in rows], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; NULL texts stay NULL."""
    @F.pandas_udf("string")
    def mask(texts):
        def one(text):
            out, upto = [], 0
            for kind, start, end in find_secrets(text):
                if start >= upto:
                    out += [text[upto:start], f"[{kind}]"]
                upto = max(upto, end)
            return "".join([*out, text[upto:]]) if upto else text
        return texts.map(one)

    return docs.withColumn("text", mask("text"))
