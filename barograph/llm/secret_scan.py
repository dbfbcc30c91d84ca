"""Secrets in texts: keywords first, patterns only where a keyword stands, then checksums.

An Aho-Corasick automaton reads each text once and reports keywords.  Patterns are
tried at those places alone.  Kinds that carry a checksum (access tokens of code
hosts and package registries, card numbers, extended private keys) count only if it holds.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.frames import map_batches, read_text_table

DIGITS_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
DIGITS_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
HEX_DIGITS = b"0123456789abcdef"
SHORTEST_RUN = 13


def token_checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32, in base 62, of those between the prefix and them."""
    body, given = token[token.index("_") + 1 : -6], token[-6:]
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = DIGITS_62[digit] + digits
    return digits == given


def card_checksum_holds(number: str) -> bool:
    """Luhn's check of a card number."""
    total = 0
    for k, digit in enumerate(map(int, reversed(number))):
        total += digit if k % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def key_checksum_holds(key: str) -> bool:
    """Whether the last four bytes of a base 58 key begin the double SHA-256 of the others."""
    number = 0
    for c in key:
        number = 58 * number + DIGITS_58.index(c)
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


# Kinds in the order of their output: the pattern tried at a keyword, and what a match must fulfil.
KINDS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (
        re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        lambda m: len(m[1]) >= 8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    "host_token": (re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: token_checksum_holds(m[0])),
    "registry_token": (re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: token_checksum_holds(m[0])),
    "private_key": (re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), lambda m: key_checksum_holds(m[0])),
    "card": (re.compile(r"(?<![0-9A-Za-z])[2-6][0-9]{12,18}(?![0-9A-Za-z])"), lambda m: card_checksum_holds(m[0])),
}

# Keywords in lower case, with the kinds to try where they start.
KEYWORDS: dict[str, tuple[str, ...]] = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), ("assign",)),
    "akia": ("access",),
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), ("host_token",)),
    "npm_": ("registry_token",),
    "xprv": ("private_key",),
}

# Runs of hexadecimal digits have no keyword.  With each digit written as 0 and all else as a space, a row of zeros is one.
_AS_ZEROS = bytes(48 if b in HEX_DIGITS else b if b >= 128 else 32 for b in range(256))
RUN_KEYWORDS: dict[str, tuple[str, ...]] = {"0" * SHORTEST_RUN: ("hex", "card")}


def _automaton(keywords: dict[str, tuple[str, ...]]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word, kinds in keywords.items():
        out.add_word(word, (len(word), kinds))
    out.make_automaton()
    return out


def secret_finder() -> Callable[[str], list[tuple[str, int, int]]]:
    """A function that lists the secrets of a text as (kind, start, end), by start, then kind.

    Per kind, it finds what a search from left to right without overlaps finds: a match that
    fails its condition still covers its characters.
    """
    words, runs = _automaton(KEYWORDS), _automaton(RUN_KEYWORDS)
    rank = {kind: k for k, kind in enumerate(KINDS)}

    def find(text: str) -> list[tuple[str, int, int]]:
        raw, found, covered = text.encode(), [], dict.fromkeys(KINDS, 0)
        # Bytes are lowered and replaced within ASCII only, so places in both copies are places in the text.
        for automaton, copy in ((words, raw.lower()), (runs, raw.translate(_AS_ZEROS))):
            for last, (length, kinds) in automaton.iter(copy.decode()):
                start = last - length + 1
                for kind in kinds:
                    pattern, holds = KINDS[kind]
                    match = pattern.match(text, start) if start >= covered[kind] else None
                    if match:
                        covered[kind] = match.end()
                        if holds(match):
                            found.append((kind, start, match.end()))
        return sorted(found, key=lambda s: (s[1], rank[s[0]]))

    return find


_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("secrets", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with its secrets: kind, start and end, in characters from 0, the end not included.

    Null and empty texts have none.  Rows stay one to one, whatever their ids.
    """

    def make():
        find = secret_finder()

        def scan(rows: dict) -> dict:
            found = [find(x or "") for x in rows["text"]]
            return {"doc_id": rows["doc_id"], "secrets": [[dict(zip(("kind", "start", "end"), s)) for s in x] for x in found]}

        return scan

    return map_batches(docs.select("doc_id", "text"), make, _FOUND)


def _listed(secrets: Column) -> Column:
    """Secrets as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    """The secrets of the given kinds."""
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of all documents: counts and a digest of the kinds known by pattern alone, and the list of all."""
    found = find_secrets(read_text_table(spark, data_dir, "documents", "doc_id", "text"))
    base = ("assign", "access", "hex")
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds(*base)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
