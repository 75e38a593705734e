"""Secrets in text: where they start and end, and texts with them masked.

One Aho-Corasick pass over a text finds the keywords that a secret starts with; a kind's
regular expression is then tried only where its keyword was hit. Runs of hexadecimal digits
have no keyword and are found by their own scan. Kinds with an embedded checksum are reported
only if it holds, which leaves out placeholders and broken copies.

Matching works on UTF-8 bytes, where only A-Z and a-z differ by case; spans are given in
characters.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from voltstar.llm.chunks import blocks, text_column

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _number(digits: bytes, alphabet: bytes) -> int:
    n = 0
    for d in digits:
        n = n * len(alphabet) + alphabet.index(d)
    return n


def _crc32_holds(match: re.Match) -> bool:
    """Access tokens whose last six base-62 digits are the CRC-32 of the random part before them."""
    return zlib.crc32(match[1]) == _number(match[2], _BASE62)


def _double_sha256_holds(match: re.Match) -> bool:
    """Extended private keys: 78 bytes and the first four of their double SHA-256, in base 58."""
    n = _number(match[0], _BASE58)
    if n >> (82 * 8):
        return False
    data = n.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:78]).digest()).digest()[:4] == data[78:]


@dataclass(frozen=True)
class Kind:
    """A kind of secret. Matches don't overlap one another; those that ``holds`` refuses are
    dropped after they were passed over."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 12),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Kind("hex", (), re.compile(rb"[0-9a-f]{16,}"), lambda m: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), _crc32_holds),
    Kind("npm", ("npm_",), re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), _crc32_holds),
    Kind("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), _double_sha256_holds),
)
"""In the order in which spans with the same start are listed."""


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """The spans of a text: start, end (exclusive) and kind, by start and then in the order of ``KINDS``."""
    raw = text.encode("utf-8", "surrogatepass")
    found: list[tuple[int, int, int]] = []
    reached = [0] * len(KINDS)
    # A Latin-1 reading gives each byte a character, so that positions are byte positions.
    hits = sorted((end + 1 - size, number) for end, (number, size) in _keywords().iter(raw.lower().decode("latin-1")))
    for at, number in hits:
        kind = KINDS[number]
        if at >= reached[number] and (match := kind.pattern.match(raw, at)):
            reached[number] = match.end()
            if kind.holds(match):
                found.append((at, number, match.end()))
    for number, kind in enumerate(KINDS):
        if not kind.keywords:
            found += [(m.start(), number, m.end()) for m in kind.pattern.finditer(raw) if kind.holds(m)]
    found.sort()
    if len(raw) == len(text):
        return [(start, end, KINDS[number].name) for start, number, end in found]
    spans, byte, character = [], 0, 0
    for start, number, end in found:  # matches are ASCII, so their length is the same in characters
        character += len(raw[byte:start].decode("utf-8", "surrogatepass"))
        byte = start
        spans.append((character, character + end - start, KINDS[number].name))
    return spans


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with every stretch covered by spans replaced by ``mask``."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``, an array of (kind, start, end) in characters.

    Null texts count as empty. Repeated rows are scanned each, null ids are kept, and other
    columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(text_column(batch.column(1))):
                spans = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(t)] for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(spans, span)], names=[id_column, "spans"])

    return docs.select(id_column, text_column_name).mapInArrow(scan, f"`{id_column}` {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def mask_documents(docs: DataFrame, text_column_name: str = "text") -> DataFrame:
    """The same rows and columns with the secrets in the text column masked. Null texts stay null."""
    place = docs.columns.index(text_column_name)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else mask_secrets(t) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, text_column_name, pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)
