"""Secrets in text, also those wrapped in URL, Unicode or base64 encodings or in compressed data.

Every text is a worklist of layers. Scanning a layer may uncover encoded parts; these are decoded and scanned as layers of
their own, until nothing new appears. What is found inside is reported where its outermost encoding stands in the text.
"""

from __future__ import annotations

import bz2
import hashlib
import lzma
import re
import zlib
from base64 import b64decode
from binascii import Error as BadEncoding
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import documents, slices

# kind: pattern, least length, the group it holds for; shorter matches are dropped after matching
KINDS = {
    "assign": (rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    "access": (rb"AKIA[A-Z0-9]+", 18, 0),
    "hex": (rb"[0-9a-f]+", 16, 0),
}
_ASSIGN = re.compile(KINDS["assign"][0], re.IGNORECASE)
_ACCESS = re.compile(KINDS["access"][0])
_HEX = re.compile(rb"[0-9a-f]{16,}")  # a shorter run fails as a whole, so it need not be matched
# Each assignment has one of these words in some letter case.
_NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
# Keys, digests and base64 are runs of 16 or more of these.
_LONG = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")


class Layer(NamedTuple):
    """Content, and for each of its bytes the start and end of its source in the text."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    wraps: tuple[str, ...]


def matches(content: bytes) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets that stand in ``content`` itself."""
    lowered = content.lower()
    if any(name in lowered for name in _NAMES):
        least, group = KINDS["assign"][1:]
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(content) if len(m[group]) >= least)
    if b"AKIA" in content:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(content) if len(m[0]) >= KINDS["access"][1])
    if _LONG.search(content):
        yield from (("hex", *m.span()) for m in _HEX.finditer(content))


# An escape that was itself escaped, once or often, is read as the character meant in the end.
_URL = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})")
_UNICODE = re.compile(rb"\\(?:u005[cC]|x5[cC])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))|&(?:#38;|amp;)*#(?:x([0-9A-Fa-f]{1,6})|([0-9]{1,7}));")


def _url_byte(m: re.Match) -> bytes:
    return bytes([int(m[1], 16)])


def _unicode_character(m: re.Match) -> bytes:
    code = int(m[4]) if m[4] else int(m[1] or m[2] or m[3], 16)
    return chr(code).encode(errors="replace") if code < 0x110000 else b"?"


def unescaped(layer: Layer, pattern: re.Pattern, decode: Callable[[re.Match], bytes], name: str) -> Layer | None:
    """``layer`` with all escapes decoded in place, or None if it has none."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.content):
        a, b = m.span()
        new = decode(m)
        parts += [layer.content[at:a], new]
        starts += [layer.starts[at:a], np.full(len(new), layer.starts[a])]
        ends += [layer.ends[at:a], np.full(len(new), layer.ends[b - 1])]
        at = b
    if not parts:
        return None
    content = b"".join([*parts, layer.content[at:]])
    return Layer(content, np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]), (*layer.wraps, name))


# Long runs, also over line breaks as in mail, and their parts between slashes and dashes.
_BASE64 = re.compile(rb"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{60,}\r?\n)*[A-Za-z0-9+/_-]{16,}={0,2}")
_PART = re.compile(rb"[A-Za-z0-9+]{16,}={0,2}")


def base64_parts(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """``(start, end, decoded)`` of everything that can be read as base64."""
    for run in _BASE64.finditer(content):
        spans = {run.span(), *(m.span() for m in _PART.finditer(content, *run.span()))}
        for a, b in sorted(spans):
            token = b"".join(content[a:b].rstrip(b"=").split()).translate(bytes.maketrans(b"-_", b"+/"))
            token = token[: len(token) - (len(token) % 4 == 1)]
            try:
                yield a, b, b64decode(token + b"=" * (-len(token) % 4), validate=True)
            except BadEncoding:
                continue


# How compressed data begins.
_MAGIC = {
    b"\x1f\x8b": lambda: zlib.decompressobj(31),
    b"x\x01": zlib.decompressobj,
    b"x\x5e": zlib.decompressobj,
    b"x\x9c": zlib.decompressobj,
    b"x\xda": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ": lzma.LZMADecompressor,
}
BLOCK = 1 << 20
# Up to the last place that no secret and no encoded part crosses.
_BREAK = re.compile(rb"(?s:.*)(?:(?<![A-Za-z0-9+/])\n|[^\r\n -~])")


def decompressed(data: bytes) -> Iterator[bytes]:
    """The content of compressed ``data``, in blocks of about ``BLOCK`` bytes that end between secrets.

    So data that expands a thousandfold needs little memory. What follows a damaged place is lost; other data gives nothing.
    """
    opener = next((o for magic, o in _MAGIC.items() if data.startswith(magic)), None)
    if opener is None:
        return
    unpacker, rest = opener(), b""
    while data or not getattr(unpacker, "needs_input", True):
        try:
            block = unpacker.decompress(data, BLOCK)
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            break
        data = getattr(unpacker, "unconsumed_tail", b"")
        rest += block
        if unpacker.eof or not block:
            break
        if last := _BREAK.match(rest):
            yield last[0]
            rest = rest[last.end() :]
    if rest:
        yield rest


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers right below ``layer``."""
    if b"%" in layer.content and (found := unescaped(layer, _URL, _url_byte, "url")):
        yield found
    if (b"\\" in layer.content or b"&" in layer.content) and (found := unescaped(layer, _UNICODE, _unicode_character, "unicode")):
        yield found

    def inside(content: bytes, a: int, b: int, name: str) -> Layer:
        start, end = layer.starts[a], layer.ends[b - 1]
        return Layer(content, np.broadcast_to(start, len(content)), np.broadcast_to(end, len(content)), (*layer.wraps, name))

    if _LONG.search(layer.content):
        yield from (inside(content, a, b, "base64") for a, b, content in base64_parts(layer.content) if content)
    yield from (inside(block, 0, len(layer.content), "compressed") for block in decompressed(layer.content))


class Secret(NamedTuple):
    kind: str
    start: int  # in code points
    end: int  # exclusive
    wraps: str  # encodings around it, the outermost first, joined by ">"; empty for plain text


def find_secrets(text: bytes) -> list[Secret]:
    """All secrets in a UTF-8 text, by start, then by kind in the order of ``KINDS``.

    A secret that several layers show at one place is reported once, with the fewest encodings. A layer that
    was seen before at the same place is not opened again, so data that unpacks to itself comes to an end.
    """
    places = np.arange(len(text) + 1)
    work, seen = [Layer(text, places[:-1], places[1:], ())], set()
    found: dict[tuple[str, int, int], tuple[str, ...]] = {}
    while work:
        layer = work.pop()
        if not layer.content:
            continue
        known = (hashlib.sha256(layer.content).digest(), int(layer.starts[0]), int(layer.ends[-1]))
        if known in seen:
            continue
        seen.add(known)
        for kind, a, b in matches(layer.content):
            place = (kind, int(layer.starts[a]), int(layer.ends[b - 1]))
            found[place] = min(found.get(place, layer.wraps), layer.wraps, key=lambda w: (len(w), w))
        work.extend(unwrapped(layer))
    if not found:
        return []
    begins = np.flatnonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    points = lambda at: int(np.searchsorted(begins, at))
    order = list(KINDS)
    secrets = [Secret(kind, points(a), points(b), ">".join(wraps)) for (kind, a, b), wraps in found.items()]
    return sorted(secrets, key=lambda s: (s.start, order.index(s.kind), s.end))


SECRETS = "array<struct<kind: string, start: bigint, end: bigint, wraps: string>>"


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, secrets`` per row. A NULL or empty text has none; rows that repeat a key are scanned one by one."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("wraps", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            texts = part.column(1).cast(pa.large_binary())
            found = [[s._asdict() for s in find_secrets(t.as_buffer().to_pybytes())] if t.is_valid else [] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], ["k", "secrets"])

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, f"k bigint, secrets {SECRETS}").withColumnRenamed("k", key)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind stand in every document, and where; ``spans`` has the encoded ones too."""
    plain = F.filter("secrets", lambda s: s.wraps == "")
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    places = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    spans = F.array_distinct(F.transform("secrets", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))
    return scan(documents(spark, data_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(spans).alias("spans")
    )
