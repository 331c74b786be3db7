"""All passwords, tokens and keys in these tests are made up."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import time
import zlib
from urllib.parse import quote

import pytest

from tablediff.llm.credentials import decompressed, document_secrets, find_secrets, scan

KEY = "AKIA" + "EXAMPLE0" * 2
PLAIN = f"the access key {KEY}, keep it"
b64 = lambda data: base64.b64encode(data).decode()


def base_matches(text: str) -> list[tuple[str, int, int]]:
    """The plain secrets by the patterns alone, over characters."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_plain_secrets_equal_the_patterns(spark, make_docs, tmp_path):
    rng = random.Random(6)
    parts = [
        "password", "PassWD", "ſecret", "secret", "token", "api_KEY", "apikey", "K", "=", ":", " ", "  ", "'", '"', "AKIA", "AKIAAKIA", "0123456789ABCDEF",
        "0123456789abcdef", "abc", "é", "\U0001f600", "\n", "x/y+z==", "-_.", "hunter2hunter2", "%41%2e", "\\u0041", "&#65;", "\t",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(500)]
    rows += [(900, None), (900, ""), (None, f"é {KEY}"), (901, "word " * 200_000 + KEY)]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.base_sha256): r for r in document_secrets(spark, str(tmp_path)).collect()}
    for i, text in rows:
        want = base_matches(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        r = got[i, hashlib.sha256(listed.encode()).hexdigest()]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for k, _, _ in want) for kind in ("assign", "access", "hex"))
        assert {x for x in listed.split(",") if x} <= set(r.spans.split(","))


@pytest.mark.parametrize(
    "wrap, wraps",
    [
        (lambda t: "".join(f"%{b:02X}" for b in t.encode()), "url"),
        (lambda t: "".join(f"\\u{ord(c):04x}" for c in t), "unicode"),
        (lambda t: "".join(f"&#{ord(c)};" for c in t), "unicode"),
        (lambda t: b64(t.encode()), "base64"),
        (lambda t: base64.urlsafe_b64encode(t.encode()).decode().rstrip("="), "base64"),
        (lambda t: b64(b64(t.encode()).encode()), "base64>base64"),
        (lambda t: b64(gzip.compress(t.encode())), "base64>compressed"),
        (lambda t: b64(zlib.compress(bz2.compress(lzma.compress(t.encode())))), "base64>compressed>compressed>compressed"),
        (lambda t: quote(quote(b64(t.encode() + b"??"), safe=""), safe=""), "url>base64"),
        (lambda t: base64.encodebytes(t.encode() + b" " * 300).decode().strip(), "base64"),
    ],
)
def test_wrapped_secrets_are_found_where_they_are_wrapped(wrap, wraps):
    wrapped = wrap(PLAIN)
    text = f"é see <{wrapped}> for more"
    found = [s for s in find_secrets(text.encode()) if s.kind == "access"]
    assert found and wraps in {s.wraps for s in found}
    for s in found:
        assert text.index("<") < s.start < s.end <= text.index(">")


def test_escapes_inside_a_secret_keep_its_exact_place():
    text = f"é x AKIA%45{KEY[5:]} y"
    assert [(s.kind, s.start, s.end) for s in find_secrets(text.encode())] == [("access", 4, 4 + len(KEY) + 2)]


def test_clean_text_has_none(words):
    text = " ".join(words(5000)) + " internationalization/incomprehensibilities https://example.org/a-long-path/with_many-parts?x=%20 100%"
    assert find_secrets(text.encode()) == []


def test_expanding_and_deeply_escaped_data():
    start = time.monotonic()
    bomb = b64(gzip.compress(b"\0" * (1 << 28) + PLAIN.encode()))
    assert [s.kind for s in find_secrets(f"x {bomb}".encode())] == ["access"]
    deep = "%" + "25" * 500_000 + "41" + KEY[1:]
    assert "access" in {s.kind for s in find_secrets(deep.encode())}
    assert max(map(len, decompressed(gzip.compress(b"\0" * (1 << 26))))) < 1 << 22
    assert list(decompressed(gzip.compress(random.Random(1).randbytes(1000))[:-20])) and list(decompressed(b"plain")) == []
    assert time.monotonic() - start < 60


def test_empty_table(make_docs):
    assert scan(make_docs([])).collect() == []
