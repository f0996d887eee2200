"""Find credentials in texts, confirming encoded ones by their structure.

Three plain patterns find assigned passwords, cloud access ids and long hex
strings. Beside them, long tokens that could hold an encoded key are decoded
and parsed: nested lengths of a DER key must fit exactly, an OpenSSH key must
consist of length-prefixed fields, and a signed token must begin with a JSON
header that names its algorithm. Random-looking text that decodes to nothing of
the kind is not reported by these.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.texts import per_text

#: Order of kinds that begin at the same place.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Access ids, hex strings and encoded keys all lie inside such a token.
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_OF_ANY_CASE = re.compile(r"[0-9A-Fa-f]{24,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
#: Tried only where a part begins, so that a long token without dots is read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(?=(([A-Za-z0-9_-]{10,}+)\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]*))")
#: Line breaks may be written as escapes, and header lines may come first.
PEM = re.compile(
    r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----(?:\s|\\+[nrt])*+"
    r"((?:[A-Za-z-]{1,40}:\x20?[A-Za-z0-9,-]{1,200}+(?:\s|\\+[nrt])++){0,8})"
    r"([A-Za-z0-9+/=\s\\]++)-----END \1PRIVATE KEY-----"
)
ESCAPES = re.compile(r"\\+[nrt]|[\s\\]+")
#: Object ids of password-based encryption begin with these bytes (PKCS #5 and #12).
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"

Span = tuple[str, int, int]


def find_spans(text: str) -> list[Span]:
    """All (kind, start, end) of a text in code points, by start and then kind."""
    found: set[Span] = set()
    if ":" in text or "=" in text:
        found.update(("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    for token in LONG_TOKEN.finditer(text):
        for kind, start, end in _in_token(token[0]):
            found.add((kind, token.start() + start, token.start() + end))
    if "PRIVATE KEY-----" in text:
        found.update(("private_key", *m.span()) for m in PEM.finditer(text) if _holds_key(m[2], m[3]))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _in_token(token: str) -> Iterator[Span]:
    yield from (("access", *m.span()) for m in ACCESS.finditer(token))
    for m in HEX.finditer(token):
        yield ("hex", *m.span())
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            yield ("private_key", *m.span())
    for m in HEX_OF_ANY_CASE.finditer(token):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            yield ("private_key", *m.span())
    for m in SIGNED.finditer(token):
        if is_token_header(_decode(m[2])):
            yield ("signed_token", *m.span(1))
    for m in ENCODED.finditer(token):
        if is_private_key(_decode(m[0])):
            yield ("private_key", *m.span())


def _holds_key(headers: str, body: str) -> bool:
    """Whether a PEM body is a key; one encrypted as its headers say is only known to be whole blocks."""
    raw = _decode(ESCAPES.sub("", body))
    return is_private_key(raw) or ("ENCRYPTED" in headers and len(raw) >= 16 and len(raw) % 8 == 0)


def _decode(text: str) -> bytes:
    """Bytes of a base64 text of either alphabet, padded or not; empty if it is none."""
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_token_header(raw: bytes) -> bool:
    """Whether the bytes are a JSON object that names a signing algorithm."""
    if not raw.startswith(b"{"):
        return False
    try:
        header = json.loads(raw)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def is_private_key(raw: bytes) -> bool:
    """Whether the bytes are a DER or OpenSSH private key, by their nested lengths.

    A DER private key is one sequence of elements that fill it exactly, the
    first being a small version number, or if it is encrypted, the password-based
    method before the encrypted bytes; an OpenSSH one begins with its name and four
    fields, each after its length.
    """
    if raw.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):
            at += 4 + int.from_bytes(raw[at : at + 4], "big")
        return at + 4 <= len(raw)
    outer = _elements(raw)
    if outer is None or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        method = _elements(inner[0][1])
        return bool(method) and method[0][0] == 0x06 and method[0][1].startswith(BY_PASSWORD)
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 0x02 and inner[0][1] in (b"\0", b"\1")


def _elements(raw: bytes) -> list[tuple[int, bytes]] | None:
    """The DER elements that fill the bytes exactly, or None if they don't."""
    found, at = [], 0
    while at < len(raw):
        if at + 2 > len(raw):
            return None
        size, begin = raw[at + 1], at + 2
        if size >= 0x80:
            digits = size & 0x7F
            size, begin = int.from_bytes(raw[begin : begin + digits], "big"), begin + digits
            if not 1 <= digits <= 4:
                return None
        if begin + size > len(raw):
            return None
        found.append((raw[at], raw[begin : begin + size]))
        at = begin + size
    return found


secret_spans = per_text(
    lambda text: [dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text)],
    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
    "array<struct<kind:string,start:bigint,end:bigint>>",
)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``, an array of kind, start and end.

    Positions are code points, the end exclusive. A null or empty text has no
    spans. Repeated rows stay repeated, an empty table gives no rows, and other
    columns are ignored.
    """
    return docs.select(F.col(id_col), secret_spans(text_col).alias("spans"))


def redact(text: str, mark: str = "[REMOVED]") -> str:
    """The text with every found secret replaced; overlapping spans become one mark."""
    parts, at = [], 0
    for _, start, end in find_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


redacted: Column = per_text(redact, pa.string(), "string")


def remove_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """All rows and columns, with secrets in texts replaced by a mark and lengths brought up to date.

    A null text stays null.
    """
    columns = {text_col: F.when(F.col(text_col).isNotNull(), redacted(text_col))}
    cleaned = docs.withColumns(columns)
    return cleaned.withColumn(length_col, F.length(text_col).cast("bigint")) if length_col in docs.columns else cleaned
