"""Finding credentials in texts: by their form, and by what encoded text turns out to hold.

Three kinds are told by form alone: ``assign`` (a value set for a password, secret, token
or key), ``access`` (access key ids) and ``hex`` (long runs of hexadecimal digits).  Any
other run of base64 or hexadecimal text is decoded, and reported only if its structure
is that of a secret:

* ``key``: a private key in DER, whose nested lengths must fit exactly, or in the format
  of OpenSSH; line breaks inside the base64 text, as in PEM files, are no obstacle;
* ``signed``: a signed token whose header names its algorithm and whose claims are JSON;
* ``wrapped``: base64 text that holds a PEM private key or an access key id.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roost.llm.tables import add_columns
from roost.llm.words import utf8_bytes

FORMS = ("assign", "access", "hex")
KINDS = (*FORMS, "key", "signed", "wrapped")
SECRET_FIELDS = "secrets array<struct<kind string, start int, end int>>"

# Patterns run over UTF-8 bytes, so that (?i) folds A-Z only.
_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
# A JSON object begins with a brace and a quote or white space: "ey" or "ew" in base64.
_SIGNED = re.compile(rb"(?<![\w-])(e[yw][A-Za-z0-9_-]{6,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)(?![\w-])")
# Encoded text, in one piece or in lines.
_BASE64 = re.compile(rb"[A-Za-z0-9+/_-]{32,}(?:(?:\\n|\r?\n)[\x20\t]*(?!-----)[A-Za-z0-9+/_-]+)*={0,2}")
_HEX_BYTES = re.compile(rb"(?:[0-9a-fA-F]{2}){24,}")
_LINE_BREAK = re.compile(rb"(?:\\n|\r?\n)[\x20\t]*")
_PEM_KEY = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----")

_INTEGER, _BITS, _OCTETS, _OID, _SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def _der(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def _is_der_key(data: bytes) -> bool:
    """True for a private key as PKCS#1, PKCS#8 (also encrypted), SEC 1 or DSA encode it."""
    outer = _der(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _der(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:1] == [_INTEGER]:
        if tags in ([_INTEGER] * 9, [_INTEGER] * 6) and parts[0][1] == b"\x00":
            return all(content for _, content in parts)
        if tags[:2] == [_INTEGER, _OCTETS] and parts[0][1] == b"\x01":
            return len(parts[1][1]) >= 16 and all(_der(content) for tag, content in parts[2:] if tag in (0xA0, 0xA1))
        if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
            return (_der(parts[1][1]) or [(0, b"")])[0][0] == _OID and bool(_der(parts[2][1]))
    if tags == [_SEQUENCE, _OCTETS]:
        scheme = _der(parts[0][1]) or []
        return [tag for tag, _ in scheme] == [_OID, _SEQUENCE] and len(parts[1][1]) % 8 == 0
    return False


def _is_openssh_key(data: bytes) -> bool:
    """True if the length-prefixed fields behind the magic of an OpenSSH private key are whole."""
    magic = b"openssh-key-v1\x00"
    if not data.startswith(magic):
        return False
    at = len(magic)

    def field() -> bytes | None:
        nonlocal at
        end = at + 4 + int.from_bytes(data[at : at + 4], "big")
        value, at = (data[at + 4 : end] if end <= len(data) else None), end
        return value

    if any(field() is None for _ in ("cipher", "derivation", "options")):
        return False
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    return 1 <= keys <= 100 and all(field() is not None for _ in range(keys)) and bool(field()) and at == len(data)


def decode_base64(encoded: bytes) -> bytes | None:
    """Base64 in either alphabet, with or without padding; None if its length is impossible."""
    encoded = encoded.rstrip(b"=").translate(bytes.maketrans(b"-_", b"+/"))
    try:
        return base64.b64decode(encoded + b"=" * (-len(encoded) % 4), validate=True)
    except binascii.Error:
        return None


def _json_object(encoded: bytes) -> dict | None:
    try:
        value = json.loads(decode_base64(encoded) or b"")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _decoded_kind(data: bytes | None) -> str | None:
    if not data:
        return None
    if _is_der_key(data) or _is_openssh_key(data):
        return "key"
    return "wrapped" if _PEM_KEY.search(data) or _ACCESS.search(data) else None


def _encoded_secret(run: bytes) -> tuple[str | None, int]:
    """What secret a run of base64 lines holds, and where it ends; a word on the line below may have joined the run."""
    *_, last = _LINE_BREAK.finditer(run) if b"\n" in run or b"\\n" in run else (None,)
    for end in (len(run), last.start()) if last else (len(run),):
        kind = _decoded_kind(decode_base64(_LINE_BREAK.sub(b"", run[:end])))
        if kind:
            return kind, end
    return None, 0


def secret_spans(text: bytes) -> list[tuple[int, int, int]]:
    """All secrets in a UTF-8 text as (start, number of the kind, end) in bytes, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _BASE64.finditer(text):
        kind, end = _encoded_secret(m[0])
        if kind:
            found.append((m.start(), KINDS.index(kind), m.start() + end))
    for m in _HEX_BYTES.finditer(text):
        kind = _decoded_kind(bytes.fromhex(m[0].decode()))
        if kind:
            found.append((m.start(), KINDS.index(kind), m.end()))
    for m in _SIGNED.finditer(text):
        if "alg" in (_json_object(m[1]) or ()) and _json_object(m[2]) is not None:
            found.append((m.start(), KINDS.index("signed"), m.end()))
    return sorted(found)


def _scan(texts: pa.Array) -> Sequence[pa.Array]:
    data, starts = utf8_bytes(texts)
    raw, counts, kinds, places = data.tobytes(), [0], [], []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        spans = secret_spans(raw[start:end])
        if spans:
            # Positions in characters: bytes that do not continue a character, counted up to each place.
            characters = np.concatenate([[0], np.cumsum((data[start:end] & 0xC0) != 0x80)])
            kinds += [KINDS[kind] for _, kind, _ in spans]
            places += [characters[[first, last]] for first, _, last in spans]
        counts.append(len(kinds))
    ends = np.array(places, np.int32).reshape(-1, 2)
    spans = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["kind", "start", "end"]
    )
    return [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)]


def find_secrets(docs: DataFrame, text: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``secrets``: the kind and place (in characters, end exclusive) of every secret in the whole text.

    They are ordered by start, then by kind.  A text may be NULL or empty and then has
    none.  Other columns pass through, or only those in ``keep``.
    """
    return add_columns(docs, text, SECRET_FIELDS, lambda: _scan, keep)
