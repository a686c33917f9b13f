"""Credentials in texts, confirmed by their structure.

Three patterns find what looks like a secret by its surroundings or alphabet:
assigned passwords and tokens, cloud access keys, long hexadecimal runs. Most
leaked key material has no such surroundings, and most base64 is harmless, so
further candidates are decoded and reported only if the bytes parse: private
keys as ASN.1 (every nested length must add up) or in OpenSSH's format, signed
tokens by their JSON header and payload.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.storage import id_text

#: Kinds of secrets, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "key", "signed_token")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A line of base64 that holds 36 bytes or more. A quoted string may write line ends as escapes, whose letters don't count.
BASE64 = re.compile(r"(?<!\\)[A-Za-z0-9+/]{48,}")
#: What may stand between the lines of a key: line ends, also written as escapes, with indentation, quote and comment marks
#: and string operators. Marks made of letters of base64 stand alone; no line of a key is that short.
GAP = r"""(?:[\s>"'`,;#*|]|\\+[rnt]|\\(?=\s)|(?<=[\s"'])[+/]{1,3}(?=[\s"']))*+"""
BASE64_LINE = re.compile(GAP + r"([A-Za-z0-9+/]+)")
LINE_END = re.compile(r"\n|\\[rn]")
#: How a private key begins in hexadecimal: a sequence whose first element is a number, or OpenSSH's format. Dumps may part the bytes.
HEX_KEY = re.compile(r"30[ :]?[0-8][0-9a-f](?:[ :]?[0-9a-f]{2}){0,4}?[ :]?02[ :]?01|" + "[ :]?".join(re.findall("..", b"openssh-key-v1".hex())), re.I)
HEX_LINE = re.compile(GAP.replace("[\\s", "[:\\s", 1) + r"([0-9A-Fa-f]+)")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the ASN.1 elements that fill ``data`` exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            count = size & 0x7F
            if not 1 <= count <= 4 or at + count > len(data):
                return None
            size, at = int.from_bytes(data[at:at + count], "big"), at + count
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def _openssh_size(data: bytes) -> int:
    """Bytes of the key in OpenSSH's format that ``data`` begins with; 0 if its lengths lead past the end."""
    at = 15
    for _ in range(3):  # cipher, key derivation and its options: each with its length
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    left, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4
    while left and at + 4 <= len(data):  # the public keys, then all private ones together
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        left -= 1
    return at if not left and at <= len(data) else 0


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key in PKCS #1, PKCS #8, SEC 1 or OpenSSH encoding."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options: each with its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    if not inner or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if (len(inner) >= 9 or len(inner) == 6) and set(tags) == {INTEGER}:  # version and eight numbers: PKCS #1; and five: DSA
        return True
    if tags[1:3] == [SEQUENCE, OCTETS]:  # PKCS #8: algorithm, then the key
        return bool(_elements(inner[1][1]))
    return tags[1:2] == [OCTETS] and inner[0][1] == b"\1" and len(inner[1][1]) >= 16  # SEC 1


def _decoded(text: str) -> bytes:
    text = re.sub(r"\s+|\\[rn]", "", text).rstrip("=")
    text = text[:len(text) - (len(text) % 4 == 1)]
    try:
        return base64.urlsafe_b64decode(text.replace("+", "-").replace("/", "_") + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _joined(text: str, start: int, most: int, lines: re.Pattern = BASE64_LINE) -> tuple[str, int]:
    """Up to ``most`` letters from ``start`` on, without what stands between their lines, and where they end."""
    parts, end = [], start
    while most > 0 and (line := lines.match(text, end)):
        parts.append(line[1][:most])
        most -= len(parts[-1])
        end = line.start(1) + len(parts[-1])
    return "".join(parts), end


def _damaged_end(text: str, start: int, lines: re.Pattern = BASE64_LINE) -> int:
    """Where lines that begin at ``start`` end if all but the last are equally long."""
    line = lines.match(text, start)
    width, end = len(line[1]), line.end()
    while (line := lines.match(text, end)) and len(line[1]) <= width and LINE_END.search(text, end, line.start(1)):
        end = line.end()
        if len(line[1]) < width:
            break
    return end


def _key_size(head: bytes) -> int:
    """Bytes of the ASN.1 sequence that begins with ``head``; 0 if it can't be a private key, which begins with a version."""
    count = head[1] & 0x7F if head[1] & 0x80 else 0
    if head[0] != SEQUENCE or count > 4 or head[2 + count:4 + count] != b"\2\1":
        return 0
    return 2 + count + (int.from_bytes(head[2:2 + count], "big") if count else head[1])


def key_end(text: str, start: int, *, hexadecimal: bool = False) -> int:
    """Where the private key ends whose base64 or hexadecimal digits begin at ``start``; 0 if none does.

    Its own lengths say how much belongs to the key, so text on the lines below
    it does no harm. The key must fill its last line. A key in OpenSSH's format
    whose lengths don't add up, as in a text that was cut, ends with its lines.
    """
    lines, bits = (HEX_LINE, 4) if hexadecimal else (BASE64_LINE, 6)

    def read(letters: int) -> tuple[bytes, int]:
        found, end = _joined(text, start, letters, lines)
        return bytes.fromhex(found[:len(found) // 2 * 2]) if hexadecimal else _decoded(found), end

    head = read(24)[0]
    if head.startswith(b"openssh-key-"):
        data = read(len(text))[0]
        if not is_private_key(data):
            return 0
        size = _openssh_size(data)
        end = read(-(-size * 8 // bits))[1] if size else _damaged_end(text, start, lines)
    else:
        size = _key_size(head)
        data, end = read(-(-size * 8 // bits)) if size else (b"", start)
        if not is_private_key(data[:size]):
            return 0
    if re.match("[0-9A-Fa-f]" if hexadecimal else "[A-Za-z0-9+/]", text[end:end + 1]):
        return 0
    return end if hexadecimal else end + len(re.match("={0,2}", text[end:end + 2])[0])


def is_signed_token(text: str) -> bool:
    """Whether header and payload are JSON objects and the header names an algorithm."""
    try:
        header, payload = (json.loads(_decoded(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of all secrets, in code points, by start and kind."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    last = 0
    for match in BASE64.finditer(text):
        if match.start() < last:
            continue  # a further line of the key before
        if end := key_end(text, match.start()):
            found.append(("key", match.start(), end))
            last = end
    last = 0
    for match in HEX_KEY.finditer(text):
        if match.start() >= last and (end := key_end(text, match.start(), hexadecimal=True)):
            found.append(("key", match.start(), end))
            last = end
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's secrets: ``doc_id`` and ``spans``, an array of (kind, start, end).

    One row per input row; null and empty texts have no spans.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in frame["text"]]})

    rows = docs.select(id_text(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.mapInPandas(scan, "doc_id string, spans array<struct<kind:string,start:int,end:int>>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def redact(text: str | None) -> str | None:
    """``text`` with every secret replaced by its kind; overlapping ones by the first's."""
    parts, at = [], 0
    for kind, start, end in find_secrets(text or ""):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all rows and other columns stay."""
    return docs.withColumn(text, F.pandas_udf(lambda texts: texts.map(redact), "string")(text))
