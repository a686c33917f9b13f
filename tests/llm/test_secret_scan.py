"""Secret spans; all credentials here are made up for the test."""

import base64
import json

from stridekit.llm import secret_scan as scan


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


NUMBER = der(2, b"\x55" * 40)
RSA = der(0x30, der(2, b"\0") + NUMBER * 8)
PKCS8 = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x03")) + der(4, RSA))
EC = der(0x30, der(2, b"\1") + der(4, b"\x07" * 32) + der(0xA0, der(6, b"\x2a\x03")))
SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + b"k" * 60


def b64(data):
    return base64.b64encode(data).decode()


def jwt(header):
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    return f"{part(header)}.{part({'sub': 'someone'})}.c2lnbmF0dXJl"


def kinds(text):
    return [k for k, _, _ in scan.find_secrets(text)]


def test_patterns_around_secrets():
    text = 'é PassWord = "abcdefgh1" token: short, api_key:12345678 AKIAABCDEFGHIJKL12 AKIASHORT ' + "0f" * 16 + "x" + "0f" * 15
    spans = scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'PassWord = "abcdefgh1'), ("assign", "api_key:12345678"), ("access", "AKIAABCDEFGHIJKL12"), ("hex", "0f" * 16)]
    assert kinds("\u017fecret=abcdefgh1 to\u212aen=abcdefgh1") == []  # only ASCII letters have two cases


def test_a_short_match_still_uses_up_its_text():
    assert kinds("token=token=abcdefghij") == ["assign"] and kinds("secret=abc token=defg") == []


def test_keys_are_confirmed_by_their_structure():
    for key in (RSA, PKCS8, EC, SSH):
        assert kinds(f"see {b64(key)} here") == ["key"]
        lines = "\n".join(b64(key)[i:i + 64] for i in range(0, len(b64(key)), 64))
        assert kinds(f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----") == ["key"]
    assert "key" in kinds(PKCS8.hex().upper()) and set(kinds(PKCS8.hex())) == {"hex", "key"}
    assert kinds(b64(RSA[:-1] + b"")) == [] and kinds(b64(b"harmless picture data" * 9)) == []
    assert kinds(b64(RSA + b"\0")) == []


def test_keys_end_where_their_length_says():
    for key in (RSA, PKCS8, der(0x30, der(2, b"\0") + NUMBER * 7 + der(2, b"\x55" * 41))):
        lines = [b64(key)[i:i + 64] for i in range(0, len(b64(key)), 64)]
        for end in ("\n", "\r\n", "\\n", "\\r\\n"):  # the last two as in a quoted string
            whole = end.join(lines)
            text = f"{'Q' * 64}{end}{whole}{end}word{end}{whole}{end}"
            assert [(k, text[a:b]) for k, a, b in scan.find_secrets(text)] == [("key", whole)] * 2


def test_keys_whose_lines_are_indented_or_quoted():
    pack = lambda *parts: b"".join(len(x).to_bytes(4, "big") + x for x in parts)
    ssh = b"openssh-key-v1\0" + pack(b"none", b"none", b"") + b"\0\0\0\1" + pack(b"p" * 51, b"k" * 144)
    long_ec = der(0x30, der(2, b"\1") + der(4, b"\x07" * 66) + der(0xA0, der(6, b"\x2a\x03")))
    for key in (RSA, PKCS8, long_ec, ssh):
        lines = [b64(key)[i:i + 64] for i in range(0, len(b64(key)), 64)]
        for between in ("\n    ", "\r\n\t", "\n> ", "\n> > ", " \n", " ", '\\n"\n    "', "\\n' +\n  '", "\n// ", "\n# ", "\\\n", "\\\\n"):
            whole = between.join(lines)
            text = f"key: |{between}{whole}{between}word and more{between}{whole}{between}-----END"
            assert [(k, text[a:b]) for k, a, b in scan.find_secrets(text)] == [("key", whole)] * 2
            assert scan.redact(text) == text.replace(whole, "<key>")


def test_keys_in_hexadecimal_lines_and_keys_of_six_numbers():
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + (
        b"\0\0\0\x33" + b"p" * 51 + b"\0\0\0\x90" + b"k" * 144)
    dsa = der(0x30, der(2, b"\0") + NUMBER * 5)
    assert kinds(b64(dsa)) == ["key"] and kinds(b64(der(0x30, der(2, b"\0") + NUMBER * 4))) == []
    for key in (RSA, PKCS8, EC, dsa, ssh):
        for width in (32, 60):
            for between in ("\n", "\n    ", "\r\n> "):
                lines = [key.hex().upper()[i:i + width] for i in range(0, 2 * len(key), width)]
                whole = between.join(lines)
                text = f"dump:{between}{whole}{between}FACADE{between}{whole}"
                assert [text[a:b] for k, a, b in scan.find_secrets(text) if k == "key"] == [whole] * 2
                assert scan.redact(text.lower()).count("<") == 2 and key.hex()[-20:] not in scan.redact(text.lower())
        for between in (" ", ":"):
            assert kinds(key.hex(between)).count("key") == 1


def test_a_cut_openssh_key_ends_with_its_lines():
    lines = [b64(SSH * 3)[i:i + 64] for i in range(0, 200, 64)]
    whole = "\n  ".join([*lines[:-1], lines[-1][:20]])
    text = f"  {whole}\n  some words"
    assert [(k, text[a:b]) for k, a, b in scan.find_secrets(text)] == [("key", whole)]


def test_signed_tokens_need_an_algorithm():
    assert kinds(jwt({"alg": "HS256"})) == ["signed_token"] and kinds(jwt({"typ": "JWT"})) == [] and kinds("eyJx.eyJx.x") == []


def test_tables(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (3, "w " * 100_000 + "secret=abcdefgh", 0), (None, "token=12345678", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in scan.secret_spans(docs).collect()]
    assert got == [(1, []), (2, []), (2, []), (3, [("assign", 200_000, 200_015)]), (None, [("assign", 0, 14)])]
    clean = scan.redacted(docs).collect()
    assert [r.text for r in clean] == [None, "", "", "w " * 100_000 + "<assign>", "<assign>"]
    assert scan.secret_spans(docs.limit(0)).count() == 0
