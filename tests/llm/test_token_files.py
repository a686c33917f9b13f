"""Token files against ids from the tokenizers library."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from stridekit.llm import bpe, token_files


def expected(rows, tokenizer_json):
    tokenizer, at, out = Tokenizer.from_str(tokenizer_json), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    return out


def test_documents_come_back_in_order(spark, tmp_path):
    tokenizer_json = bpe.read_tokenizer()
    rows = [(i * 7 % 101, f"Word {i}, " * (i % 13)) for i in range(101)]
    rows += [(200, None), (201, ""), (201, "twice"), (201, "twice"), (None, "no id"), (202, "long text " * 5000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, part string")
    files = token_files.write_token_files(docs, tokenizer_json, f"file:{tmp_path}/files", length=16)
    got = [tuple(r) for r in token_files.read_token_files(files).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected(rows, tokenizer_json)


def test_sequences_and_masks(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three four five six seven")], "doc_id long, text string")
    files = token_files.write_token_files(docs, bpe.read_tokenizer(), str(tmp_path / "files"), length=5)
    row = files.collect()[0]
    file = token_files.TokenFile(row.path)
    ids, mask = map(np.concatenate, zip(*[file.sequence(i) for i in range(2)], strict=True))
    bits = np.unpackbits(mask.reshape(2, -1), axis=1, count=5, bitorder="little").ravel()
    assert row.n_tokens == 8 and bits.tolist() == [1] * 8 + [0] * 2 and ids[7] == 1
    assert not any(part.flags.owndata for part in file.sequence(0))  # views, not copies
    assert file.tokens(2, 8).tolist() == ids[2:8].tolist()


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, bpe.read_tokenizer(), str(tmp_path / "files"))
    assert token_files.read_token_files(files).count() == 0
