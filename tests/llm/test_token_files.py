"""Token files: packing round trips, and files against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from carestack.llm import bpe, token_files
from carestack.session import work_folder

FILE = bpe.default_tokenizer()


@pytest.mark.parametrize("bits", [0, 1, 3, 9, 16, 31, 60, 64])
def test_packing_gives_the_same_ids_back(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 2, 59, 60, 61, 1000):
        ids = rng.integers(0, 1 << bits, n, np.uint64, endpoint=False) if bits < 64 else rng.integers(
            0, (1 << 64) - 1, n, np.uint64, endpoint=True)
        ids[rng.random(n) < 0.3] //= 1000
        words, large = token_files.pack(ids)
        assert np.array_equal(token_files.unpack(words, large), ids)
        assert len(words) <= len(ids)


def test_small_ids_share_words():
    assert len(token_files.pack(np.ones(600, np.uint64))[0]) == 10
    assert len(token_files.pack(np.full(400, 20_000, np.uint64))[0]) == 100


def test_documents_may_span_blocks_and_share_them(monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 7)
    store, path = fs.LocalFileSystem(), str(tmp_path / "a.s8b")
    lengths, ids = np.array([3, 0, 20, 1, 4, 7]), np.arange(35, dtype=np.uint64)
    out = token_files.TokenFileWriter(store, path)
    out.add(pa.array(["a", None, "c"]), lengths[:3], ids[:23])
    out.add(pa.array(["d", "e", "f"]), lengths[3:], ids[23:])
    out.close()
    got = [row for names, starts, parts in token_files.read_token_file(store, path)
           for row in zip(names.to_pylist(), starts.tolist(), [np.frombuffer(p, "<u4").tolist() for p in parts])]
    ends = np.cumsum(lengths)
    assert got == [(n, int(e - k), list(range(e - k, e))) for n, k, e in zip(["a", None, "c", "d", "e", "f"], lengths, ends)]


def stored(spark, df, monkeypatch, block=7, file=40):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    monkeypatch.setattr(token_files, "FILE_IDS", file)
    folder = "file://" + work_folder(spark, "tokens").removeprefix("file://")
    index = token_files.write_token_files(df, folder, FILE, 2)
    return token_files.read_token_files(index, folder, df.schema["doc_id"].dataType.simpleString())


def test_files_hold_what_the_library_encodes(spark, monkeypatch):
    texts = ["one two", None, "", "naïve  café\n\n<|endoftext|>!", "x" * 3000, "the end " * 500, "a", "a"]
    rows = [(i, t, "clash") for i, t in zip([5, 4, None, 2**60 + 3, -7, 0, 9, 9], texts)]
    got = stored(spark, spark.createDataFrame(rows, "doc_id long, text string, start string"), monkeypatch).collect()
    library = Tokenizer.from_file(FILE)
    want, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        want.append((i, start, ids))
        start += len(ids) // 4
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_text_ids_and_an_empty_table(spark, monkeypatch):
    df = spark.createDataFrame([("b", "two"), ("a", "one")], "doc_id string, text string")
    assert [r.doc_id for r in stored(spark, df, monkeypatch).orderBy("start").collect()] == ["a", "b"]
    assert stored(spark, df.limit(0), monkeypatch).collect() == []


def test_description_covers_every_document(spark, sf0001):
    got = token_files.stored_tokens(spark, sf0001, FILE).orderBy("start").collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(FILE), 0
    assert [r.doc_id for r in got] == [d.doc_id for d in docs]
    for row, doc in zip(got, docs):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
