"""Write documents as files of token ids in Simple-8b words, and read them back.

A 64-bit word holds as many of the next ids as fit: its upper four bits select
one of 14 layouts, from 60 ids of one bit to one id of 60 bits.  An id that
needs more is kept beside the words, and its word says where.  Ids are packed
in blocks, so a reader finds any place in a file by the offsets of its blocks
and unpacks all words of a block at once.

A file is the magic ``SIMPLE8B``, the blocks (words, then large ids), two Arrow
tables that list the blocks and the documents, and the sizes of these tables.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestack.llm import bpe
from carestack.session import work_folder

MAGIC = b"SIMPLE8B"
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
COUNTS = (60 // WIDTHS).astype(np.int64)
ESCAPE = 15
# Ids of a block, and of a file before the next one is begun.
BLOCK_IDS, FILE_IDS = 1 << 16, 1 << 28
INDEX = "part int, number int, file string, n_ids long"

_SHIFT = np.uint64(60)
_PAYLOAD = (np.uint64(1) << _SHIFT) - np.uint64(1)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold some 64-bit ids, and the ids too large for a word."""
    layout = np.searchsorted(np.uint64(1) << WIDTHS, ids, "right")
    step = np.ones(len(ids), np.int64)
    chosen = np.where(layout < len(WIDTHS), len(WIDTHS) - 1, ESCAPE)
    for k in range(len(WIDTHS) - 2, int(layout.min(initial=ESCAPE)) - 1, -1):
        count = int(COUNTS[k])
        if count > len(ids):
            break
        wide = np.concatenate([[0], np.cumsum(layout > k)])
        fits = np.flatnonzero(wide[count:] == wide[:-count])
        chosen[fits], step[fits] = k, count
    at, starts, steps = 0, [], step.tolist()
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = chosen[starts]
    words = np.zeros(len(starts), np.uint64)
    for k in np.unique(chosen).tolist():
        here = np.flatnonzero(chosen == k)
        if k == ESCAPE:
            large = ids[starts[here]]
            words[here] = np.arange(len(here), dtype=np.uint64)
        else:
            for i in range(int(COUNTS[k])):
                words[here] |= ids[starts[here] + i] << (WIDTHS[k] * np.uint64(i))
    large = large if ESCAPE in chosen else ids[:0]
    return words | (chosen.astype(np.uint64) << _SHIFT), large


def unpack(words: np.ndarray, large: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` made these words and large ids of."""
    chosen = (words >> _SHIFT).astype(np.int64)
    count = np.append(COUNTS, [1, 1])[chosen]
    starts = np.cumsum(count) - count
    ids = np.empty(count.sum(), np.uint64)
    for k in np.unique(chosen).tolist():
        here = np.flatnonzero(chosen == k)
        if k == ESCAPE:
            ids[starts[here]] = large[(words[here] & _PAYLOAD).astype(np.int64)]
            continue
        mask = (np.uint64(1) << WIDTHS[k]) - np.uint64(1)
        for i in range(int(COUNTS[k])):
            ids[starts[here] + i] = (words[here] >> (WIDTHS[k] * np.uint64(i))) & mask
    return ids


class TokenFileWriter:
    """Writes documents one after another into a file of blocks."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.out = store.open_output_stream(path, compression=None)
        self.out.write(MAGIC)
        self.offset, self.n_ids = len(MAGIC), 0
        self.blocks: list[tuple[int, int, int]] = []
        self.names: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.held = np.zeros(0, np.uint64)

    def add(self, names: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Add documents by name and number of ids, with the ids of all of them."""
        self.names.append(names)
        self.lengths.append(lengths)
        self.n_ids += len(ids)
        self.held = np.concatenate([self.held, ids])
        whole = len(self.held) // BLOCK_IDS * BLOCK_IDS
        for start in range(0, whole, BLOCK_IDS):
            self._write(self.held[start:start + BLOCK_IDS])
        self.held = self.held[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        words, large = pack(ids)
        self.out.write(words.astype("<u8").tobytes() + large.astype("<u8").tobytes())
        self.blocks.append((self.offset, len(words), len(large)))
        self.offset += 8 * (len(words) + len(large))

    def close(self) -> None:
        if len(self.held):
            self._write(self.held)
        blocks = pa.table([pa.array(c, pa.int64()) for c in zip(*self.blocks)] or [pa.array([], pa.int64())] * 3,
                          ["offset", "words", "large"])
        documents = pa.table([pa.chunked_array(self.names), pa.array(np.concatenate(self.lengths))], ["doc_id", "n_ids"])
        sizes = []
        for table in (blocks, documents):
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, table.schema) as stream:
                stream.write_table(table)
            sizes.append(self.out.write(packed.getvalue()))
        self.out.write(np.array(sizes, "<u8").tobytes())
        self.out.close()


def read_token_file(store: fs.FileSystem, path: str) -> Iterator[tuple[pa.Array, np.ndarray, list[bytes]]]:
    """Read a file block by block: names, first places and packed 32-bit ids of the documents that end in each."""
    with store.open_input_file(path) as file:
        end = file.size() - 16
        sizes = np.frombuffer(file.read_at(16, end), "<u8").tolist()
        tables = file.read_at(sum(sizes), end - sum(sizes))
        blocks, documents = (pa.ipc.open_stream(part).read_all() for part in (tables[:sizes[0]], tables[sizes[0]:]))
        names = documents["doc_id"].combine_chunks()
        ends = np.cumsum(documents["n_ids"].to_numpy())
        done, first, at, held = 0, 0, 0, []
        for offset, words, large in zip(*(c.to_pylist() for c in blocks.columns)):
            data = np.frombuffer(file.read_at(8 * (words + large), offset), "<u8")
            ids = unpack(data[:words], data[words:]).astype("<u4")
            held.append(ids.tobytes())
            at += len(ids)
            last = int(np.searchsorted(ends, at, "right"))
            if last > done:
                packed = b"".join(held)
                cuts = np.concatenate([[first], ends[done:last]])
                places = ((cuts - first) * 4).tolist()
                yield names[done:last], cuts[:-1], [packed[a:b] for a, b in zip(places, places[1:])]
                done, first, held = last, int(cuts[-1]), [packed[places[-1]:]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode texts, end each with ``end_id``, write them in order of ``doc_id``, and return the stored list of files.

    Files lie in ``folder/files`` and their list in ``folder/index``, in the
    order of ``part`` and ``number``.  NULL and empty texts have only the end
    id.  Documents without an id come first, and those that share one are
    ordered by a hash of their text.  Columns other than ``doc_id`` and
    ``text`` are not stored.  An empty table writes no file.
    """
    name = bpe.share_tokenizer(docs.sparkSession, tokenizer_file)
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/files")
        part, number, out, file = TaskContext.get().partitionId(), 0, None, ""

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "file": [file],
                "n_ids": [out.n_ids]})

        for batch in batches:
            done = 0
            for texts in filter(None, bpe.small_batches(batch["text"].to_pylist())):
                if out is None:
                    file = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.s8b"
                    out = TokenFileWriter(store, f"{root}/files/{file}")
                packed = bpe.encoder(name).encode(texts)
                ids = np.frombuffer(end.join([*packed, b""]), "<u4").astype(np.uint64)
                lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4 + 1
                out.add(batch["doc_id"][done:done + len(texts)], lengths, ids)
                done += len(texts)
                if out.n_ids >= FILE_IDS:
                    yield closed()
                    number, out = number + 1, None
        if out is not None:
            yield closed()

    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text", tie.alias("tie")).repartitionByRange("doc_id", "tie")
    ordered.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(write, INDEX).write.parquet(
        f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Read files back as ``(doc_id, start, ids)``.

    ``start`` counts the ids of all documents before, over all files of the
    index, and ``ids`` holds little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                for names, starts, ids in read_token_file(store, f"{root}/files/{file}"):
                    yield pa.RecordBatch.from_arrays([names, pa.array(starts + before), pa.array(ids, pa.binary())],
                                                     ["doc_id", "start", "ids"])

    # One row per file, so one task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col("n_ids")
    files = index.select("part", "number", "file", before.alias("before"))
    tasks = max(1, index.count())
    return files.repartition(tasks).mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def stored_tokens(spark, sf_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents to token files, read them back, and describe the ids of each."""
    folder = work_folder(spark, "token-files")
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    index = write_token_files(docs, folder, tokenizer_file or bpe.default_tokenizer(), end_id)
    read = read_token_files(index, folder, docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
