"""Byte-level BPE encoding and decoding by a pair occurrence index.

The distinct words of many texts are encoded side by side.  An index maps every
mergeable pair of neighbouring tokens to all the positions where it stands.  The
ranks that are active are applied in ascending order, each at all of its
positions at once, and the pairs that a merge makes beside it join the lists of
their own ranks.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a text is cut into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Where single spaces stand between words, a piece never reaches over one, so
# each word can be encoded with the space before it, apart from its text.
WIDE_GAP = re.compile(r"\s\s")
# Words and pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
# Characters of text whose words are indexed together.
INDEXED = 32_000_000
NO_MERGE = 1 << 30


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class PairIndexEncoder:
    """Encoder and decoder for the vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        special = sorted(self.special, key=len, reverse=True)
        self.special_text = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self.special:
                self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        self.joined = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        pairs = np.array([(a << 32) | b for a, b, _ in self.joined], np.int64)
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        every = np.arange(1 << 16)
        self.of_bytes = self._ranks(self.of_byte[every >> 8], self.of_byte[every & 255])
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of tokens; NO_MERGE where nothing joins them."""
        pair = (first.astype(np.int64) << 32) | second
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.by_pair[found], NO_MERGE)

    def merge(self, data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces that lie end to end in ``data``, and the byte at which each token starts."""
        n = len(data)
        # One place after the end stands for "nothing there".
        code = np.frombuffer(data, np.uint8)
        token = np.append(self.of_byte[code], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        ends = np.cumsum(lengths)
        after[ends - 1], before[ends - lengths] = n, n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray, rank: np.ndarray) -> None:
            """Add the pairs that start at some positions to the lists of their ranks."""
            found = np.flatnonzero(rank != NO_MERGE)
            if not len(found):
                return
            entry = _distinct((rank[found] << 32) | at[found])
            rank, at = entry >> 32, (entry & 0xFFFFFFFF).astype(np.int32)
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for r, start, end in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(at[start:end])

        at = np.flatnonzero(after[:n] < n)
        note(at, self.of_bytes[(code[at].astype(np.int32) << 8) | code[at + 1]])
        while active:
            rank = heapq.heappop(active)
            first, second, new = self.joined[rank]
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else _distinct(np.concatenate(lists))
            at = at[(token[at] == first) & (token[after[at]] == second)]
            if first == second and len(at) > 1:
                # In a run of equal tokens every other pair is taken, from the left.
                run = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = new, -1
            beyond = after[gone]
            after[at], before[beyond] = beyond, at
            left = before[at]
            beside = np.concatenate([left[left < n], at[beyond < n]])
            note(beside, self._ranks(token[beside], token[after[beside]]))
        start = np.flatnonzero(token[:n] >= 0)
        return token[start], start

    def _remember(self, texts: list[str]) -> None:
        """Encode the words and pieces of some texts that were not seen before."""
        if max(len(self.words), len(self.pieces)) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        words: set[str] = set()
        pieces: set[str] = set()
        for text in texts:
            if WIDE_GAP.search(text):
                pieces.update(PIECES.findall(text))
            else:
                first, *others = text.split(" ")
                pieces.update(PIECES.findall(first))
                words.update(others)
        new_words, new_pieces = list(words.difference(self.words)), list(pieces.difference(self.pieces))
        spaced = " ".join(["", *new_words])
        raw = list(map(str.encode, chain(PIECES.findall(spaced), new_pieces)))
        if not raw:
            return
        data, lengths = b"".join(raw), np.fromiter(map(len, raw), np.int64, len(raw))
        token, start = self.merge(data, lengths)
        # Words hold no space, so each one starts where its own space stands.
        split = len(spaced.encode())
        starts = np.flatnonzero(np.frombuffer(data, np.uint8, split) == 32)
        starts = np.concatenate([starts, (np.cumsum(lengths) - lengths)[len(raw) - len(new_pieces):]])
        cuts = (np.append(np.searchsorted(start, starts), len(token)) * 4).tolist()
        packed = token.astype("<u4").tobytes()
        ids = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
        self.words.update(zip(new_words, ids))
        self.pieces.update(zip(new_pieces, ids[len(new_words):]))

    def _encode_known(self, text: str) -> bytes:
        if WIDE_GAP.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        first, *words = text.split(" ")
        return b"".join(chain(map(self.pieces.__getitem__, PIECES.findall(first)),
                              map(self.words.__getitem__, words)))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian 32-bit integers."""
        # Ordinary text and special tokens take turns in each list.
        cut = [self.special_text.split(t) for t in texts]
        self._remember([part for parts in cut for part in parts[::2]])
        packed = {token: i.to_bytes(4, "little") for token, i in self.special.items()}
        return [b"".join([packed[part] if i % 2 else self._encode_known(part) for i, part in enumerate(parts)])
                for parts in cut]

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(name: str) -> PairIndexEncoder:
    """The encoder of a tokenizer file that was shared under this name."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return PairIndexEncoder(file.read())


def share_tokenizer(spark, tokenizer_file: str) -> str:
    """Ship the tokenizer file to every executor and return the name to find it by."""
    spark.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rsplit("/", 1)[-1]


def small_batches(texts: pd.Series, characters: int = INDEXED) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= characters:
            yield batch
            batch, size = [], 0
    yield batch


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of a text column as packed little-endian 32-bit integers.

    Strings of special tokens in a text become those tokens.  NULL and empty
    texts have no ids; a text of any length is encoded whole; a column named
    ``into`` is replaced; an empty table stays empty.
    """
    name = share_tokenizer(df.sparkSession, tokenizer_file)

    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for part in small_batches(texts) for ids in encoder(name).encode(part)], dtype=object)

    return df.withColumn(into, F.pandas_udf(encode, T.BinaryType())(F.col(text)))


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; NULL ids give NULL."""
    name = share_tokenizer(df.sparkSession, tokenizer_file)

    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: None if x is None else encoder(name).decode(x)).astype(object)

    return df.withColumn(into, F.pandas_udf(decode, T.StringType())(F.col(ids)))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again; return counts and digests of both."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, tokenizer_file).drop("text"), tokenizer_file)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
