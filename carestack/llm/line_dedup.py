"""Line dedup: remove lines that are equal or near-equal to an earlier line.

Lines with the same words in the same order are equal, however short.  A
longer line's tokens are its five-word shingles, and two lines match when the
Jaccard similarity of their token sets is 0.8 or more.  The join is exact: tokens are
ordered by rarity, and matching sets must share one of the first few tokens of
each, at places and with lengths that still allow the similarity.  Only lines
that share such a token are compared in full.

Equal lines are one class, so a line in a third of all documents costs one
comparison.  A class is first compared with the earliest line that shares a
rare token, which settles the many variants of one passage without pairing
them among each other; only classes left unmatched meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.session import work_folder

SHINGLE_WORDS = 5
# Similarity as a fraction, so that set sizes are compared in whole numbers.
SIMILAR = (4, 5)
# Words are counted by hash in this many buckets, to tell rare words from frequent ones.
WORD_BUCKETS = 1 << 16
CHUNK_BYTES = 1 << 20
# Tokens that a task gathers before it deals them out, and that one group receives on average at most.
DEALT_TOKENS = 1 << 20
GROUP_TOKENS = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _ODD))


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and line number of every word of some UTF-8 text."""
    code = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[code]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(starts[0], len(code)) - np.repeat(starts, np.diff(np.append(starts, len(code))))
    letters = np.where(inside[starts[0]:], code[starts[0]:] + np.uint64(1), np.uint64(0))
    hashes = np.add.reduceat(letters * _powers(place.max() + 1)[place], starts - starts[0])
    return _mix(hashes), np.searchsorted(np.flatnonzero(code == 10), starts)


def _chunks(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Texts joined to chunks: rows of the frame, joined text, and line count of each row."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(frame["text"]):
        rows.append(row)
        parts.append((text or "").encode())
        size += len(parts[-1])
        if size >= CHUNK_BYTES or row + 1 == len(frame):
            yield np.array(rows), b"\n".join(parts), np.array([p.count(b"\n") + 1 for p in parts])
            rows, parts, size = [], [], 0


def _lists(rows: list) -> pd.Series:
    """A column of arrays, also where there are none."""
    return pd.Series(rows, dtype=object)


def _cut(values: np.ndarray, starts: np.ndarray) -> pd.Series:
    """A column of the pieces of ``values`` that begin at ``starts``."""
    return _lists(np.split(values.view(np.int64), starts[1:]) if len(starts) else [])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal neighbours."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return first, np.diff(np.append(first, len(values)))


def line_classes(words: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of every line that has a word, a hash of its words in order, and whether it has a shingle."""
    first, length = _runs(line)
    if not len(first):
        return line, words, length > 0
    place = np.arange(len(line)) - np.repeat(first, length)
    classes = _mix(np.add.reduceat(words * _powers(length.max())[place], first))
    return line[first], classes, length >= SHINGLE_WORDS


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that has a word, and last the word counts of the task."""
    total, none = np.zeros(WORD_BUCKETS, np.int64), None
    for batch in batches:
        key, none = batch["key"], batch["key"].take(pa.array([None], pa.int32()))
        for rows, data, counts in _chunks(pd.DataFrame({"text": batch["text"].to_pylist()})):
            words, at = words_of(data)
            total += np.bincount((words >> np.uint64(48)).astype(np.int64), minlength=WORD_BUCKETS)
            line, classes, _ = line_classes(words, at)
            place = line - np.repeat(np.cumsum(counts) - counts, counts)[line]
            yield pa.RecordBatch.from_pydict({
                "key": key.take(pa.array(np.repeat(rows, counts)[line])), "line": pa.array(place, pa.int32()),
                "class": pa.array(classes.view(np.int64)), "counts": pa.nulls(len(line), pa.list_(pa.int64()))})
    if none is not None:
        yield pa.RecordBatch.from_pydict({"key": none, "line": pa.array([-1], pa.int32()), "class": pa.nulls(1, pa.int64()),
                                          "counts": pa.array([total], pa.list_(pa.int64()))})


def line_tokens(data: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token sets of all lines of some text that have a shingle.

    Returns ``(class, start, token)``: the hash of each line's words, where its
    tokens start, and all tokens.  A token has its rarity in its upper bits, so
    tokens in ascending order are the rarest first.
    """
    words, line = words_of(data)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    whole = np.flatnonzero(line[:n] == line[SHINGLE_WORDS - 1:])
    if not len(whole):
        return words[:0], whole, words[:0]
    _, classes, long = line_classes(words, line)
    token, rare = np.zeros(len(whole), np.uint64), np.full(len(whole), 63, np.uint64)
    for k in range(SHINGLE_WORDS):
        part = words[whole + k]
        token = _mix(token * _ODD + part)
        rare = np.minimum(rare, rarity[(part >> np.uint64(48)).astype(np.int64)])
    token = (rare << np.uint64(57)) | (token >> np.uint64(7))
    line = line[whole]
    # Sorts of 16-bit numbers that keep the order of equal ones take one pass.
    order = np.argsort(token)
    order = order[np.argsort(line[order].astype(np.uint16 if line[-1] < 1 << 16 else np.int64), kind="stable")]
    token, line_of = token[order], line[order]
    new = np.concatenate([[True], (token[1:] != token[:-1]) | (line_of[1:] != line_of[:-1])])
    return classes[long], _runs(line_of[new])[0], token[new]


def _prefix(size):
    """How many of a set's rarest tokens must hold one that a similar set has too."""
    return size - -(-size * SIMILAR[0] // SIMILAR[1]) + 1


def _pairs(token: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (token, class) in order, which of them come first for their token, and which tokens have several."""
    order = np.argsort(token)
    token, classes = token[order], classes[order]
    # Most tokens come once, so only the others are ordered by class.
    _, length = _runs(token)
    several = np.flatnonzero(np.repeat(length > 1, length))
    classes[several] = classes[several][np.lexsort((classes[several], token[several]))]
    new = np.concatenate([[True], (token[1:] != token[:-1]) | (classes[1:] != classes[:-1])])[:len(token)]
    token, classes = token[new], classes[new]
    first, length = _runs(token)
    leads = np.zeros(len(token), bool)
    leads[first] = True
    return token, classes, leads, np.repeat(length > 1, length)


def _packed(token: np.ndarray, classes: np.ndarray, by: np.ndarray, groups: int, met: bool) -> pd.DataFrame:
    """One row for each group that the hashes ``by`` name, with its tokens and classes as arrays."""
    group = (_mix(by) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    first, _ = _runs(group[order])
    cut = lambda values: _cut(values[order], first)
    return pd.DataFrame({"group": group[order][first], "met": met, "tokens": cut(token), "classes": cut(classes)})


def _deal(rarity: np.ndarray, groups: int):
    """Deal the prefixes of all token sets to groups by token.

    A token that several lines of a task have is known to be shared: these
    lines are dealt by class as ``met``, and only one of them goes to the
    token's group.  So a token of a third of all lines sends one entry a task.
    """
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def packed():
            token, classes, leads, shared = _pairs(*map(np.concatenate, zip(*held)))
            yield _packed(token[leads], classes[leads], token[leads], groups, False)
            yield _packed(token[shared], classes[shared], classes[shared], groups, True)

        for frame in frames:
            for _, data, _ in _chunks(frame):
                classes, start, token = line_tokens(data, rarity)
                length = np.diff(np.append(start, len(token)))
                take = _prefix(length)
                place = np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
                held.append((token[np.repeat(start, take) + place], np.repeat(classes, take)))
                size += len(place)
                if size >= DEALT_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if size:
            yield from packed()
    return deal


def _shared_tokens(frame: pd.DataFrame) -> pd.DataFrame:
    """The (token, class) of a group whose token several classes have."""
    empty = np.zeros(0, np.int64)
    joined = lambda rows, name: np.concatenate([empty, *rows[name]]).astype(np.int64)
    dealt, met = frame[~frame["met"]], frame[frame["met"]]
    token, classes, _, shared = _pairs(joined(dealt, "tokens"), joined(dealt, "classes"))
    return pd.DataFrame({"token": np.concatenate([token[shared], joined(met, "tokens")]),
                         "class": np.concatenate([classes[shared], joined(met, "classes")])})


def _wanted_sets(rarity: np.ndarray):
    """Token sets, in full, of the ``wanted`` lines of each text."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = [(text or "").split("\n") for text in frame["text"]]
            cut = ["\n".join(own[i] for i in wanted if i < len(own)) for own, wanted in zip(lines, frame["wanted"])]
            for _, data, _ in _chunks(pd.DataFrame({"text": cut})):
                classes, start, token = line_tokens(data, rarity)
                yield pd.DataFrame({"class": classes.view(np.int64), "tokens": _cut(token, start)})
    return read


def _matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The classes ``x`` of ``pairs`` (x, y) whose token set is similar enough to that of a ``y``, and one such ``y``."""
    a = sets.select(F.col("class").alias("x"), F.col("tokens").alias("a"))
    b = sets.select(F.col("class").alias("y"), F.col("tokens").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - shared
    return pairs.join(b, "y").join(a, "x").filter(shared * SIMILAR[1] >= union * SIMILAR[0]).groupBy(
        F.col("x").alias("class")).agg(F.min("y").alias("match"))


def _fits(m, i, size, place):
    """Whether sets of these sizes that share a token at these places can be similar enough."""
    n, d = SIMILAR
    return (size * d >= m * n) & (m * d >= size * n) & (F.least(m - i, size - place) * (n + d) >= (m + size) * n)


def document_key(text: str = "text") -> Column:
    """What tells documents apart: the id and a hash of the text."""
    return F.struct("doc_id", F.xxhash64(text).alias("text_hash"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``(key, lines, matches)``: the numbers, from 0, of lines that match an earlier one.

    ``matches`` has for each of these lines the class of one earlier line that
    it matches: a hash of that line's words, which is its own if they are equal.
    ``key`` is that of ``document_key``, so different texts are different
    documents also where they share an id or have none; rows equal in both are
    one document, and keep its lines each.  Lines are ordered by document id,
    NULL first, then by text hash and place in the text.  Lines of
    fewer than five words have no token and match only equal ones.  Blank lines
    part paragraphs and are never listed, nor are documents without a repeated
    line.  NULL and empty texts have no lines; texts are read
    whole; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "line-dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(document_key().alias("key"), "text")
    key = docs.schema["key"].dataType.simpleString()
    read = stored(docs.mapInArrow(_read_lines, f"key {key}, line int, class long, counts array<long>"), "lines")
    lines = read.filter("class IS NOT NULL").select("key", "line", "class")
    firsts = stored(lines.groupBy("class").agg(
        F.min(F.struct("key", "line")).alias("first"), F.count("*").alias("lines")), "firsts")

    counts = read.filter("class IS NULL").select(F.posexplode("counts").alias("bucket", "n"))
    counts = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"]
    rarity = np.log2(1 + counts.reindex(range(WORD_BUCKETS), fill_value=0).to_numpy()).astype(np.uint64)
    # A fifth of a line's tokens are dealt, and it has hardly more tokens than words.
    groups = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // 5 // GROUP_TOKENS)
    dealt = docs.select("text").mapInPandas(
        _deal(rarity, groups), "group long, met boolean, tokens array<long>, classes array<long>")
    met = dealt.groupBy("group").applyInPandas(_shared_tokens, "token long, class long")
    met = stored(met.join(firsts.drop("lines"), "class"), "met")

    wanted = met.select("first.*").distinct().groupBy("key").agg(F.collect_list("line").alias("wanted"))
    sets = stored(docs.join(wanted, "key").select("text", "wanted").mapInPandas(
        _wanted_sets(rarity), "class long, tokens array<long>"), "sets")

    # Lengths, and the places of the shared tokens, rule out most pairs.
    size = F.size("tokens")
    prefixes = sets.select("class", size.alias("size"), F.slice(
        "tokens", F.lit(1), (size - F.ceil(size * SIMILAR[0] / SIMILAR[1]) + 1).cast("int")).alias("prefix"))
    placed = stored(met.join(prefixes, "class").select(
        "token", "class", "first", "size", (F.array_position("prefix", F.col("token")) - 1).alias("place")), "placed")
    heads = placed.groupBy("token").agg(F.min(F.struct("first", "class", "size", "place")).alias("head"))
    to_head = stored(placed.join(heads, "token").filter(
        (F.col("class") != F.col("head.class"))
        & _fits(F.col("head.size"), F.col("head.place"), F.col("size"), F.col("place"))).select(
        F.col("class").alias("x"), F.col("head.class").alias("y")).distinct(), "to-head")
    settled = stored(_matches(to_head, sets), "settled")

    left = placed.join(settled, "class", "left_anti").select(
        "token", F.col("class").alias("x"), F.col("size").alias("m"), F.col("place").alias("i"), F.col("first").alias("at"))
    others = left.join(placed, "token").filter(
        (F.col("first") < F.col("at")) & _fits(F.col("m"), F.col("i"), F.col("size"), F.col("place"))).select(
        "x", F.col("class").alias("y")).distinct()
    settled = settled.unionByName(_matches(others.join(to_head, ["x", "y"], "left_anti"), sets))

    # Stored first, so that the join can split a class that very many lines are in.
    known = stored(firsts.join(settled, "class", "left").filter("lines > 1 OR match IS NOT NULL").drop("lines"), "known")
    later = F.struct("key", "line") != F.col("first")
    again = lines.join(known, "class").select(
        "key", "line", F.when(later, F.col("class")).otherwise(F.col("match")).alias("match"))
    found = again.filter("match IS NOT NULL").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("line", "match"))).alias("found"))
    return found.select("key", F.col("found.line").alias("lines"), F.col("found.match").alias("matches"))


def without_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every repeated line cut from its text, and all columns as they came.

    Documents without a repeated line keep their text to the letter; a document
    that loses all of its lines stays, with an empty text.
    """
    found = repeated_lines(docs.select("doc_id", F.col(text).alias("text"))).select("key", F.col("lines").alias("cut"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), document_key(text).alias("key"))
    joined = packed.join(found, "key", "left")
    kept = F.array_join(F.filter(F.split(F.col("row")[text], "\n"), lambda _, i: ~F.array_contains("cut", i)), "\n")
    value = lambda c: F.when(F.col("cut").isNull(), F.col("row")[c]).otherwise(kept) if c == text else F.col("row")[c]
    return joined.select(*[value(c).alias(c) for c in docs.columns])


def lines_by_document(docs: DataFrame) -> DataFrame:
    """``repeated_lines`` by ``doc_id``, with their number, and a row also for each document that has none."""
    listed = lambda name: F.coalesce(name, F.array()).alias(name)
    every = docs.select(document_key().alias("key")).distinct().join(repeated_lines(docs), "key", "left")
    return every.select("key.doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_repeated"),
                        listed("lines"), listed("matches"))


def document_repeats(spark, sf_dir: str) -> DataFrame:
    """List the repeated lines of every document, and what each of them matches."""
    return lines_by_document(spark.read.parquet(f"{sf_dir}/documents.parquet"))
