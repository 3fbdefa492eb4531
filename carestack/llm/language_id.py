"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads segments of a text byte by byte in both directions, gives
every position language probabilities, and a document gets their mean over all
of its positions.  It is trained with backpropagation through time on segments
of a bounded number of documents; whole texts are read when it is applied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# About this many documents of each language are learned from, in so many segments each.
DOCS_PER_LANGUAGE, SEGMENTS_PER_DOC = 400, 6
HIDDEN, SEGMENT = 8, 64
STEPS, BATCH, RATE = 220, 384, 0.02
PAD = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Gated recurrent cells in both directions and a softmax at every position."""

    def __init__(self, languages: list[str], seed: int = 0):
        self.languages = languages
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        # Index 0 reads forwards, 1 backwards; columns are update gate, reset gate, candidate.
        self.weights = {"input": draw(2, PAD + 1, 3 * HIDDEN), "state": draw(2, HIDDEN, 3 * HIDDEN),
                        "output": draw(2 * HIDDEN, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, segments: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States after each byte, as (position, segment, cell)."""
        table, recur = self.weights["input"][way], self.weights["state"][way]
        h = np.zeros((len(segments), HIDDEN), np.float32)
        states = np.empty((segments.shape[1], len(segments), HIDDEN), np.float32)
        for t in range(segments.shape[1])[:: 1 - 2 * way]:
            x, g = table[segments[:, t]], h @ recur
            gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN:] + r * g[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, n, g[:, 2 * HIDDEN:]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def _tag(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities from the joined states of both directions."""
        scores = states @ self.weights["output"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Sums of the position probabilities of each segment, without padding."""
        tags = self._tag(np.concatenate([self._read(segments, 0), self._read(segments, 1)], -1))
        return np.einsum("tsl,st->sl", tags, (segments != PAD).astype(np.float32))

    def gradients(self, segments: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
        steps: list[list] = [[], []]
        states = np.concatenate([self._read(segments, way, steps[way]) for way in (0, 1)], -1)
        tags = self._tag(states)
        real = (segments.T != PAD)[..., None] / max(1, (segments != PAD).sum())
        picked = tags[:, np.arange(len(language)), language]
        loss = float(-(np.log(picked + 1e-12) * real[..., 0]).sum())
        error = tags.copy()
        error[:, np.arange(len(language)), language] -= 1
        error = (error * real).astype(np.float32)
        flat = error.reshape(-1, error.shape[-1])
        out = {"output": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0),
               "input": np.zeros_like(self.weights["input"]), "state": np.zeros_like(self.weights["state"])}
        to_states = error @ self.weights["output"].T
        for way in (0, 1):
            recur = self.weights["state"][way]
            back = np.zeros((len(segments), HIDDEN), np.float32)
            inputs, read = [], []
            for t, before, z, r, n, g in reversed(steps[way]):
                back = back + to_states[t][:, way * HIDDEN:(way + 1) * HIDDEN]
                candidate = back * (1 - z) * (1 - n * n)
                update = back * (before - n) * z * (1 - z)
                reset = candidate * g * r * (1 - r)
                through = np.concatenate([update, reset, candidate * r], 1)
                out["state"][way] += before.T @ through
                inputs.append(np.concatenate([update, reset, candidate], 1))
                read.append(segments[:, t])
                back = back * z + through @ recur.T
            inputs, read = np.concatenate(inputs), np.concatenate(read)
            for k in range(3 * HIDDEN):
                out["input"][way][:, k] = np.bincount(read, inputs[:, k], PAD + 1)
        return loss, out

    def fit(self, segments: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 0) -> ByteTagger:
        """Train with Adam on batches that hold every language equally often."""
        rng = np.random.default_rng(seed)
        own = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        power = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(o, max(1, BATCH // len(own))) for o in own])
            _, gradient = self.gradients(segments[chosen], language[chosen])
            rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                power[k] = 0.99 * power[k] + 0.01 * g * g
                self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(power[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self


def text_segments(text: str) -> np.ndarray:
    """The bytes of a whole text in rows of ``SEGMENT``; the last row is padded."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int16)
    return np.pad(data, (0, -len(data) % SEGMENT), constant_values=PAD).reshape(-1, SEGMENT)


def learning_segments(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """``(lang, segment)`` rows from about ``docs_per_language`` documents of each language.

    Documents are drawn by the hash of their id, and segments evenly from the
    whole of a text.
    """
    known = docs.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return known.select("lang", F.lit(b"").alias("segment")).limit(0)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))])
    drawn = known.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 < shares[F.col("lang")])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for lang, text in frame.itertuples(index=False):
                segments = text_segments(text)
                for k in np.unique(np.linspace(0, len(segments) - 1, SEGMENTS_PER_DOC).astype(int)) if len(segments) else ():
                    rows.append((lang, segments[k].tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "segment"])

    return drawn.select("lang", "text").mapInPandas(cut, "lang string, segment binary")


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ByteTagger | None:
    """Train on ``(doc_id, text, lang)`` rows; None if none has both a text and a language."""
    rows = sorted(learning_segments(docs, docs_per_language).toPandas().itertuples(index=False, name=None))
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    segments = np.stack([np.frombuffer(s, np.int16) for _, s in rows])
    return ByteTagger(languages).fit(segments, np.array([languages.index(lang) for lang, _ in rows]))


def predict(model: ByteTagger, texts: pd.Series, together: int = 4096) -> np.ndarray:
    """Mean position probabilities of each text."""
    sums = np.zeros((len(texts), len(model.languages)))
    waiting, owners = [], []

    def flush() -> None:
        if waiting:
            segments, owner = np.concatenate(waiting), np.repeat([o for o, _ in owners], [n for _, n in owners])
            for at in range(0, len(segments), together):
                np.add.at(sums, owner[at:at + together], model.probabilities(segments[at:at + together]))
            waiting.clear()
            owners.clear()

    for row, text in enumerate(texts):
        segments = text_segments(text or "")
        waiting.append(segments)
        owners.append((row, len(segments)))
        if sum(n for _, n in owners) >= together:
            flush()
    flush()
    return sums / np.maximum(sums.sum(1, keepdims=True), 1e-12)


def identify_languages(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from their ``text`` alone.

    NULL texts and texts without a letter are ``und`` with score 0, as are all
    texts if there is no model.  Texts are read whole; repeated rows get equal
    results; existing columns of these names are replaced; an empty table stays empty.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def tag(texts: pd.Series) -> pd.DataFrame:
        shares = predict(model, texts)
        return pd.DataFrame({"lang": np.array(model.languages, object)[shares.argmax(1)], "score": shares.max(1)})

    found = F.pandas_udf(tag, "lang string, score double")(F.col("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    tagged = docs.select(F.struct(*docs.columns).alias("row"), lettered.alias("lettered"), found.alias("tagged"))
    return tagged.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")],
        F.when(F.col("lettered"), F.col("tagged.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.least(F.col("tagged.score"), F.lit(1.0))).otherwise(0.0).alias("score"))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
