"""Personal data: strict patterns first, then boosted trees over loose candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual form.  Generators of high recall then propose
overlapping spans in other forms.  Boosted trees score each by its format and
context, and those above a calibrated threshold are added.  The trees learn from
the corpus itself: what the strict patterns accept, also rewritten in other
forms, stands against what looks alike but fails their checks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Loose forms: a masked or spaced at sign, and digits in groups.
MASKED_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\s?(?:@|[(\[]at[)\]])\s?[\w-]{1,63}"
                          r"(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]{1,63})+")
NUMBER = re.compile(r"(?<![\w.+(-])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){8,18}(?![\w-])")

# Documents with a digit or an at sign that the trees learn from.
TRAINING_DOCS = 3000
# Characters before a span that count as its context, and spans that are scored at once.
CONTEXT_SIZE, SCORED_SPANS = 30, 1 << 14
MIN_PRECISION = 0.995
CONTEXT = {
    "email": re.compile(r"e-?mail|mail|contact|write|@", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|fon", re.I),
}
# Ordinary numbers of everyday text, made up, that must not pass for personal data.
ORDINARY = ("2019-03-14 10:22", "12/05/2021 - 13/05/2021", "1998-2004", "1.234.567.890", "100 000 000",
            "978-3-16-148410-0", "10.1000/182.55.12", "1024 2048 4096", "3.14159265358979", "0.12345678 0.9876")

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost first within a kind, without overlaps inside a kind."""
    spans = list(_emails(text)) if "@" in text else []
    if not any(d in text for d in "0123456789"):
        return spans
    octet = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(map(octet, m[0].split(".")))]
    spans += [("card", *m.span()) for m in CARD.finditer(text)
              if 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[Span]:
    """Loose proposals; a number is proposed as each kind that its length allows."""
    found = []
    if "@" in text or "at)" in text or "at]" in text:
        found += [("email", *m.span()) for m in MASKED_EMAIL.finditer(text)]
    for m in NUMBER.finditer(text):
        size = len(_digits(m[0]))
        found += [("card", *m.span())] * (12 <= size <= 19) + [("phone", *m.span())] * (9 <= size <= 15)
        found += [("ip", *m.span())] * (m[0].count(".") == 3)
    return found


def features(kind: str, found: str, before: str) -> list[float]:
    """Format of a candidate and the text before it, as numbers."""
    digits = _digits(found)
    groups = re.findall("[0-9]+", found)
    return [KINDS.index(kind), len(digits), len(groups), max(map(len, groups), default=0), len(groups[0]) if groups else 0,
            found.count("("), found.count("."), found.count("/"), found.count("-"), found.count(" "),
            found.startswith("+"), "@" in found, passes_luhn(digits) if digits else 0,
            int(digits[0]) if digits else -1, len(found), bool(CONTEXT[kind].search(before)),
            len(groups) == 4 and all(int(g) < 256 for g in groups), found[-1:].isalpha()]


def _before(text: str, start: int) -> str:
    return text[max(0, start - CONTEXT_SIZE):start]


class Covered:
    """Stretches of a text, to ask whether a span overlaps one of them."""

    def __init__(self, spans: list[Span] = ()):
        self.stretches: list[tuple[int, int]] = []
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if self.stretches and start < self.stretches[-1][1]:
                start, end = self.stretches[-1][0], max(end, self.stretches.pop()[1])
            self.stretches.append((start, end))

    def meets(self, span: Span) -> bool:
        at = bisect_left(self.stretches, (span[2],))
        return at > 0 and self.stretches[at - 1][1] > span[1]

    def add(self, span: Span) -> None:
        """Add a span that overlaps none so far."""
        insort(self.stretches, span[1:])


def rewritten(found: str, kind: str) -> list[str]:
    """Other forms in which people write the same thing."""
    if kind == "email":
        return [found.replace("@", mark) for mark in (" (at) ", "[at]", " @ ")]
    if kind == "phone":
        bare = found.lstrip("+")
        return [bare, re.sub(r"[ ().-]+", "-", bare).strip("-"), re.sub(r"[ ().-]+", "/", bare).strip("/")]
    if kind == "card":
        digits = _digits(found)
        return [mark.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for mark in (".", "/", " ")]
    return [found]


def examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """Learning rows from one text: accepted spans and their other forms against what fails the checks."""
    base = base_spans(text)
    covered, of_kind = Covered(base), {kind: Covered([s for s in base if s[0] == kind]) for kind in KINDS}
    loose = candidates(text)
    for (kind, start, end), right in [*((s, True) for s in base), *((s, False) for s in loose if not covered.meets(s))]:
        for form in {text[start:end], *rewritten(text[start:end], kind)}:
            yield features(kind, form, _before(text, start)), right
    for kind, start, end in loose:
        if covered.meets((kind, start, end)) and not of_kind[kind].meets((kind, start, end)):
            yield features(kind, text[start:end], _before(text, start)), False


class SpanModel:
    """Boosted trees with a threshold for each kind of personal data."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        extra = np.array([features(kind, number, "x ") for number in ORDINARY for kind in KINDS[1:]], float)
        # Equal rows stay together, so that none is both learned and held out.
        held = np.unique(x, axis=0, return_inverse=True)[1].reshape(-1) % 3 == 0
        self.trees = BoostedTrees().fit(np.concatenate([x[~held], *[extra] * 5]),
                                        np.concatenate([y[~held], np.zeros(5 * len(extra))]))
        self.thresholds = np.full(len(KINDS), np.inf)
        chance, kind = self.trees.chances(np.concatenate([x[held], extra])), np.concatenate([x[held], extra])[:, 0]
        truth = np.concatenate([y[held], np.zeros(len(extra))])
        for k in range(len(KINDS)):
            order = np.argsort(-chance[kind == k], kind="stable")
            right = np.cumsum(truth[kind == k][order]) / np.arange(1, len(order) + 1)
            enough = np.flatnonzero((right >= MIN_PRECISION) & (truth[kind == k][order] > 0))
            if len(enough):
                # Half way between the last span to accept and the first to leave.
                ranked = np.append(chance[kind == k][order], 0)
                self.thresholds[k] = max(0.5, ranked[enough[-1]:enough[-1] + 2].mean())

    def accepted(self, text: str, spans: list[Span]) -> list[Span]:
        """The spans above the threshold of their kind; where they overlap, the most likely one."""
        scored = []
        for i in range(0, len(spans), SCORED_SPANS):
            part = spans[i:i + SCORED_SPANS]
            x = np.array([features(kind, text[start:end], _before(text, start)) for kind, start, end in part], float)
            chance = self.trees.chances(x)
            enough = np.flatnonzero(chance >= self.thresholds[x[:, 0].astype(int)])
            scored += [(-chance[j], i + j) for j in enough]
        taken, covered = [], Covered()
        for _, i in sorted(scored):
            if not covered.meets(spans[i]):
                covered.add(spans[i])
                taken.append(spans[i])
        return taken


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> SpanModel | None:
    """Learn from up to ``training_docs`` documents that hold a digit or an at sign, drawn by hash.
    Rows equal in id and text count once.

    None if they hold no accepted span or nothing that fails the checks.
    """
    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(x, y) for text in frame["text"] for x, y in examples(text)]
            yield pd.DataFrame(rows, columns=["x", "y"])

    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    drawn = keyed.filter(F.col("text").rlike("[0-9@]")).select("key").orderBy("key").limit(training_docs)
    texts = keyed.join(drawn.distinct(), "key", "left_semi").dropDuplicates(["key"])
    rows = texts.select("text").mapInPandas(learn, "x array<double>, y boolean").toPandas()
    if rows["y"].nunique() < 2:
        return None
    rows = rows.assign(key=rows["x"].map(tuple)).sort_values(["key", "y"])
    return SpanModel(np.stack(rows["x"]), rows["y"].to_numpy(float))


def find_personal_data(docs: DataFrame, model: SpanModel | None, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the personal data of each text as an array of ``(kind, start, end, base)``.

    Positions count code points; ``end`` is exclusive.  Spans are ordered by
    start, then kind.  All ``base`` spans stay; the model only adds spans that
    overlap none of them.  NULL and empty texts have none; texts are read whole;
    an empty table stays empty.
    """
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            base = base_spans(t) if t else []
            covered = Covered(base)
            loose = [c for c in (candidates(t) if t and model else []) if not covered.meets(c)]
            added = model.accepted(t, loose) if loose else []
            spans = [(*s, True) for s in base] + [(*s, False) for s in added]
            out.append([dict(zip(("kind", "start", "end", "base"), s))
                        for s in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))])
        return pd.Series(out, dtype=object)

    return docs.withColumn(into, F.pandas_udf(find, SPANS)(F.col(text)))


def document_spans(spark, sf_dir: str) -> DataFrame:
    """Find the personal data of every document; count and list it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs)).drop("text").withColumn(
        "base", F.filter("spans", lambda s: s["base"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
