"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so the verdict is a
single pass inside the scan, with no shuffle and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.text import WHITE_SPACE, WORD, bound

SYMBOLS = "#*$%&|<>"

# Frequent function words of the supported languages, lower case.
STOP_WORDS = {
    "en": "the of and to in a is that for it was on with as by at be this are or from",
    "de": "der die und in das den von zu mit ist im nicht auf ein eine als auch es an für sich",
    "fr": "de la le et les des en un une du dans que est pour qui par sur au avec pas ce",
    "es": "de la que el en y a los del se las por un para con no una su al lo es",
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; an open end is None."""

    measure: str
    low: float | None = None
    high: float | None = None

    def passed(self, measures: Column) -> Column:
        value, checks = measures[self.measure], F.lit(True)
        if self.low is not None:
            checks = checks & (value >= self.low)
        if self.high is not None:
            checks = checks & (value <= self.high)
        return checks


# Texts that fail one of these are too short or say the same words over and over.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_share", high=0.5))

RULES = (
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbol_share", high=0.3),
    Rule("stop_word_share", low=0.05),
    Rule("dup_line_share", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hash.  Most texts repeat none, which one
    sort of the hashes shows; only the others look up where repeats lie.
    """
    def positions(hashes: Column) -> Column:
        tagged = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(tagged, lambda s: F.array_sort(F.transform(F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
            lambda x: x["i"])))

    def covered(hashes: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(positions(hashes), start, lambda acc, i: F.struct(
            (acc["words"] + F.least(F.lit(3), i - acc["last"])).alias("words"), i.alias("last")),
            lambda acc: acc["words"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    found = bound(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < 3, 0).otherwise(found).cast("bigint")


def text_measures(text: Column) -> Column:
    """The counts and shares that the rules test, as a struct; a NULL text counts as empty.

    Words and lines are bound to a name inside the expression, so they are
    computed once wherever the optimizer moves it.
    """
    stop = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                     F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))

    def counts(p: Column) -> Column:
        found = {
            "n_words": F.size(p["words"]),
            "word_chars": F.length(F.translate(p["text"], WHITE_SPACE, "")),
            "n_symbols": F.length(p["text"]) - F.length(F.translate(p["text"], SYMBOLS, "")),
            "n_lines": F.size(p["lines"]),
            "n_dup_lines": F.size(p["lines"]) - F.size(F.array_distinct(p["lines"])),
            "n_repeat_words": _repeated_words(p["words"]),
            "n_stop_words": F.size(F.filter(p["words"], lambda w: w.isin(stop))),
        }
        return F.struct(*[value.cast("bigint").alias(name) for name, value in found.items()])

    def shares(c: Column) -> Column:
        share = lambda part, whole: F.when(c[whole] > 0, c[part] / c[whole]).otherwise(0.0)
        return F.struct(
            *[c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            share("word_chars", "n_words").alias("mean_word_chars"),
            share("n_symbols", "n_words").alias("symbol_share"),
            share("n_stop_words", "n_words").alias("stop_word_share"),
            share("n_dup_lines", "n_lines").alias("dup_line_share"),
            share("n_repeat_words", "n_words").alias("repeat_share"))

    return bound(bound(parts, counts), shares)


def _all(rules: tuple[Rule, ...], measures: Column) -> Column:
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & rule.passed(measures)
    return verdict


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                  base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return one row per row of ``docs``: its id, measures, ``base_failed`` and ``kept``.

    A document is kept when it passes every base rule and every further rule.
    NULL, empty and blank texts have no words and fail the base rules; a text
    of any length is read whole; repeated rows get equal verdicts; an empty
    table gives an empty result.  Other columns are not read, so their names
    can't clash.
    """
    measured = docs.select(F.col(id_column), text_measures(F.col(text)).alias("m"))
    passed = _all(base, F.col("m"))
    return measured.select(id_column, "m.*", (~passed).alias("base_failed"), (passed & _all(rules, F.col("m"))).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, as they came."""
    return docs.filter(bound(text_measures(F.col(text)), lambda m: _all(BASE_RULES + RULES, m)))


def quality_verdicts(spark, sf_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    judged = judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    return judged.select(*first, "mean_word_chars", "symbol_share", "stop_word_share", "dup_line_share")
