"""Document operators against brute-force versions, on small rows made up here."""

import collections
import random
import re

import numpy as np
import pytest

from carestack.llm import language_id, line_dedup, mixing, pii, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=4000):
    """Made-up words in lines of up to forty."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 40]) for i in range(0, n, 40))


@pytest.fixture(scope="module")
def docs(spark):
    first = prose(1, 300)
    words = first.split(" ")
    texts = [first, first, " ".join(["other", *words[1:]]), " ".join([*words[:-1], "end"]), None, "", " \t\n ",
             "ONE two", "a b c a b c a b c", "long " + prose(2, 30_000), prose(3, 80) + "\n" + first.split("\n")[2],
             "x" * 70_000, "é ü ß " * 40, *[prose(100 + i, 120) for i in range(30)]]
    rows = [(i, t, "en", ("s1", "s2", None)[i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_quality_measures_equal_plain_counts(docs):
    judged = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in texts_of(docs).items():
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
        assert r.n_symbols == sum(c in quality.SYMBOLS for c in text)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_keeps_prose_and_drops_junk(spark):
    good = "the cat of the house is in the garden and it was a good day for all of them. " * 1
    good = " ".join(f"{w}{i}" if i % 4 else "the" for i, w in enumerate((good * 6).split()))
    junk = " | ".join(f"cell{i}" for i in range(80))
    df = spark.createDataFrame([(1, good, "a"), (2, junk, "b"), (3, None, "c")], "doc_id long, text string, words string")
    kept = quality.keep_good(df).collect()
    assert [(r.doc_id, r.text, r.words) for r in kept] == [(1, good, "a")]


def components(prints, bits):
    """Smallest id reachable over all pairs of close fingerprints."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in prints:
        for j in prints:
            if bin(prints[i] ^ prints[j]).count("1") <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_simhash_groups_equal_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert len(found) == docs.count()
    assert prints[4] == prints[5] == prints[6] == 0
    want = components(prints, simhash.MAX_BITS)
    assert {r.doc_id: r.component_id for r in found} == want
    assert want[1] == 0


def test_fingerprint_by_definition():
    import xxhash

    text = "A b  c\tb C a É"
    words = "a b c b c a É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum((sum(h >> b & 1 for h in hashes) * 2 > 5) << b for b in range(64))
    assert simhash.fingerprint(text) % (1 << 64) == want


def test_small_shards_miss_no_near_fingerprint(spark):
    """Many shards and blocks, with one dense cluster, connect what all pairs connect."""
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 1 << 63, 300)]
    flip = lambda x, n: x ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False))
    close = [flip(x, 1 + k % 4) for k, x in enumerate(base[:150])]
    cluster = [flip(base[0], 2) for _ in range(200)]
    prints = {k: v for k, v in enumerate(dict.fromkeys([*base, *close, *cluster]))}
    df = spark.createDataFrame([(v,) for v in prints.values()], "fp long")
    links = simhash.link_fingerprints(df, 3, shard_size=40).collect()
    number = {v: k for k, v in prints.items()}
    want, root = components(prints, 3), {i: i for i in prints}
    for r in links:
        assert bin(r.a ^ r.b).count("1") <= 3 or want[number[r.a]] == want[number[r.b]]

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for r in links:
        a, b = sorted((find(number[r.a]), find(number[r.b])))
        root[b] = a
    assert {i: find(i) for i in prints} == want


def test_one_document_of_each_group_stays(docs):
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_texts_that_share_an_id_or_have_none_stay(spark):
    a, b, c, d = (prose(60 + i, 80) for i in range(4))
    rows = [(None, a), (None, b), (None, a), (7, c), (7, d), (8, c), (None, d)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == sorted([(0, a), (0, b), (7, c), (7, d)])


def repeats_by_brute_force(texts):
    seen, found = [], collections.defaultdict(list)
    for i in sorted(texts):
        for n, line in enumerate(texts[i].split("\n")):
            words = WORDS.findall(line)
            # A line without a shingle is one token, so that only equal lines match it.
            tokens = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)}
            if not words:
                continue
            if any(5 * len(tokens & other) >= 4 * len(tokens | other) for other in seen):
                found[i].append(n)
            seen.append(tokens)
    return dict(found)


def test_repeated_lines_equal_brute_force(spark, docs):
    texts = texts_of(docs)
    del texts[9]
    line = prose(7, 40)
    variants = [" ".join([*line.split()[:k], f"new{k}", *line.split()[k + 1:]]) for k in range(40)]
    texts |= {100 + k: f"{v}\nshort line" for k, v in enumerate(variants)}
    texts |= {200: "one\n\n \none two three four\none two\n\none", 201: "one  two three four\ntwo one\none two three four five"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = repeats_by_brute_force(texts)
    assert {r.key.doc_id: r.lines for r in line_dedup.repeated_lines(df).collect()} == want
    cut = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(df).collect()}
    assert cut == {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in want.get(i, ())) for i, t in texts.items()}


def test_every_document_has_a_row_and_every_repeat_a_match(spark):
    line = prose(8, 40)
    near, other = f"{line} end", prose(9, 40)
    rows = [(1, f"{line}\nshort"), (2, f"{other}\n{near}"), (3, f"{near}\n{other}\nshort"), (4, None), (None, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = {t: int(line_dedup.line_classes(*line_dedup.words_of(t.encode()))[1].view(np.int64)[0])
              for t in (line, near, other, "short")}
    found = {r.doc_id: (r.n_repeated, r.lines, r.matches) for r in line_dedup.lines_by_document(df).collect()}
    assert found == {1: (0, [], []), 2: (1, [1], [hashes[line]]), 4: (0, [], []), None: (0, [], []),
                     3: (3, [0, 1, 2], [hashes[near], hashes[other], hashes["short"]])}


def test_texts_without_an_id_of_their_own_keep_their_lines(spark):
    """Ids that are shared, missing or too large for a float, and a row that comes twice."""
    big = 2**60 + 3
    shared, near = prose(11, 30), prose(12, 30)
    texts = [(7, f"alone {i}\n{shared}\nonly in {i}") for i in range(3)] + [(None, f"{shared}\nnobody {i}") for i in range(3)]
    texts += [(None, f"{near} one"), (big, f"{near} two\nbig"), (big + 1, "again"), (big + 1, "again")]
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, key string")
    kept = [(r.doc_id, r.text) for r in line_dedup.without_repeated_lines(df).collect()]
    assert len(kept) == len(texts)
    left = collections.Counter(line for _, text in kept for line in text.split("\n"))
    assert left == collections.Counter([*(f"alone {i}" for i in range(3)), *(f"only in {i}" for i in range(3)), shared,
                                        *(f"nobody {i}" for i in range(3)), f"{near} one", "big", "again", "again"])
    assert (big, "big") in kept


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, i % 50, ("b", "a", "c", None)[min(3, i % 10)] if i % 10 < 4 else "a") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string")
    mixed = mixing.mix_sources(df).collect()
    assert sorted((r.doc_id, r.copies) for r in mixed) == sorted((r.doc_id, r.copies) for r in mixing.mix_sources(df).collect())
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    weights, full, total = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * w / sum(weights[t] for t in weights if t not in full)
                for s, w in weights.items()}
        over = {s for s in want if s not in full and want[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in weights:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 50


def test_mixed_documents_keep_columns(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.row for r in mixed.collect()} == {"extra"}


# The addresses and numbers below are made up.
PERSONAL = [
    "mail a.b@mail1.example.com. or x@y@example.org now", "host 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (415) 555-7713 or +12", "", None,
    "7536784127813050 4845168114407329 1.2.3", "é 😀 a@b.c", "1" * 5000 + ".1.1.1", "a" * 50_000,
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for k, d in enumerate(digits[::-1]))
            fine = {"email": True, "ip": len(digits) < 20 and all(int(p) < 256 for p in m[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if fine[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


def test_base_spans_equal_plain_patterns():
    for text in PERSONAL[:-1]:
        assert [":".join(map(str, s)) for s in pii.base_spans(text or "")] == plain_spans(text or ""), text
    assert pii.base_spans(PERSONAL[-1]) == []


def test_overlaps_equal_a_comparison_of_all_spans():
    rng = random.Random(8)
    span = lambda: ("ip", start := rng.randrange(200), start + rng.randrange(1, 12))
    for _ in range(50):
        some, others = [span() for _ in range(rng.randrange(12))], [span() for _ in range(40)]
        covered = pii.Covered(some)
        assert [covered.meets(o) for o in others] == [any(s < o[2] and o[1] < e for _, s, e in some) for o in others]


def test_trees_add_spans_and_keep_base(spark):
    rng = random.Random(3)
    number = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    texts = [f"{prose(k, 30)} {number(16)} and +1 ({number(3)}) 555-{number(4)} u{k}@mail.example.com" for k in range(300)]
    df = spark.createDataFrame(list(enumerate([*texts, *PERSONAL])), "doc_id long, text string")
    model = pii.train(df)
    for r in pii.find_personal_data(df, model).collect():
        base = [(s.kind, s.start, s.end) for s in r.spans if s.base]
        assert base == pii.base_spans(r.text or "")
        for s in r.spans:
            assert s.base or not any(a < s.end and s.start < b for _, a, b in base)
    clean = spark.createDataFrame([(1, "On 2021-03-04 we sold 1,200 books, ISBN 978-3-16-148410-0.")], "doc_id long, text string")
    assert pii.find_personal_data(clean, model).first().spans == []
    assert pii.find_personal_data(clean.limit(0), model).count() == 0 and pii.train(clean.limit(0)) is None


def test_language_gradient_and_held_out_accuracy(spark):
    """The gradient equals finite differences, and unseen made-up texts are told apart."""
    tagger = language_id.ByteTagger(["a", "b"])
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    segments = np.random.default_rng(1).integers(0, 257, (3, 7))
    _, gradient = tagger.gradients(segments, np.array([0, 1, 1]))
    for name, at in (("state", (1, 2, 3)), ("state", (0, 5, 20)), ("input", (0, segments[0, 2], 4)), ("output", (3, 1))):
        losses = []
        for step in (1e-2, -2e-2):
            tagger.weights[name][at] += step
            losses.append(tagger.gradients(segments, np.array([0, 1, 1]))[0])
        tagger.weights[name][at] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(gradient[name][at], rel=0.05, abs=2e-5)

    syllables = {"xx": ["ka", "to", "mi", "ru", "no"], "yy": ["sch", "ung", "ver", "heit", "ö"]}
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    odd = [(900, None, "xx"), (901, "", "yy"), (902, "12 34 !", None)]
    df = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    model = language_id.train(df.filter("doc_id < 120"))
    found = {r.doc_id: r for r in language_id.identify_languages(df, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[120:]) >= 78
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert language_id.train(df.filter("doc_id = 902")) is None


@pytest.mark.parametrize("job", [quality.judge_quality, quality.keep_good, simhash.near_duplicates, simhash.one_per_group,
                                 line_dedup.repeated_lines, line_dedup.without_repeated_lines, mixing.mixed_documents])
def test_empty_table(docs, job):
    assert job(docs.limit(0)).count() == 0


