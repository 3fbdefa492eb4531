"""Pages, tokens and vectors: exact round trips and brute-force results, on rows made up here."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestack.llm import bpe, url_rules, vectors, warc
from carestack.session import work_folder

FILE = bpe.default_tokenizer()


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as file:
        return bpe.PairIndexEncoder(file.read())


def test_encoding_equals_the_tokenizers_library(encoder):
    rng = random.Random(4)
    letters = "abcdeéßñ ' \n\t\r\u2003\u0085 0129½.,!—😀中\x00\x1c"
    texts = ["", " ", "aaaaaaaaa" * 50, "<|endoftext|>x<|endoftext|>", " <|endoftext|", "it's we'll I'D", "x" * 30_000,
             " " * 999, "a  b \n c", *["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(400)]]
    library = Tokenizer.from_file(FILE)
    want = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, encoder.encode(texts), want):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text[:80])
        assert encoder.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    once = encoder.encode(["one two three four five six seven"])
    assert encoder.encode(["one two three four five six seven"]) == once


def test_round_trip_on_spark(spark):
    rows = [(1, "naïve text\r\n twice"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    both = bpe.decode_ids(bpe.encode_texts(df, FILE), FILE).collect()
    assert [(r.doc_id, r.decoded) for r in both] == [(i, t or "") for i, t in rows]


URLS = {
    "https://WWW.Example.COM/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://blog.example.com/de/": ("blog.example.com", "/de/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://a.net/es/#://b": ("a.net", "/es/", "net/es/", "block"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://a.org?/net/es/": ("a.org", "", None, "allow"),
    "no scheme.com/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_curated_rules(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate([*URLS, None])], "id long, url string")
    none = url_rules.mine_rules(spark.createDataFrame([], "tokens array<string>, verdict string"))
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, none).collect()}
    assert found == dict(enumerate([*URLS.values(), URLS[None]]))


def test_mined_rules_decide_where_no_curated_rule_fits(spark):
    """A token pair that is blocked together, though neither token is on its own."""
    def kind(i):
        return [f"host:{'ab'[i % 2]}", f"path:{'xy'[i // 2 % 2]}"], "block" if i % 4 == 0 else "allow"
    labelled = spark.createDataFrame([kind(i) for i in range(400)], "tokens array<string>, verdict string")
    mined = url_rules.mine_rules(labelled, min_confidence=0.9)
    rules = {(tuple(map(tuple, r.needs)), r.verdict) for r in mined.collect()}
    assert ((("host:a",), ("path:x",)), "block") in rules and ((("host:a",),), "block") not in rules
    urls = ["http://a.test/x/1", "http://b.test/x/1", "http://a.test/y/", "http://a.test/x/2"]
    df = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    found = {r.id: r.verdict for r in url_rules.judge_urls(df, mined, ()).collect()}
    assert found == {0: "block", 1: "allow", 2: "allow", 3: "block"}


def test_mined_rules_equal_all_token_sets(spark):
    """Random URLs, some of whose tokens only occur together, against every token set."""
    rng = random.Random(5)
    tokens = [f"path:{c}" for c in "abcde"]
    rows = []
    for _ in range(300):
        own = {t for t in tokens if rng.random() < 0.5}
        own |= {"path:twin", "path:triplet"} if "path:a" in own else set()
        rows.append((sorted(own), rng.choice(["block", "block", "allow"] if "path:b" in own else ["allow", "block"])))
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 1, 0.6)

    rules = []
    for size in range(1, 8):
        for needs in itertools.combinations([*tokens, "path:twin", "path:triplet"], size):
            fits = [v for own, v in rows if set(needs) <= set(own)]
            for verdict in ("allow", "block"):
                n = fits.count(verdict)
                if n >= 0.05 * len(rows) and n >= 0.6 * len(fits):
                    rules.append((n / len(fits), set(needs)))
    paths = ["a/b", "twin/b/c", "triplet/d", "b/e", "c", "zz", "a/b/c/d/e/twin"]
    df = spark.createDataFrame([(p, f"http://-/{p}") for p in paths], "id string, url string")
    for r in url_rules.judge_urls(df, mined, ()).collect():
        own = {f"path:{w}" for w in r.id.split("/")}
        assert r.confidence == pytest.approx(max((c for c, needs in rules if needs <= own), default=None)), r.id


def test_a_long_path_that_urls_share_gives_one_rule(spark):
    words = "/".join(f"w{'x' * i}" for i in range(30))
    urls = spark.createDataFrame([(i, f"http://h.test/{words}/{i}") for i in range(40)], "id long, url string")
    tokens = url_rules.url_tokens(url_rules.url_host(F.col("url")), url_rules.url_path(F.col("url")))
    mined = url_rules.mine_rules(urls.select(tokens.alias("tokens"), F.lit("block").alias("verdict")))
    assert mined.select("needs").distinct().count() == 1
    assert {r.verdict for r in url_rules.judge_urls(urls, mined, ()).collect()} == {"block"}
    assert url_rules.judge_urls(urls.limit(0), mined).count() == 0


def test_archives_round_trip(spark):
    big, other = "<p>é</p>" * 200, "z" * 1000
    pages = [(1, "http://a/1", big), (5, "http://a/\r\n5", big), (3, None, big), (4, "u", None), (6, "u", ""),
             (7, "u", "same"), (8, "u", "same"), (9, "u", other), (10, "u", other), (11, "u", other[:-1]), (12, "u", other[:-1])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{work_folder(spark, 'warc-test')}"
    index = warc.write_archives(df, folder)
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    refers = {1: 5, 3: 5, 9: 10}
    for page, _, html in pages:
        r, payload = found[page], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        assert r.payload == (None if page in refers else payload)
    some = warc.read_records(index.filter("page_id in (4, 12)"), folder).collect()
    assert {r.page_id for r in some} == {4, 12}
    assert warc.write_archives(df.limit(0), f"{folder}-empty").count() == 0


def test_page_ids_stay_exact(spark):
    """Ids above those that a float can tell apart, missing ones, and one that two pages share."""
    big, body = 2**60 + 3, "x" * warc.MIN_SHARED_BYTES
    rows = [(big, body), (big - 1, body), (-5, body), (None, body), (None, "small"), (big + 2, "other"), (big + 2, body * 2)]
    df = spark.createDataFrame([(i, "http://a.b/", h) for i, h in rows], "page_id long, url string, html string").coalesce(1)
    folder = f"file://{work_folder(spark, 'warc-ids')}"
    found = warc.read_records(warc.write_archives(df, folder), folder).collect()
    key = lambda row: tuple((x is not None, x or 0) for x in row)
    assert sorted(((r.page_id, r.refers_to, r.payload_bytes) for r in found), key=key) == sorted([
        (big, None, 1000), (big - 1, big, 1000), (-5, big, 1000), (None, big, 1000), (None, None, 5), (big + 2, None, 5),
        (big + 2, None, 2000)], key=key)


def test_near_ranges_are_read_together():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 15 + warc.GAP_BYTES + 1, 5), ("b", 0, 7), ("b", 7, warc.READ_BYTES)]
    assert [(f, s, e, len(p)) for f, s, e, p in warc.joined_ranges(iter(places))] == [
        ("a", 0, 15, 2), ("a", 16 + warc.GAP_BYTES, 21 + warc.GAP_BYTES, 1), ("b", 0, 7, 1), ("b", 7, 7 + warc.READ_BYTES, 1)]


def test_vector_links_equal_all_pairs(spark):
    """Blocks of a few vectors, a dense group, exact copies and odd rows."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 24))
    near = centres[rng.integers(0, 40, 200)] + rng.normal(size=(200, 24)) * 0.1
    dense = centres[0] + rng.normal(size=(80, 24)) * 0.05
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(np.concatenate([centres, near, dense, dense[:20]]))]
    odd = [[0.0] * 24, None, [], [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [2.0], [5.0]]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    fit = [(i, np.array(v), label) for i, v, label in rows
           if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w, other in fit if i != j and label == other and len(v) == len(w)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for i, v, label in fit}
    found = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert len(found) == len(rows)
    for i, *_ in rows:
        group, new = {i}, {i}
        while new:
            new = {k for j in new for k in links.get(j, ())} - group
            group |= new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links.get(i, ())), min(group), min(group) == i), i


def test_small_blocks_find_the_same_links(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    both = np.concatenate([base, base + rng.normal(size=base.shape) * 0.05])
    classes = spark.createDataFrame([(i, v.tolist(), 0, 1) for i, v in enumerate(both)],
                                    "class_id long, embedding array<double>, label int, copies long")
    near = lambda size: sorted(tuple(r) for r in vectors.link_vectors(classes, block_size=size).groupBy("a").sum("near").collect())
    assert near(10) == near(4096)
    assert len(near(10)) == 120


