"""Probable duplicates among people made up for this test."""

import random

from carestack.operators.linkage import TRAITS, probable_duplicates


def test_planted_variants_are_found(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(4, 8)))
    firsts, places, people = [name() for _ in range(40)], [name() for _ in range(60)], {}
    for i in range(900):
        people[f"p{i}"] = {"first": rng.choice(firsts), "last": name(), "birthdate": f"19{rng.randrange(40, 99)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}",
                           "gender": rng.choice("MF"), "middle": rng.choice([None, *firsts]), "maiden": None,
                           "race": rng.choice("abc"), "ethnicity": rng.choice("xy"), "birthplace": rng.choice(places),
                           "marital": rng.choice(["S", "M", None])}
    twins = {}
    for i in range(0, 900, 3):
        row, id_ = dict(people[f"p{i}"]), f"q{(i * 7) % 900}"
        kind = i % 4
        if kind == 0:
            row["first"] = row["first"][:1] + row["first"][2:]
        elif kind == 1:
            row["last"] = row["last"][:2] + "z" + row["last"][3:]
        elif kind == 2:
            row["first"], row["last"] = row["last"].upper(), f" {row['first']} "
        else:
            row["birthdate"] = str(int(row["birthdate"][:4]) + 1) + row["birthdate"][4:]
        twins[id_] = row
    planted = {tuple(sorted((f"p{i}", f"q{(i * 7) % 900}"))) for i in range(0, 900, 3)}
    columns = ["first", "last", "birthdate", *TRAITS]
    rows = [(i, *[r[c] for c in columns]) for i, r in (people | twins).items()] + [("n1",) + (None,) * 10, ("n2",) + (None,) * 10]
    df = spark.createDataFrame(rows + rows[:20], "id string, " + ", ".join(f"{c} string" for c in columns))
    found = {(r.id_a, r.id_b): r.match_probability for r in probable_duplicates(df).collect()}
    assert len(planted & found.keys()) >= 0.95 * len(planted)
    assert len(planted & found.keys()) >= 0.95 * len(found)
    assert all(0.5 <= p <= 1 for p in found.values())
    assert probable_duplicates(df.limit(0)).collect() == []
