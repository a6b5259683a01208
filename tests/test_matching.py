"""Accounts of one person are found by names, phone and address; all people are made up for the test."""

from __future__ import annotations

import random

from gyre.operators.matching import FIELDS, matched_people

SCHEMA = ", ".join(f"{c} string" for c in ["record_id", *FIELDS])


def test_planted_copies_are_found_and_strangers_left_alone(spark):
    rng = random.Random(3)
    firsts, lasts = ([f"{a}{b}" for a in x for b in ("ra", "lo", "mi", "ten", "sa", "vu", "kel")] for x in (["An", "Be", "Cor", "Du", "El", "Fi"], ["Gar", "Hol", "Iv", "Jo", "Kri", "Lum", "Mo"]))
    rows = [(f"{i:05}", rng.choice(firsts), rng.choice(lasts), f"{rng.randrange(1, 9999)} {rng.choice(lasts)} street", f"{rng.randrange(300):03}", rng.choice("abcdefgh"), str(rng.randrange(10**9)))
            for i in range(3000)]
    copies = []
    for i, first, last, address, code, city, phone in rows[::6]:
        fields = rng.choice([(first[:-1], last, address[:-1], None, city, None), (first, last, None, code, city, None), (first, last, address, code, city, phone)])
        copies.append((f"{i}:copy", *fields))
    # A family shares all but the first name.
    family = [(f"f{i}", first, "holvu", "7 long street", "123", "a", "5550100") for i, first in enumerate(["ada", "bob", "cyd"])]
    found = {(r.record_id, r.match_id) for r in matched_people(spark.createDataFrame(rows + copies + family, SCHEMA)).collect()}
    planted = {(x[0].split(":")[0], x[0]) for x in copies}
    assert len(found & planted) >= 0.95 * len(planted) and len(found & planted) >= 0.95 * len(found)
    assert not any(a.startswith("f") and b.startswith("f") for a, b in found)


def test_no_records_and_no_candidates(spark):
    assert matched_people(spark.createDataFrame([], SCHEMA)).count() == 0
    assert matched_people(spark.createDataFrame([("1", "a", None, None, None, None, None), ("2", "a", None, None, None, None, None)], SCHEMA)).count() == 0
