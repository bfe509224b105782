"""Literal extraction, shapes, one-pass masking and the leak check."""

from __future__ import annotations

from collections import defaultdict

import brute
import pytest
from helpers import rows

from querylens.operators import masking
from querylens.tables import SCHEMAS, Landed

# Made-up plan lines for the test, with the literal forms plans contain.
LINES = [
    "a = 'bob' and b like '%x_y%' and c = 42",
    "name = 'O''Brien'",
    "name = 'O\\'Brien'",
    "x = ''",
    '"attached_condition": "(t.a = "bob")",',
    '"attached_condition": "(t.ts > "2022-07-20 08:09:04")"',
    '"attached": "(t.a = \\"bob\\")"',
    'Message: select 1 from t where a = "bob" and b = "eve"',
    '"table_name": "orders"',
    "bob appears bare, unlike bobby and a_bob",
]
QUOTED = [["bob", "%x_y%"], ["O''Brien"], ["O\\'Brien"], [], [], [], [], [], [], []]
CONDITION = [[], [], [], [], ["bob"], ["2022-07-20 08:09:04"], ["bob"], ["bob", "eve"], [], []]


def _plan(spark, lines, cid=1, name="EXPLAIN_1.txt"):
    return spark.createDataFrame([(cid, name, i + 1, line) for i, line in enumerate(lines)], SCHEMAS["plan_lines"])


def test_extraction_golden(spark):
    plan = _plan(spark, LINES)
    q, c = defaultdict(list), defaultdict(list)
    for r in rows(masking.quoted_literals(plan), ["line_no", "occurrence"]):
        q[r["line_no"]].append(r["value"])
    for r in rows(masking.condition_literals(plan), ["line_no", "occurrence"]):
        c[r["line_no"]].append(r["value"])
    assert [q[i + 1] for i in range(len(LINES))] == QUOTED
    assert [c[i + 1] for i in range(len(LINES))] == CONDITION
    assert [brute.quoted_literals(x) for x in LINES] == QUOTED
    assert [brute.condition_literals(x) for x in LINES] == CONDITION


def test_mask_is_one_pass_longest_first(spark):
    plan = _plan(spark, LINES + [""])
    masked = {r["line_no"]: r["line"] for r in rows(masking.mask_plan_literals(plan))}
    assert len(masked) == len(LINES)  # the final empty line is dropped
    assert masked[1] == "a = 'alpha' and b like '%alpha-unders%' and c = 42"
    assert masked[10] == "alpha appears bare, unlike bobby and a_bob"
    assert masked[6] == '"attached_condition": "(t.ts > "date")"'


def test_leak_check_reports_values_left_in_text(spark):
    # "alpha" is itself a literal, so it survives inside every shape; "alp" is a
    # shorter literal that is a prefix of it at one place.
    plan = _plan(spark, ["v = 'alpha'", "w = 'alp'", "z = 'bob'", "alphabet soup"])
    leaks = {(r["line_no"], r["value"]) for r in rows(masking.masking_leak_check(plan))}
    masked = {r["line_no"]: r["line"] for r in rows(masking.mask_plan_literals(plan))}
    dictionary = {v: brute.shape(v) for v in ("alpha", "alp", "bob")}
    expected = {(n, v) for n, line in masked.items() for v in brute.leaks(line, dictionary)}
    assert leaks == expected
    assert (1, "alpha") in leaks


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_masking_matches_brute_force(spark, data_dir, sample):
    plan = Landed(spark, f"{data_dir}/{sample}")["plan_lines"]
    raw = {(r.collection_id, r.file_name, r.line_no): r.line for r in plan.collect()}
    dictionary = defaultdict(dict)
    for (c, _, _), line in raw.items():
        for v in brute.quoted_literals(line) + brute.condition_literals(line):
            dictionary[c][v] = brute.shape(v)
    got_dict = {(r["collection_id"], r["value"]): r["shape"] for r in rows(masking.literal_dictionary(plan))}
    assert got_dict == {(c, v): s for c, d in dictionary.items() for v, s in d.items()}
    last = {}
    for (c, f, n), line in raw.items():
        if (c, f) not in last or n > last[(c, f)][0]:
            last[(c, f)] = (n, line)
    keep = {k: v for k, v in raw.items() if not (last[k[:2]][0] == k[2] and v == "")}
    got = {(r["collection_id"], r["file_name"], r["line_no"]): r["line"] for r in rows(masking.mask_plan_literals(plan))}
    assert set(got) == set(keep)
    for k, line in keep.items():
        assert got[k] == brute.mask(line, dictionary[k[0]]), k
    leaks = {tuple(r.values()) for r in rows(masking.masking_leak_check(plan))}
    expected = {(k[0], k[1], k[2], v) for k, line in got.items() for v in brute.leaks(line, dictionary[k[0]])}
    assert leaks == expected


def test_candidates_cover_punctuation_and_shared_anchors(spark):
    # Made-up plan lines for the test: values made only of punctuation have no
    # word run to anchor on, and several values share the same longest run.
    lines = ["a = '%' and b = '--' and c = 'SKU-1' and d = 'SKU-12' and e = 'x SKU-1'",
             "bare % and -- and SKU-1 and SKU-12 and SKU-123 and xSKU-1",
             "nothing to see"]
    plan = _plan(spark, lines)
    dictionary = {v: brute.shape(v) for line in lines for v in brute.quoted_literals(line)}
    got = {r["line_no"]: r["line"] for r in rows(masking.mask_plan_literals(plan))}
    assert got == {i + 1: brute.mask(line, dictionary) for i, line in enumerate(lines)}
    leaks = {(r["line_no"], r["value"]) for r in rows(masking.masking_leak_check(plan))}
    assert leaks == {(n, v) for n, line in got.items() for v in brute.leaks(line, dictionary)}


def test_lines_meet_only_values_whose_rarest_symbols_they_hold(spark):
    marks = "!#$%&*+,-./:;<=>?@^|~é漢😀"
    values = sorted({a + b + c + d for a in marks for b in marks[:9] for c in marks[:7] for d in marks[:3]})
    dictionary = spark.createDataFrame([(1, v, "alpha") for v in [*values, "é", "漢é"]], "collection_id bigint, value string, shape string")
    texts = [f"x = {values[7]} or {values[-1]}", "a 漢é b", "plain words", "", values[100]]
    lines = spark.createDataFrame([(1, "f", n, t) for n, t in enumerate(texts)], "collection_id bigint, file_name string, line_no bigint, line string")
    found = {r["line_no"]: set(r["_cands"]) for r in masking.line_candidates(lines, dictionary).collect()}
    for n, text in enumerate(texts):
        assert {v for v in [*values, "é", "漢é"] if v in text} <= found[n]
        assert len(found[n]) < 100
    assert found[2] == found[3] == set()


def test_leak_check_finds_values_inside_a_very_long_one(spark):
    long = "ab " * 20_000 + "end"
    dictionary = spark.createDataFrame([(1, v, "alpha") for v in (long, "ab", "ab ab", "b")], "collection_id bigint, value string, shape string")
    lines = spark.createDataFrame([(1, "f", 1, f"({long})"), (1, "f", 2, "ab")], "collection_id bigint, file_name string, line_no bigint, line string")
    leaks = {(r["line_no"], r["value"]) for r in masking.leak_check(lines, dictionary).collect()}
    assert leaks == {(1, long), (1, "ab"), (1, "ab ab"), (2, "ab")}
