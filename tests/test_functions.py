"""Column functions: literal shapes, exact rounding, fingerprints."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from querylens.functions import (
    class_id,
    decimal_seconds_to_us,
    fingerprint,
    hundredths_text,
    literal_shape,
    r2_hundredths,
)

SHAPES = {
    "2022-07-20": "date", "2022-07-20 08:09:04": "date", "2022-07-20%": "date", "9999-99-99": "date",
    "123": "intfloat", "7": "intfloat", "12.50": "float", "1,2,3": "float", "10.0.0.1": "float",
    "bob": "alpha", "-5": "alpha", "1e5": "alpha", "%bob": "%alpha", "bob%": "alpha%",
    "%123%": "%alpha%", "%": "%alpha%", "_bob_": "_alpha_", "_": "_alpha_", "a%b": "alpha-perc",
    "user_7": "alpha-unders", "%a%b_c_": "%alpha-perc-unders_", "ab": "alpha", "é_1": "alpha-unders",
}


def test_literal_shapes_golden(spark):
    df = spark.createDataFrame([(v,) for v in SHAPES], "v string")
    got = {r.v: r.s for r in df.select("v", literal_shape(F.col("v")).alias("s")).collect()}
    assert got == SHAPES
    assert all(brute.shape(v) == s for v, s in SHAPES.items())


ROUNDING = [(900 + 100, 400, 250), (201, 200, 101), (1, 3, 33), (2, 3, 67), (0, 5, 0), (5, 0, 0),
            (-1, 200, -1), (-3, 200, -2), (18446744073709551615, 1, 1844674407370955161500),
            (18446744073709551615, 18446744073709551614, 100)]


def test_r2_hundredths_exact(spark):
    df = spark.createDataFrame([(str(n), str(d)) for n, d, _ in ROUNDING], "n string, d string")
    out = df.select(r2_hundredths(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)")).alias("h"),
                    hundredths_text(r2_hundredths(F.col("n").cast("decimal(38,0)"),
                                                  F.col("d").cast("decimal(38,0)"))).alias("t")).collect()
    assert [int(r.h) for r in out] == [h for _, _, h in ROUNDING]
    assert [r.t for r in out][:4] == ["2.50", "1.01", "0.33", "0.67"]
    assert out[6].t == "-0.01"


def test_decimal_seconds(spark):
    vals = ["10.000000", "0.5", "0.0000005", " 2 ", "1e3", "abc", None, ".25"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.us for r in df.select(decimal_seconds_to_us(F.col("v")).alias("us")).collect()]
    assert got == [10_000_000, 500_000, 1, 2_000_000, None, None, None, 250_000]


# Made-up statements for the test.
STATEMENTS = [
    "SELECT * FROM orders WHERE id = 5",
    "select *   from orders where id = 123456789 ;",
    "SELECT * FROM t WHERE a IN (1, 2, 3) AND b = 'x''y' -- trailing comment",
    "select * from t where a in (7) and b = \"q\\\"r\" /* note */",
    "INSERT INTO t (a, b) VALUES (1, 'a'), (2, 'b'), (3, 'c')",
    "select `t1`.x from `t1` where y = 0x1F and z = 1.5e3 # hash comment",
    "SELECT 'unterminated",
    "update t set a = 'it''s' where b like '%x_y%'",
]


def test_fingerprint_matches_reference_rules(spark):
    df = spark.createDataFrame([(s,) for s in STATEMENTS], "s string")
    got = [(r.f, r.c) for r in df.select(fingerprint(F.col("s")).alias("f")).select(
        "f", class_id(F.col("f")).alias("c")).collect()]
    for s, (f, c) in zip(STATEMENTS, got):
        assert f == brute.fingerprint(s), s
        assert c == brute.class_id(f)
    assert got[0][0] == "select * from orders where id = ?"
    # A blank before the final ';' goes with it, so both forms share a class.
    assert got[1][0] == "select * from orders where id = ?"
    assert got[4][0] == "insert into t (a, b) values (?+)"


@pytest.mark.parametrize("a,b", [
    ("SELECT * FROM t WHERE x = 1 AND y = 'abc'", "select * from t where x = 99 and y = 'zzzzzz'"),
    ("select a from b where c in (1,2,3,4,5)", "SELECT a FROM b WHERE c IN (9)"),
])
def test_fingerprint_ignores_literals_and_case(spark, a, b):
    df = spark.createDataFrame([(a,), (b,)], "s string")
    fps = {r.f for r in df.select(fingerprint(F.col("s")).alias("f")).collect()}
    assert len(fps) == 1


def test_fingerprint_survives_huge_literals(spark):
    # Made-up oversized statements for the test.
    big_list = "select * from t where id in (" + ", ".join(str(i) for i in range(20000)) + ")"
    big_text = "select * from t where note = '" + ("x\\'y" * 60000) + "'"
    df = spark.createDataFrame([(big_list,), (big_text,)], "s string")
    got = [r.f for r in df.select(fingerprint(F.col("s")).alias("f")).collect()]
    assert got == ["select * from t where id in (?+)", "select * from t where note = ?"]


def test_white_space_and_comments_do_not_make_a_class(spark):
    texts = ["select a from t where b = 1", "select  a\tfrom\n t where b =\r\n 22;", "select a -- why\nfrom t /* x */ where b = 3", "select a # '\n from t where b = 0x1f"]
    made = spark.createDataFrame([(t,) for t in texts], "t string").select(fingerprint(F.col("t")).alias("f"))
    assert {r["f"] for r in made.collect()} == {"select a from t where b = ?"}
