"""Exact rounding of ratios, compared with Python fractions, on both arithmetic paths."""

import random
import re
from decimal import Decimal
from fractions import Fraction

from cumulus.functions import exact_ratio


def reference(n, d, k, p):
    if n is None or d is None or d == 0:
        return None
    q = Fraction(n) * k / Fraction(d) * 10 ** p
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10 ** p


def test_exact_ratio_matches_fractions(spark):
    rnd = random.Random(3)
    rows = [(Decimal("1.0"), 8), (Decimal("-1.0"), 8), (Decimal("3.0"), 96), (Decimal("5.0"), 1000),
            (Decimal("0.5"), 1), (None, 3), (Decimal("4.0"), None), (Decimal("7.0"), 0),
            (Decimal("999999999999999999.9"), 7), (Decimal("123456789012345678.0"), 3)]
    for i in range(3000):
        scale = rnd.choice([10, 10 ** 4, 10 ** 9, 10 ** 15, 10 ** 18])
        n = Decimal(rnd.randint(-scale, scale)) / 10
        d = rnd.choice([0, rnd.randint(1, 60), rnd.randint(1, 10 ** 8), rnd.randint(1, 10 ** 17)])
        rows.append((n, d))
    df = spark.createDataFrame(rows, "n decimal(20,1), d long")
    specs = [(100, 2), (1, 0), (100000, 1), (100000, 2), (100, 3), (1, 1)]
    cols = [exact_ratio("n", "d", k, p).alias(f"r{i}") for i, (k, p) in enumerate(specs)]
    bad = []
    for r in df.select("n", "d", *cols).collect():
        for i, (k, p) in enumerate(specs):
            want = reference(r["n"], r["d"], k, p)
            got = r[f"r{i}"]
            if not (want == got or (want is None and got is None)):
                bad.append((r["n"], r["d"], k, p, want, got))
    assert not bad, bad[:5]


def test_ratio_stays_short_enough_to_be_compiled(spark, capsys):
    rows = spark.range(9).selectExpr("cast(id as decimal(20,1)) n", "id d")
    rows.select(exact_ratio("n", "d", 100000, 2, many_rows=True), exact_ratio("d", "n", 100000, 2, many_rows=True)).explain("codegen")
    # The JVM runs methods of over 8,000 bytes without compiling them.
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_ratio_for_many_rows_is_as_exact(spark):
    pairs = [(Decimal("-3.0"), 96), (Decimal("0.5"), 0), (None, 3), (Decimal("999999999999999999.9"), 7), (Decimal("-123456789012345678.0"), 3)]
    df = spark.createDataFrame(pairs, "n decimal(20,1), d long")
    got = df.select("n", "d", exact_ratio("n", "d", 100000, 2, many_rows=True).alias("r")).collect()
    assert [r["r"] for r in got] == [reference(r["n"], r["d"], 100000, 2) for r in got]
