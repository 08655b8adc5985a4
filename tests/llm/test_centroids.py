"""Clusters against plain integer arithmetic over small made-up vectors."""

import math
import random
from fractions import Fraction

from cumulus.llm import centroids
from pyspark.sql import functions as F


def brute(rows, k, dims, rounds):
    usable = [(i, [math.floor(Fraction(v) * 1024) for v in x]) for i, x in rows
              if x is not None and len(x) == dims and all(v is not None and math.isfinite(v) for v in x)]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    at = [x for _, x in sorted(usable, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:k]]
    near = lambda x: min(range(len(at)), key=lambda c: (far(x, at[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, x in usable:
            groups.setdefault(near(x), []).append(x)
        for c, xs in groups.items():
            at[c] = [sum(column) // len(xs) for column in zip(*xs)]
    return at, [(i, near(x), far(x, at[near(x)])) for i, x in usable]


def test_clusters_equal_plain_integer_arithmetic(spark):
    draw = random.Random(8)
    rows = [(i, [round(draw.gauss(i % 4, 1), 2) for _ in range(3)]) for i in range(150)]
    rows += [(500 + i, [1.0, 2.0, -1.0]) for i in range(60)] + [(500, [1.0, 2.0, -1.0]), (None, [0.0, 0.0, 0.0])]
    rows += [(600, None), (601, []), (602, [1.0, 2.0]), (603, [None, 1.0, 1.0]), (604, [math.nan] * 3), (605, [math.inf, 0.0, 0.0])]
    # Ties between the first two centroids, and a vector whose numbers need more than 64 bits.
    for extra in ([(-2, [-1.0, 0.0, 0.0]), (-1, [1.0, 0.0, 0.0]), (700, [0.0, 5.0, 0.0])], [(701, [1e30, -1e300, 0.0])]):
        table = spark.createDataFrame([(i, x, 0) for i, x in [*rows, *extra]], "vec_id long, embedding array<double>, cluster int")
        at, expected = brute([*rows, *extra], 5, 3, 2)
        found = centroids.fit(table, F.col("id"), k=5, dims=3, rounds=2)
        assert found.at == at
        assert found.inertia == [sum(d for _, c, d in expected if c == j) for j in range(5)]
        got = [tuple(r) for r in centroids.assign(table, found.at, dims=3).collect()]
        assert sorted(got, key=str) == sorted([(i, c, d if d < 2**63 else None) for i, c, d in expected], key=str)
    nothing = centroids.fit(table.limit(0), F.col("id"), k=5, dims=3, rounds=2)
    assert nothing.at == [] and centroids.assign(table.limit(0), [], dims=3).count() == 0
