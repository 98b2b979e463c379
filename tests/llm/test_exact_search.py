import random

from pyspark.sql import functions as F

from pawprint.llm import exact_search
from pawprint.llm.exact_search import top_inner_products, whole_numbers


def _expected(rows, queries, k):
    out = set()
    for q, x in queries:
        others = sorted((-sum(int(a * b) for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(others[:k], 1)}
    return out


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "LEAF", 8)
    monkeypatch.setattr(exact_search, "SHARD", 100)
    rng = random.Random(6)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(6)]) for i in range(700)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(60)] + [(2000 + i, [float(i), 1.0]) for i in range(4)] + [(3000, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(4)
    queries = [r for r in rows if r[0] % 50 == 0]
    found = top_inner_products(table, table.where("vec_id % 50 = 0"))
    assert {tuple(r) for r in found.collect()} == _expected(rows, queries, 5)


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [1e300, 1.0]),
            (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, x array<double>").select("vec_id", whole_numbers(F.col("x")).alias("vector"))
    assert table.where("vec_id = 1").first().vector == [128.0, -1.0]
    assert {(r.query_id, r.vec_id) for r in top_inner_products(table, table).collect()} == {(1, 7), (7, 1)}
    assert top_inner_products(table.limit(0), table.limit(0)).collect() == []


def test_large_components_and_repeated_ids(spark):
    big = [(1, [1.0, 0.0]), (2, [40000.0, 0.0]), (3, [50000.0, 0.25]), (4, [3.0e12, 1.0]), (5, [1e300, 0.0]), (6, [-1e300, 0.0])]
    table = spark.createDataFrame(big, "vec_id long, x array<double>").select("vec_id", whole_numbers(F.col("x")).alias("vector"))
    found = {(r.query_id, r.vec_id): r.score for r in top_inner_products(table, table).collect()}
    assert (found[1, 2], found[1, 3], found[1, 4]) == (2621440000, 3276800000, 256 * 256 * 3 * 10 ** 12)
    # The inner product, about 9.8e21, is beyond a long.
    assert found[3, 4] == 2 ** 63 - 2
    assert found[5, 6] == -(2 ** 63 - 2)
    twice = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (7, [5.0, 1.0]), (8, [1.0, 4.0])], "vec_id long, vector array<double>")
    answers = sorted(map(tuple, top_inner_products(twice, twice.where("vec_id = 0"), 1).collect()))
    assert answers == [(0, 1, 7, 5), (0, 1, 8, 4)]
