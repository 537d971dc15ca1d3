import math
import random

from pyspark.sql import functions as F

from subscope.llm.ann import search
from subscope.llm.code_search import nearest_codes, sign_code

VECTORS = "vec_id long, embedding array<float>"


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.randrange(-3, 4)) + rng.random() * (i % 3) for _ in range(24)]) for i in range(400)]
    rows += [(400 + i, list(rows[7][1])) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [None] * 24), (904, [math.inf] * 24), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, VECTORS)
    rows = [(i, [float(x) for x in v]) for i, v in df.limit(430).collect()]
    got = {}
    for r in search(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = dict(rows)
    assert set(got) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        want = sorted((math.dist(vectors[q], v), i) for i, v in rows if i != q)[:10]
        hits += len({i for i, _ in found} & {i for _, i in want})
        assert all(abs(score - math.dist(vectors[q], vectors[i])) < 1e-9 for i, score in found)
    assert hits >= 0.99 * 10 * len(got)


def test_vector_search_over_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0])], VECTORS)
    assert [tuple(r) for r in search(df, df.where("vec_id = 1")).orderBy("rank").collect()] == [(1, 1, 3, 0.0), (1, 2, 2, 1.0)]
    assert search(df.limit(0), df).count() == 0


def test_code_search_equals_brute_force(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(12)]
    codes = [(i, centres[i % 12] ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(9)))) for i in range(500)]
    codes = [(i, (c & (2**64 - 1)) - (2**64 if c & 2**63 else 0)) for i, c in codes]
    codes += [(500 + i, codes[3][1]) for i in range(40)] + [(9000, None)]
    df = spark.createDataFrame(codes, "id long, code long")
    got = {}
    for r in nearest_codes(df, df.where("id % 50 = 0 OR id = 3"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    known = [(i, c) for i, c in codes if c is not None]
    for q, code in known:
        if q % 50 == 0 or q == 3:
            assert got[q] == sorted((((code ^ c) % 2**64).bit_count(), i) for i, c in known if i != q)[:10]


def test_code_search_with_fewer_codes_than_asked(spark):
    df = spark.createDataFrame([(1, 0), (2, 7), (3, None)], "id long, code long")
    assert [tuple(r) for r in nearest_codes(df, df).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert nearest_codes(df.limit(0), df).count() == 0


def test_sign_code(spark):
    rows = [([1.0, -1.0, None, 2.0],), ([1.0] * 64,), (None,)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(sign_code(F.col("v"))).collect()] == [9, -1, None]
