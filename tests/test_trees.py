"""Tree functions on random call trees against direct loops."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracescope.functions import trees

SPAN = T.StructType([T.StructField("order", T.IntegerType()), T.StructField("parent", T.IntegerType()),
                     T.StructField("name", T.StringType()), T.StructField("incl", T.LongType())])


def random_tree(rng, n):
    """Spans 2..n+1 with parents forming a forest under ids 0 and 1 (ids not ordered by depth)."""
    ids = list(range(2, n + 2))
    rng.shuffle(ids)
    parents = {}
    placed = []
    for i in ids:
        parents[i] = rng.choice(placed + [0, 1]) if placed else rng.choice([0, 1])
        placed.append(i)
    return [(o, parents[o], rng.choice(["A", "B", "C-D", "E"]), rng.randint(-5, 50)) for o in range(2, n + 2)]


def brute(spans):
    by = {o: (p, nm, d) for o, p, nm, d in spans}
    out = []
    for o, p, nm, d in spans:
        kids = [x for x in spans if x[1] == o]
        chain, cur = [], o
        while cur >= 2:
            chain.append(by[cur][1])
            cur = by[cur][0]
        out.append((len(kids), sum(k[3] for k in kids), len(chain), cur, chain))
    return out


def test_tree_functions_match_loops(spark):
    rng = random.Random(7)
    cases = [random_tree(rng, n) for n in [0, 1, 2, 3, 5, 8, 13, 40, 100, 257]]
    for _ in range(20):
        cases.append(random_tree(rng, rng.randint(1, 60)))
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)],
                               T.StructType([T.StructField("i", T.IntegerType()),
                                             T.StructField("sp", T.ArrayType(SPAN))]))
    out = df.select("i", F.expr(trees.child_stats("sp")).alias("cs"),
                    F.expr(trees.ancestor_walk("transform(sp, x -> x.parent)")).alias("w"),
                    F.expr(trees.upward_names("transform(sp, x -> x.name)",
                                              "transform(sp, x -> x.parent)")).alias("u")).collect()
    for r in sorted(out, key=lambda r: r.i):
        want = brute(cases[r.i])
        got = [(r.cs[j].n, r.cs[j].c, r.w.h[j], r.w.a[j], list(r.u.s[j])) for j in range(len(cases[r.i]))]
        assert got == want, r.i


def test_prefix_sums(spark):
    vals = [[], [5], [1, 2, 3], list(range(-10, 300))]
    df = spark.createDataFrame([(v,) for v in vals], "v array<bigint>")
    got = [list(r.p) for r in df.select(F.expr(trees.prefix_sums("v")).alias("p")).collect()]
    import itertools
    assert got == [list(itertools.accumulate(v)) for v in vals]


def test_cycle_is_detected(spark):
    df = spark.createDataFrame([([3, 2, 1],)], "p array<int>")
    r = df.select(F.expr(trees.ancestor_walk("p")).alias("w")).collect()[0]
    assert r.w.a[0] >= 2 and r.w.a[1] >= 2 and r.w.a[2] == 1
