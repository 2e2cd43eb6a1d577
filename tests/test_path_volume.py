"""Path texts grow with the square of a trace's depth, so they must not cross shuffles or fill disks."""

import os
import re

from tests.conftest import make_lines
from tests.test_delivery import RUN, trace
from tracescope.operators.filters import successful
from tracescope.operators.traces import with_context
from tracescope.operators.validate import accepted, parse_traces
from tracescope.plans import analyses as A
from tracescope.plans import jobs as J
from tracescope.plans import reports as R

DEPTH = 300


def deep(spark, copies=3):
    spans = tuple((f"SERVICE_{i:04d}", i + 1, 0, 1000 - i) for i in range(DEPTH))
    return parse_traces(make_lines(spark, [trace(spans=spans)] * copies))


def shuffle_keys(df):
    return re.findall(r"hashpartitioning\((.*?)\), ENSURE", df._jdf.queryExecution().executedPlan().toString())


def test_counts_of_deep_chains_shuffle_codes_instead_of_texts(spark):
    for name in J.PATHS:
        counts = A.chain_counts(deep(spark), name)
        keys = shuffle_keys(counts)
        assert keys and not any("path#" in k for k in keys)
        assert {r["count"] for r in A.chain_rows(counts, name, RUN).collect()} == {3}


def test_trees_cross_one_shuffle_on_their_way_to_counted_chains(spark):
    for name in J.PATHS:
        keys = shuffle_keys(A.chain_counts(deep(spark), name))
        # The counted chains, what is picked of them for each tree, and the trees.
        assert len(keys) == 3 and not any("sp#" in k for k in keys)


def test_chains_that_read_the_same_keep_the_first_levels(spark):
    def calls(*names):
        return trace(spans=tuple((n, i + 1, 0, 10) for i, n in enumerate(names)))

    for order in (1, -1):
        lines = [calls("B", "A", "X"), calls("A-B", "X"), calls("A-B", "X")][::order]
        rows = A.call_trees(parse_traces(make_lines(spark, lines)), RUN, with_levels=True).where("servicename = 'X'").collect()
        assert [(r.path, r["count"], r.levels) for r in rows] == [("X-A-B-S", 3, ["X", "A", "B", "S"])]


def test_slow_chains_shuffle_codes_instead_of_texts(spark):
    rows = R.slow_call_paths(with_context(successful(accepted(deep(spark), timing=True))))
    keys = shuffle_keys(rows)
    assert keys and not any("path#" in k for k in keys)
    got = {r.servicename: r for r in rows.collect()}
    assert len(got) == DEPTH and {r.calls for r in got.values()} == {3}
    assert got["SERVICE_0000"].p95 == 1000 and got["SERVICE_0000"].p95_selftime == 1 and got["SERVICE_0000"]["rank"] == 1
    assert got["SERVICE_0001"].path.startswith("SERVICE_0001-SERVICE_0000-")


def test_index_documents_take_little_space(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bulk")
    J.export_indexes(deep(spark, 1), path, RUN)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")]
    text = sum(len(r.value) for r in spark.read.option("recursiveFileLookup", "true").text(path).collect())
    assert text > 5 * sum(map(os.path.getsize, files)) > 0


def test_only_failed_calls_shuffle_their_path(spark):
    rows = R.failing_call_paths(A.call_tree_spans(deep(spark)))
    assert any("chain_a#" in k for k in shuffle_keys(rows))
    assert rows.count() == 0
