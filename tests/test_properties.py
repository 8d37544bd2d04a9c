"""Property tests: Spark operators against plain-Python versions on random small tables."""

import datetime

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandlens.operators import cleaning as C
from demandlens.operators.dedup import dedup_transactions

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.one_of(st.none(), st.sampled_from(["A", " A", "a", "B ", "", "C"]))
rows = st.lists(st.tuples(ids, st.sampled_from(["f1.csv", "f2.csv", "f3.csv"]),
                          st.integers(2, 40)), min_size=1, max_size=30)


def brute_dedup(data):
    seen, out = set(), []
    for i, f, r in sorted(data, key=lambda t: (t[1], t[2])):
        key = None if i is None or i.strip() == "" else i.strip()
        if key is None:
            out.append((f, r, None))
        elif key not in seen:
            seen.add(key)
            out.append((f, r, key))
    return sorted(out, key=repr)


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_dedup_matches_brute_force_under_any_partitioning(spark, data, parts):
    # Unique (file, line) positions, as in a real export.
    data = list({(f, r): (i, f, r) for i, f, r in data}.values())
    df = spark.createDataFrame(data, "transaction_id string, src_file string, src_row long")
    df = C.trim_ids(df.repartition(parts), ["transaction_id"])
    got = sorted(((r.src_file, r.src_row, r.transaction_id)
                  for r in dedup_transactions(df).collect()), key=repr)
    assert got == brute_dedup(data)


values = st.lists(st.one_of(st.none(), st.floats(0.5, 200, allow_nan=False)), min_size=1,
                  max_size=25)


@SETTINGS
@given(a=values, b=values)
def test_winsorize_matches_numpy_quantiles(spark, a, b):
    data = [("f", "A", v) for v in a] + [("f", "B", v) for v in b]
    df = spark.createDataFrame(data, "src_file string, category string, cost_price double")
    got = sorted(((r.category, r.cost_price) for r in
                  C.winsorize_iqr(df, ["cost_price"]).collect()), key=repr)
    want = []
    for cat, vals in (("A", a), ("B", b)):
        present = np.array([v for v in vals if v is not None])
        q1, q3 = (np.quantile(present, [0.25, 0.75]) if len(present) else (None, None))
        for v in vals:
            if v is None or q1 is None or q3 - q1 == 0:
                want.append((cat, v))
            else:
                lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
                want.append((cat, float(min(max(v, lo), hi))))
    want = sorted(want, key=repr)
    assert len(got) == len(want)
    for (c1, v1), (c2, v2) in zip(got, want):
        assert c1 == c2 and ((v1 is None and v2 is None) or abs(v1 - v2) <= 1e-9 * max(1, abs(v2)))
