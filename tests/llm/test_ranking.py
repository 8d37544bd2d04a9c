"""Ranked lexical search against a brute-force ranking and its SQL."""

import duckdb
import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm.ranking import DOCUMENTS_FOR_ITEMS_SQL, ImpactLists, Query, documents_for_items, rank_documents, terms_of


def _by_sql(documents, benchmark):
    with duckdb.connect() as db:
        db.register("documents", documents)
        db.register("benchmark", benchmark)
        return sorted(db.sql(DOCUMENTS_FOR_ITEMS_SQL).fetchall())


def test_terms_split_at_ascii_marks_only():
    assert [t.decode() for t in terms_of("It's Él—42 ÉT,日本\x00z".encode())] == ["it", "s", "Él—42", "Ét", "日本", "z"]
    assert terms_of(None) == terms_of(b"") == terms_of(b" .,") == []


@given(st.lists(st.lists(st.integers(0, 6), min_size=5, max_size=5), min_size=1, max_size=40),
       st.lists(st.integers(0, 3), min_size=5, max_size=5), st.integers(1, 4), st.integers(1, 15))
@settings(max_examples=200, deadline=None)
def test_reading_lists_in_segments_finds_the_highest(rows, repeats, k, segment):
    impacts = np.array(rows, dtype=np.int64)
    asked = np.flatnonzero(repeats)
    query = Query(asked, np.array(repeats, dtype=np.int64)[asked])
    best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(impacts), segment):
        part = impacts[at:at + segment]
        docs, terms = np.nonzero(part)
        lists = ImpactLists(np.arange(at, at + len(part)), docs, terms, part[docs, terms])
        best = lists.highest(query, best, k)
    scores = impacts @ np.array(repeats)
    want = sorted(((-s, i) for i, s in enumerate(scores.tolist()) if s > 0))[:k]
    assert list(zip((-best[0]).tolist(), best[1].tolist())) == want


def test_ranking_equals_sql(spark, sf001):
    read = {t: duckdb.read_parquet(f"{sf001}/{t}.parquet").df() for t in ("documents", "benchmark")}
    got = sorted(tuple(r) for r in documents_for_items(spark, sf001).collect())
    assert got == _by_sql(**read)


def test_odd_rows(spark):
    # Made-up texts: nulls, ties, repeats, a very long one.
    texts = [None, "", "...", "red fox", "red fox", "RED fox fox", "blue", "fox " * 50_000, "é red"]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts, "score": 1, "rank": "x"})
    items = pd.DataFrame({"item_id": [1, 2, 3, 4], "text": ["Red red fox", None, "unheard of", "É blue"], "doc_id": 7})
    schema = "doc_id long, text string, score int, rank string"
    table = spark.createDataFrame(docs.values.tolist(), schema)
    asked = spark.createDataFrame(items.values.tolist(), "item_id long, text string, doc_id long")
    got = sorted(tuple(r) for r in rank_documents(table, asked).collect())
    assert got == _by_sql(docs, items)
    assert [r[2] for r in got if r[0] == 1][1:3] == [3, 4]
    assert rank_documents(table.limit(0), asked).count() == 0
    assert rank_documents(table, asked.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "red"), (5, "red")], "doc_id long, text string")
    assert [r.doc_id for r in rank_documents(unnamed, asked).collect()] == [5]
