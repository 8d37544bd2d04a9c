"""Each filtering stage of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, key string"  # key: a column that a stage uses itself


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", len(t or ""), "mine") for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "n_chars", "key"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_near_copies_stays(spark):
    one, other, third = (" ".join(words(i, 60)) for i in range(3))
    rows = [(1, one), (2, one + " end"), (3, other), (3, one), (4, third), (4, third), (5, None), (6, ""), (None, other)]
    docs = table(spark, rows)
    found = kept(pipeline.keep_one_of_near_copies(spark, docs, ""))
    assert [t for _, t in found].count(other) == 1
    assert [x for x in found if x[1] != other] == sorted([(1, one), (4, third), (5, None), (6, "")], key=str)
    assert kept(pipeline.keep_one_of_near_copies(spark, docs.limit(0), "")) == []


def test_documents_of_repeats_alone_go(spark):
    passage, own = " ".join(words(3, 60)) + ".", " ".join(words(4, 40)) + "."
    docs = table(spark, [(1, passage), (2, passage), (3, f"{own}\n{passage}"), (4, "short")])
    found = pipeline.drop_repeated_lines(spark, docs, "")
    assert kept(found) == [(1, passage), (3, own), (4, "short")]
    assert all(r.n_chars == len(r.text) for r in found.collect())


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item, clean = " ".join(words(5, 30)), " ".join(words(6, 80))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(1, clean), (2, f"{clean} {item} {clean}"), (3, None), (4, "")])
    assert kept(pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == [(1, clean), (3, None), (4, "")]


@pytest.mark.parametrize("text", [None, "", "12 + 3"])
def test_texts_without_a_language_go(spark, text):
    rows = [(i, " ".join(words(7, 30))) for i in range(20)] + [(99, text)]
    found = kept(pipeline.keep_known_languages(spark, table(spark, rows), ""))
    assert [i for i, _ in found] == sorted(range(20), key=lambda i: str((i, rows[i][1])))
