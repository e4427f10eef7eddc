"""The steps of the corpus pipeline, alone and in a row, on made-up texts."""

import random

import numpy as np
import pytest

import corpus_pipeline
from shelfscope.llm import decontamination, exact_dedup, ngram_join, quality, substring_dedup


def prose(rnd, count):
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(count))


def test_columns_of_any_name_pass_unchanged(spark):
    names = ["doc_id", "text", "_id", "_d", "_dropped", "_leaking", "_cut_id", "a.b", "dropped_id", "leaking_id", "cut_id",
             "cuts", "largest_id", "same_digest", "text_digest", "expected_grade", "top_probability"]
    rnd = random.Random(1)
    rows = [(k, prose(rnd, 60), *(f"{k}{name}" for name in names[2:])) for k in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    items = spark.createDataFrame([(1, prose(rnd, 30))], "item_id int, text string")
    model = quality.GradeModel(np.array([5]), np.array([0.0]), np.array([-2.0, -1.0]))
    for kept in (exact_dedup.drop_exact_duplicates(docs), ngram_join.keep_one_per_group(docs),
                 decontamination.drop_leaking(docs, items), substring_dedup.drop_repeated_passages(docs),
                 quality.keep_top_grade(docs, model)):
        assert kept.columns == names
        assert sorted(map(tuple, kept.collect())) == rows


@pytest.fixture
def folder(spark, scratch):
    """Good documents (even ids) and bad ones, with copies and a leak."""
    rnd = random.Random(2)
    good = [prose(rnd, 80) for _ in range(300)]
    rows = [(2 * k, text) for k, text in enumerate(good)]
    rows += [(2 * k + 1, f"{prose(rnd, 40)} %%% ### junk {prose(rnd, 40)} junk") for k in range(300)]
    item = prose(rnd, 30)
    changed = good[1].split()
    changed[40] = "other"
    rows += [(1000, good[0].upper()), (1002, " ".join(changed)), (1004, f"{prose(rnd, 40)} {item} {prose(rnd, 40)}")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, (i + 1) % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_the_pipeline_keeps_one_of_each_good_text(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    # Of equal texts the largest id stays, of near copies the smallest.
    assert kept == {2 * k for k in range(1, 300)} | {1000}
