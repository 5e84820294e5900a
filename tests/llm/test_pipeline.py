"""The corpus pipeline on made-up documents with missing ids, repeated rows and clashing column names."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

RANDOM = np.random.default_rng(9)
GOOD, BAD = [f"good{i}" for i in range(300)], [f"bad{i}" for i in range(300)]
ITEM = " ".join(f"item{i}" for i in range(40))


def _text(words, n=60):
    return " ".join(RANDOM.choice(words, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _text(GOOD)) for i in range(200)] + [(i, _text(BAD)) for i in range(200, 260)]
    copied = rows[0][1] + " end"
    rows += [(300, copied), rows[5], rows[5], (None, _text(GOOD)), (301, _text(GOOD) + " " + ITEM), (302, None)]
    rows = [(i, t, "ab"[(i or 0) % 2], 7) for i, t in rows]
    spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(0, 260, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_every_stage_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: Counter(r[0] for r in df.select("doc_id").collect())
    good = corpus_pipeline.keep_quality(spark, docs, folder)
    assert good.columns == docs.columns
    kept = ids(good)
    assert not any(i in kept for i in range(200, 260)) and len(kept) > 180
    alone = ids(corpus_pipeline.drop_near_copies(spark, docs, folder))
    assert 300 not in alone and set(alone.values()) == {1} and {0, 5, None, 302} <= set(alone)
    clean = ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder))
    assert ids(docs) - clean == Counter({301: 1})
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and max(ids(mixed.filter("doc_id <> 5")).values()) <= 3 and 302 not in ids(mixed)
    assert {r.copies for r in mixed.collect()} == {7}


def test_run_reports_tokens_of_what_is_left(spark, folder, tmp_path):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found and not found & {300, 301, *range(200, 260)}
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
