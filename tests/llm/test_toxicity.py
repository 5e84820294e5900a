"""Toxicity scores on held-out texts.  Texts and insults are made up for the test."""

import zlib

import numpy as np
import pytest

from dealscope.llm import toxicity

RANDOM = np.random.default_rng(3)
ORDINARY = ["".join(RANDOM.choice(list("aeiounrst"), 6)) for _ in range(500)]
INSULTS = [f"zworg{ending}" for ending in ("", "a", "en", "ish", "ling", "oid")]


@pytest.fixture(scope="module")
def texts():
    made = {}
    for i in range(1500):
        words = list(RANDOM.choice(ORDINARY, RANDOM.integers(20, 200)))
        if i % 5 == 0:
            for at in RANDOM.integers(0, len(words), 1 + len(words) // 40):
                words[at] = str(RANDOM.choice(INSULTS))
        made[i] = " ".join(words)
    return made


def test_held_out_texts_are_told_apart(spark, texts):
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, None, ""), (5000, "", ""), (5001, "zworgen " * 50_000, ""), (7, texts[7], "")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts] + [(None, 1), (3, None)], "doc_id long, toxic int")
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    found = toxicity.score_toxicity(documents, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id in texts]
    right = [r.predicted == (r.doc_id % 5 == 0) for r in unseen]
    assert len(unseen) > 200 and np.mean(right) > 0.98
    by_id = {r.doc_id: r for r in found}
    assert by_id[5001].predicted == 1 and by_id[None].score == by_id[5000].score < 0.5


def test_labels_of_held_out_texts_are_never_used(spark, texts):
    documents = spark.createDataFrame(list(texts.items())[:300], "doc_id long, text string")
    label = lambda i, flip: int((i % 5 == 0) != (flip and zlib.crc32(str(i).encode()) % 5 == 0))
    scores = [
        {r.doc_id: r.score for r in toxicity.score_toxicity(
            documents, spark.createDataFrame([(i, label(i, flip)) for i in range(300)], "doc_id long, toxic int")).collect()}
        for flip in (False, True)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_missing_labels(spark, texts):
    documents = spark.createDataFrame(list(texts.items())[:5], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(documents, labels).collect()} == {1.0}
    assert {r.score for r in toxicity.score_toxicity(documents, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0
