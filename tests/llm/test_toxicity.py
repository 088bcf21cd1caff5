"""The toxicity classifier on held-out documents, and over odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from cratedig.llm.toxicity import Network, score_documents, without_toxic
from tests.llm.texts import documents, made_up_texts


def test_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_documents(docs, labels)
    rows = scores.join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    assert len(rows) > 800  # about 100 of them toxic; the fit has seen some 350 toxic texts in four languages
    assert hits >= 0.6 * sum(r.toxic for r in rows) and hits >= 0.75 * sum(r.predicted for r in rows)
    assert scores.count() == docs.count()
    ids = spark.range(1000).select(F.col("id"), F.crc32(F.col("id").cast("string").cast("binary")).alias("crc")).where("crc % 4 = 2")
    assert scores.where("doc_id < 1000").join(ids, F.col("id") == F.col("doc_id"), "left").where("held_out != (id is not null)").count() == 0


def test_odd_rows(spark):
    docs = documents(spark, made_up_texts(5) + ["long words " * 60_000])
    labels = spark.createDataFrame([(i, i % 2 if i % 3 else None, "x") for i in range(20)] + [(3, 1, "x")], "doc_id long, toxic int, text string")
    assert {0 <= r.score <= 1 for r in score_documents(docs, labels).collect()} == {True}
    assert score_documents(docs, labels.limit(0)).count() == docs.count()
    assert score_documents(docs.limit(0), labels).count() == 0
    assert without_toxic(docs, labels).columns == docs.columns


def test_insults_of_a_rare_language_are_learned():
    """Made-up documents of word numbers: one in twenty is in a second language with insults of its own."""
    recalls = []
    for seed in range(2):
        draw = np.random.default_rng(seed)

        def document(toxic: bool, rare: bool) -> np.ndarray:
            words = draw.integers(1, 2000, 300) + 2000 * rare
            if toxic:
                words[draw.integers(0, 300, 3)] = 4001 + 10 * rare + draw.integers(0, 10, 3)
            return np.stack([words, words], axis=1)

        kinds = [(i % 8 == 0, i % 20 < 1 or i % 160 == 8) for i in range(2400)]
        network = Network(np.arange(4020, dtype=np.uint64), seed)
        network.fit([document(*k) for k in kinds], np.array([k[0] for k in kinds], np.float32))
        logits = network.logits([document(i < 200, True)[:, 0] for i in range(400)])
        recalls.append((logits[:200] > np.quantile(logits[200:], 0.98)).mean())
    assert min(recalls) > 0.8, recalls
