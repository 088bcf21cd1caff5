"""The corpus pipeline from end to end over small folders of tables."""

from __future__ import annotations

import os
import random

from corpus_pipeline import STAGES, run
from cratedig.llm import byte_bpe


def test_all_stages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert len(STAGES) == 5
    out = run(spark, root)
    assert out.columns == [c if c != "text" else "ids" for c in docs.columns]
    rows = out.select("doc_id", "ids").collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(rows) > 300 and sum(len(r.ids) for r in rows) > 100_000


def write_tables(spark, folder, texts, toxic=()):
    docs = [(i, text, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 2}", len(text or ""), f"kept {i}") for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, ids string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, None, int(i in toxic)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_ids_are_those_of_the_masked_texts(spark, tmp_path):
    # Made up: plain and hateful texts, copies, null and empty ones, an address, and a column that is called ids already.
    draw = random.Random(2)
    plain = [" ".join(draw.choices("river stone garden light paper morning window table song winter".split(), k=60)) for _ in range(120)]
    hateful = [" ".join(draw.choices("scum vermin idiots filth hate trash losers".split(), k=60)) for _ in range(60)]
    texts = [*plain, *hateful, plain[0], plain[0], None, "", plain[1] + " write to jane@host.com"]
    write_tables(spark, str(tmp_path), texts, toxic=range(120, 180))
    out = run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "ids", "lang", "source", "n_chars", "ids_before"]
    rows = byte_bpe.decode_documents(out).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & {*range(120)}) > 50 and not kept & {*range(120, 180)} and len(kept & {0, 180, 181}) <= 1
    for r in rows:
        assert r.text == (texts[r.doc_id] or "").replace("jane@host.com", "<email>") and r.ids_before == f"kept {r.doc_id}"


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), ["one"])
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert run(spark, f"{tmp_path}/empty").count() == 0
