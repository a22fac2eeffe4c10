"""The whole corpus pipeline on a few made-up documents."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_texts import prose
from tripmart.llm import bpe
from tripmart.llm.jobs import ranks_path


def test_pipeline_cleans_and_tokenises(spark):
    insults = " you grumblewort" * 3
    passage = prose(999, 60)
    texts = {i: prose(i, 80) + (insults if i % 4 == 0 else "") for i in range(400)}
    texts |= {401: texts[1], 402: texts[2] + " more", 403: prose(403, 50) + "\n" + passage, 404: prose(404, 50) + "\n" + passage, 405: None, 406: ""}
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", "web", len(t or ""), "kept?") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, prediction string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 400").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens"]
    got = {r.doc_id: r for r in out.collect()}
    assert {r.prediction for r in got.values()} == {"kept?"}
    assert got.keys() == {i for i in texts if i >= 400 or i % 4} - {401, 402}
    assert passage in got[403].text and passage not in got[404].text and texts[404].startswith(got[404].text.strip())
    decoded = bpe.decode(out.select("doc_id", "token_ids"), ranks_path()).collect()
    assert all(bytes(r.decoded).decode() == (got[r.doc_id].text or "") for r in decoded)
