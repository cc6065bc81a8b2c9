"""The corpus pipeline on a few texts made up for the test."""

from __future__ import annotations

import os
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline
from punchcard.llm import jobs


def test_pipeline_keeps_one_clean_copy_and_no_texts_in_between(spark):
    told = "The old mill by the river ground its last flour in the spring, and {} came to see the wheel stand still at noon."
    texts = [told.format("everybody") + " Nobody in the village had thought that such a day would come so soon.",
             "WIN!! NOW!! CALL!! " * 20, None,
             "Far up in the hills a shepherd counted the same forty sheep every evening, and every evening he wrote the number "
             "in a small green book that his daughter had given him before she left for the city by the sea."]
    folder = tempfile.mkdtemp(prefix="punchcard-corpus-")
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, texts[0]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    got = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, folder).collect()}
    own = Tokenizer.from_file(jobs.tokenizer_file())
    assert got and set(got) <= {0, 3, 4} and not {0, 4} <= set(got)
    assert all(n == len(own.encode(rows[i][1], add_special_tokens=False).ids) for i, n in got.items())
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    newest = max((e for e in os.scandir(root.removeprefix("file:")) if e.name.startswith("corpus-pipeline-")), key=lambda e: e.stat().st_mtime)
    assert os.listdir(newest.path) == [str(len(corpus_pipeline.STAGES) - 1)]
