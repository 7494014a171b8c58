"""The whole corpus pipeline over odd documents, and a run that goes on where it failed."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from memberflow.sources.tables import read_table


def test_stages_and_resumed_run(spark, medium_dir, scratch_dir, monkeypatch):
    chance = random.Random(6)
    benchmark = read_table(spark, medium_dir, "benchmark")
    passage = max((row.text or "" for row in benchmark.collect()), key=len)
    good = [row.text for row in read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels").where("quality = 1 and toxic = 0"), "doc_id").orderBy("doc_id").limit(60).collect()]
    sentence = lambda: " ".join("".join(chance.choices("abcdefghijklmnop", k=6)) for _ in range(60)).capitalize() + "."
    # Made-up documents: odd ones, copies, one with a passage of the benchmark, and plain ones.
    texts = [None, "", " \n", *good, good[0], "\n".join(sentence() for _ in range(4)) + "\n" + passage]
    rows = [(10**6 + n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    known = read_table(spark, medium_dir, "documents").join(read_table(spark, medium_dir, "labels"), "doc_id", "left_semi")
    known.write.mode("append").parquet(f"{scratch_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, medium_dir, name).write.parquet(f"{scratch_dir}/{name}.parquet")

    ran = []

    def watched(name, stage, fails):
        def call(*args):
            ran.append(name)
            if fails:
                raise InterruptedError("made-up stop")
            return stage(*args)
        return name, call

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, fails=n == 3) for n, stage in enumerate(stages)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/results")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, fails=False) for stage in stages])
    encoded = corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/results")
    names = [name for name, _ in stages]
    assert ran == [*names[:4], *names[3:]]
    kept = {row.doc_id for row in encoded.collect()}
    assert len(kept) > 100 and set(docs.columns) < set(encoded.columns)
    assert 10**6 + len(texts) - 1 not in kept
    assert corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/results").count() == len(kept) and len(ran) == 6
