"""The stages from documents to training batches on small invented tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_each_stage_takes_effect_and_leaves_only_the_result(spark, tmp_path):
    draw = random.Random(6)
    words = [f"word{k}" for k in range(2_000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(80)
    good = [(k, prose(120)) for k in range(300)]
    flawed = [(1_000 + k, "awful stuff " * 40 + prose(10)) for k in range(100)]
    copies = [(2_000, good[5][1]), (2_001, good[5][1].upper())]
    sharing = [(3_000, prose(60) + " " + passage), (3_001, passage + " " + prose(70)), (3_002, None), (3_003, "")]
    rows = [(k, t, "en", f"site{k // 1_000 == 1}", len(t or "")) for k, t in good + flawed + copies + sharing]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, 0) for k, _ in good[::2]] + [(k, 0, 1) for k, _ in flawed[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    tables = lambda: {name for name in os.listdir(folder) if name.startswith(("corpus-", "stored-"))}
    before = tables()
    packed = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(tables() - before) == 1
    assert not {k for k, _ in flawed} & set(packed) and {k for k, _ in good} <= set(packed)
    assert not {2_000, 2_001} & set(packed)
    assert packed[3_000]["n_tokens"] == 140 and packed[3_001]["n_tokens"] == 70 and passage not in packed[3_001]["text"]
    assert all(packed[k]["text"] == t for k, t in good)
