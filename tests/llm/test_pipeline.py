"""The whole pipeline over a small table."""

from __future__ import annotations

import random

import corpus_pipeline
from promolens.llm.blocks import in_blocks


def test_pipeline_packs_one_document_of_each_kind(spark, scratch):
    """Made-up documents: four texts, each with a copy and a near copy, and three without letters."""
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(200)) for _ in range(4)]
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(10 + k, t.replace(" ", "\n")) for k, t in enumerate(texts)] + [(20 + k, t + " end") for k, t in enumerate(texts)]
    rows += [(30, None), (31, "12 34"), (32, "")]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == [0, 1, 2, 3]
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))


def test_blocks_divide_text_and_not_rows(spark):
    """Nine tenths of the text lie in a tenth of the documents."""
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', if(id < 400, 1000, 10)) AS text").repartition(5)
    sizes = [r[0] for r in in_blocks(docs).selectExpr("block", "length(text) AS n").groupBy("block").sum("n").select("sum(n)").collect()]
    share, cell = 436000 / 8, 1000 * 4000 / 64
    assert sum(sizes) == 436000 and max(sizes) <= share + 1.2 * cell
