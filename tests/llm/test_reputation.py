"""Page quality on held-out labels, and host reputations against a plain calculation."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from promolens.llm import text_quality, url_filter


def test_junk_is_told_from_prose_on_held_out_documents(spark, sf_medium):
    docs, labels = (spark.read.parquet(os.path.join(sf_medium, f"{n}.parquet")) for n in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = text_quality.learn_junk(docs, labels.where(~held_out))
    judged = docs.join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id")
    right = judged.select((text_quality.is_junk(F.coalesce("text", F.lit("")), weights) == (F.col("quality") == 0)).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] >= 0.9


def test_nothing_is_learnt_from_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(2, 1), (None, 0)]):
        assert text_quality.learn_junk(docs, spark.createDataFrame(labels, "doc_id long, quality int")) == []


def test_rates_are_shrunk_from_level_to_level(spark):
    """Made-up outcomes of hosts under two suffixes, from one page to hundreds."""
    rng = random.Random(2)
    pages = []
    for k in range(24):
        host, rate = f"h{k % 3}.site{k // 3}.{'com' if k % 2 else 'co.uk'}", rng.choice((0.02, 0.1, 0.7))
        pages += [(host, rng.random() < rate) for _ in range(rng.choice((1, 4, 60, 300)))]
    pages.append(("site0.com", None))

    def part(host, labels):
        return ".".join(host.split(".")[-labels:])

    names = {h: ("", part(h, 2 if h.endswith("co.uk") else 1), part(h, 3 if h.endswith("co.uk") else 2), h) for h, _ in pages}
    judged = [(names[h], bad) for h, bad in pages if bad is not None]
    mean = {"": (sum(b for _, b in judged) + 1) / (len(judged) + 2)}
    for level in (1, 2, 3):
        groups = defaultdict(lambda: [0, 0])
        for name in names.values():
            groups[name[level - 1], name[level]]
        for name, bad in judged:
            groups[name[level - 1], name[level]][0] += 1
            groups[name[level - 1], name[level]][1] += bad
        spread = sum((k - n * mean[up]) ** 2 - n * mean[up] * (1 - mean[up]) for (up, _), (n, k) in groups.items())
        possible = sum(n * (n - 1) * mean[up] * (1 - mean[up]) for (up, _), (n, k) in groups.items())
        weight = min(max(1 / max(spread / possible, 1e-3) - 1, 1), 1000)
        mean = {own: (k + mean[up] * weight) / (n + weight) for (up, own), (n, k) in groups.items()}
    got = url_filter.host_reputation(spark.createDataFrame(pages, "host string, bad boolean").repartition(5)).collect()
    assert {r.host for r in got} == set(mean)
    for r in got:
        assert abs(r.bad_rate - mean[r.host]) < 1e-9 and 0 <= r.low <= r.bad_rate


def test_no_pages_give_no_verdicts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, host string, verdict string")
    assert url_filter.judge_urls(pages, url_filter.page_outcomes(pages)).count() == 0
    one = spark.createDataFrame([(1, None, None, "x", "y")], pages.schema)
    assert [r.verdict for r in url_filter.judge_urls(one, url_filter.page_outcomes(one)).collect()] == ["allow"]
