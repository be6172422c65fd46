"""Periodic runs against a plain version that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from promolens.llm import periodic_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(words, least=12):
    """(start, length, period) of every run, by start and period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_invented_texts():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 6)):
            text = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.choice((0, 1, 5, 12, 20, 60, 150)))]
            if text and rng.random() < 0.5:
                a = rng.randrange(len(text))
                q = 1 + (len(text) - a) // rng.randint(2, 9)
                text = [text[i] if i < a else text[a + (i - a) % q] for i in range(len(text))]
            texts.append(text)
        found = periodic_runs.runs(np.array(sum(texts, []), dtype=np.int64), np.array([len(t) for t in texts]))
        assert [tuple(r) for r in found.tolist()] == [(k, *r) for k, t in enumerate(texts) for r in _plain(t)]


def test_documents_and_what_is_left_of_them(spark, docs, texts, empty):
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts:
        words = WORDS.findall(text or "")
        runs, row = _plain(words), got[doc_id]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert periodic_runs.run_report(empty).count() == 0
    twice = spark.createDataFrame([(None, "a b " * 9), (None, "a b " * 9)], "doc_id long, text string")
    assert [tuple(r.runs[0]) for r in periodic_runs.find_runs(twice).collect()] == [(0, 18, 2)] * 2
