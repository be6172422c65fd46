"""Fingerprints and their groups against plain versions that compare everything."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from promolens.llm import fingerprints

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    digests = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(d >> b & 1 for d in digests) > len(digests))


def _groups(values, ids):
    """The smallest id that each place reaches over values that differ in 3 bits or fewer."""
    group, changed = list(ids), True
    near = [[j for j, b in enumerate(values) if (a ^ b).bit_count() <= 3] for a in values]
    while changed:
        changed = False
        for i, others in enumerate(near):
            low = min(group[j] for j in others)
            if low < group[i]:
                group[i], changed = low, True
    return group


def test_documents_grouped_by_fingerprint(docs, texts, empty):
    values = [_plain(t) for _, t in texts]
    group = _groups(values, [i for i, _ in texts])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.similar_fingerprints(docs).collect()}
    assert got == {i: (f"{v:016x}", g) for (i, _), v, g in zip(texts, values, group)}
    assert fingerprints.similar_fingerprints(empty).count() == 0


def test_rows_without_or_with_the_same_doc_id(spark):
    rows = [(None, "a b c d"), (2, "a b c d"), (2, "a b c d"), (5, "other words here now"), (None, "alone with no name")]
    got = fingerprints.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 2), (2, 2), (2, 2), (5, 5)]


@pytest.mark.parametrize("most", [4096, 16])
def test_no_link_is_lost_in_crowds(spark, monkeypatch, most):
    """Chains and clouds of values that differ in a few bits, in groups above and below the limit."""
    monkeypatch.setattr(fingerprints, "GROUP", most)
    rng, values = random.Random(4), set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
            if rng.random() < 0.1:
                centre ^= 0b111 << rng.randrange(62)
    values = sorted(values)
    group = _groups(values, values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = fingerprints.near_fingerprints(spark.createDataFrame(signed, "fingerprint long").repartition(3)).collect()
    assert all(((r.doc_id ^ r.other) & (1 << 64) - 1).bit_count() for r in links)
    reach = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for r in links:
            a, b = r.doc_id % (1 << 64), r.other % (1 << 64)
            low = min(reach[a], reach[b])
            if reach[a] != low or reach[b] != low:
                reach[a] = reach[b] = low
                changed = True
    assert [reach[v] for v in values] == group
