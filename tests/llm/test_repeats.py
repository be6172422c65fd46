"""Copies and repeats against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from promolens.llm import exact_dedup, language, mixing, near_copies, repeated_bytes, repeated_words
from promolens.session import work_folder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def _covered(units, width, seen):
    gone = [False] * len(units)
    for i in range(len(units) - width + 1):
        window = tuple(units[i:i + width])
        if window in seen:
            gone[i:i + width] = [True] * width
        seen.add(window)
    return gone


def test_repeated_passages(docs, texts, empty):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts, key=lambda t: t[0]):
        words = WORDS.findall(text or "")
        gone = _covered(words, 20, seen)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert _by_id(repeated_words.remove_repeats(docs), "n_words", "n_removed", "kept_sha256") == expected
    assert repeated_words.remove_repeats(empty).count() == 0


def test_repeated_strings(docs, texts, empty):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts, key=lambda t: t[0]):
        raw = (text or "").encode()
        gone = _covered(raw, 100, seen)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[doc_id] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = _by_id(repeated_bytes.remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == expected
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_similar_documents(docs, texts, empty):
    sets = {}
    for doc_id, text in texts:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = _by_id(near_copies.similar_documents(docs, 3, 90), "n_shingles", "component_id")
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_copies.similar_documents(empty).count() == 0


def test_exact_copies_and_a_continued_index(spark, docs, texts, empty):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    first = {}
    for i in sorted(normal):
        first.setdefault(normal[i], i)
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "index"), 3)
    got = _by_id(index.add(docs), "keep_id", "group_size", "kept", "text_sha256")
    assert got == {i: (first[t], list(normal.values()).count(t), first[t] == i, hashlib.sha256(t.encode()).hexdigest())
                   for i, t in normal.items()}
    again = index.add(docs.selectExpr("doc_id + 10000 AS doc_id", "text"))
    assert again.where("kept").count() == 0 and index.rows().count() == len(first)
    assert index.add(empty).count() == 0
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_an_index_is_continued_under_another_partition_setting(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(400)], "doc_id long, text string")
    location, before = work_folder(spark, "index"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert exact_dedup.drop_exact_copies(docs, location).count() == 400
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        assert exact_dedup.drop_exact_copies(docs.selectExpr("doc_id + 1000 AS doc_id", "text"), location).count() == 0
        with pytest.raises(ValueError, match="buckets"):
            exact_dedup.DigestIndex(spark, location, 7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rows_that_repeat_a_document(spark):
    """Made-up rows: a document given three times, and two texts under one doc_id."""
    words = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(6)]
    rows = [(1, words[0], "a")] * 3 + [(2, words[0], "a"), (3, words[1], "a"), (3, words[2], "b"), (4, words[2] + " end", "b"), (5, words[3], "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    once = sorted([rows[0], *rows[4:]])
    assert sorted(map(tuple, exact_dedup.drop_exact_copies(docs).collect())) == once
    added = exact_dedup.DigestIndex(spark, work_folder(spark, "index"), 3).add(docs).collect()
    assert len(added) == len(rows) and sum(r.kept for r in added) == len(once)
    assert sorted(map(tuple, near_copies.keep_one_of_each(docs).collect())) == sorted([rows[0], *rows[4:6], rows[7]])
    groups = near_copies.similar_documents(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups)) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (5, 5)]
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    assert mixing.take_mix(docs).count() == sum(r.copies for r in mixed) <= 3 * len(rows)


def test_edges_of_a_passage_that_all_share(spark, monkeypatch):
    """Made-up texts around one passage: no suffix array grows with their number."""
    sort, most = repeated_bytes.repeated_strings, 4000

    def bounded(segments, length):
        assert sum(len(s) + 1 for s in segments) <= most
        return sort(segments, length)

    monkeypatch.setattr(repeated_bytes, "ARRAY_BYTES", most)
    monkeypatch.setattr(repeated_bytes, "repeated_strings", bounded)
    rng = random.Random(8)
    passage, *own = ["".join(rng.choices("abcdefgh ", k=150)) for _ in range(121)]
    rows = [(k, own[k % 50] + passage + own[k + 60]) for k in range(60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        gone = _covered(text.encode(), 100, seen)
        expected[doc_id] = (sum(gone), hashlib.sha256(bytes(b for b, g in zip(text.encode(), gone) if not g)).hexdigest())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _by_id(repeated_bytes.remove_repeated_bytes(docs), "n_removed", "kept_sha256") == expected


def test_documents_without_or_with_the_same_doc_id(spark):
    """Made-up rows: a passage first under no doc_id, then twice under the same one."""
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(3, passage + " end"), (3, passage), (None, passage), (9, None)], "doc_id long, text string").repartition(3)
    words = repeated_words.remove_repeats(docs).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(str, map(tuple, words))) == sorted(map(str, [(3, 41, 40), (3, 40, 40), (None, 40, 0), (9, 0, 0)]))
    size = len(passage)
    found = repeated_bytes.remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(3, size + 4, size), (3, size, size), (None, size, 0), (9, 0, 0)]))
    prototypes = language.learn_prototypes(spark.createDataFrame([("en", passage)], "lang string, text string"))
    assert sorted(str(r.doc_id) for r in language.identify(docs, prototypes).collect()) == ["3", "3", "9", "None"]


def test_the_mix_of_repeated_documents_is_the_same_again(spark):
    docs = spark.range(4000).selectExpr("id % 2000 AS doc_id", "repeat('w ', 1 + int(id % 7)) AS text", "concat('s', id % 3) AS source")
    first, second = (sorted(map(tuple, mixing.mix(docs.repartition(n)).collect())) for n in (3, 11))
    assert first == second
