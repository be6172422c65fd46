"""Stored ids, packing, mixing, languages, neighbours and URL verdicts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.llm import encoding, language, mixing, packing, token_store, url_filter
from promolens.llm.encoding import tokenizer_file
from promolens.session import work_folder


def _ids(name, texts, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], dtype="<u4") for i, t in texts}


def test_ids_read_back_from_files(spark, docs, texts, empty):
    path, start, expected = work_folder(spark, "ids"), 0, {}
    for i, ids in sorted(_ids("byte_bpe_50k.json", texts, 2).items()):
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_ids(docs, path, tokenizer_file("byte_bpe_50k.json"), 2)
    assert {r[0]: tuple(r[1:]) for r in token_store.read_ids(spark, path).collect()} == expected
    ids = np.arange(150_000, dtype="<u4") * 31
    assert (token_store.from_planes(token_store.to_planes(ids)) == ids).all()
    token_store.write_ids(empty, path + "-empty", tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_store.read_ids(spark, path + "-empty").count() == 0


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_agrees_with_the_library(name, spaces):
    """Made-up texts of letters, symbols and blanks that encoders treat in their own way."""
    parts = ["a", "B", "The", " the", "é", "À", "ß", "İ", "ς", "ŉ", "'s", "'", "~", ".", "...", "_", "12", "½", "中", "\u0301", "\u200b",
             "\n", " ", "  ", "\t", "\xa0", "\r\n", "\x1c", "\0", "\x85", "\u2028", "<|", "|>", "<|endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(10_000)]
    encode = encoding.TextEncoder(tokenizer_file(name), spaces, max_known=2_000)
    for i in range(0, len(texts), 500):
        expected = encode.tokenizer.encode_batch(texts[i:i + 500], add_special_tokens=False)
        assert encode(texts[i:i + 500]) == [np.array(e.ids, dtype="<u4").tobytes() for e in expected]


def test_packed_pieces_are_whole_and_gapless(docs, texts, empty):
    got, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 1).collect():
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in _ids("word_bpe_49k.json", texts, 1).items():
        cuts = [ids[k:k + 4096] for k in range(0, len(ids), 4096)]
        assert sorted(got[i]) == [(k, 4096 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)]
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert packing.pack(empty, tokenizer_file("word_bpe_49k.json"), 1).count() == 0


@pytest.mark.parametrize("counts", [{4: 7, 5: 3, 6: 2, 1: 4}, {10: 2, 9: 3, 1: 1}, {5: 5}, {3: 10, 4: 1}, {}])
def test_plan_places_every_piece_once(counts):
    used, placed = defaultdict(int), defaultdict(int)
    for length, n, first, offset in packing.plan_sequences(counts, 10).tolist():
        placed[length] += n
        for s in range(first, first + n):
            assert used[s] == offset
            used[s] += length
    assert placed == counts and all(v <= 10 for v in used.values())


def _fewest(lengths, capacity):
    """The least number of sequences, by trying every way of sharing them."""
    best = len(lengths)

    def place(k, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if k == len(lengths):
            best = len(gaps)
            return
        for g in {g for g in gaps if g >= lengths[k]}:
            rest = list(gaps)
            rest.remove(g)
            place(k + 1, [*rest, g - lengths[k]])
        place(k + 1, [*gaps, capacity - lengths[k]])

    place(0, [])
    return best


def test_plan_needs_hardly_more_than_the_fewest_sequences():
    rng, more = random.Random(2), 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = packing.plan_sequences({n: lengths.count(n) for n in lengths}, 20)
        extra = int((plan[:, 1] + plan[:, 2]).max()) - _fewest(lengths, 20)
        assert 0 <= extra <= 1
        more += extra
    assert more <= 15


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    sources, of = defaultdict(list), {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        assert r.taken == r.copies * r["size"] and r.copies <= 3
        sources[of[r.doc_id]].append(r)
    for rs in sources.values():
        assert sum(r["size"] for r in rs) == rs[0].source_size
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= max(r["size"] for r in rs) / 2 + 1e-6
    assert sum(rs[0].target for rs in sources.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix(empty).count() == 0


def test_languages_of_held_out_documents(spark, sf_medium, docs, empty):
    rows = language.document_languages(spark, sf_medium)
    known = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    right = [r.lang_pred == r.lang for r in rows.join(known, "doc_id").where("held_out AND lang IS NOT NULL").collect()]
    assert sum(right) / len(right) > 0.97
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn_prototypes(docs)).collect()}
    blank = {r.doc_id for r in docs.where(r"text IS NULL OR NOT text RLIKE '\\p{L}'").collect()}
    assert {i for i, p in got.items() if p == "und"} == blank
    assert language.identify(empty, language.learn_prototypes(empty)).count() == 0


def test_url_verdicts(spark):
    urls = [(1, "https://www.Example.com/en/a?x"), (2, "http://m.example.com/en/"), (3, "http://a.net/fr/x#y"), (4, "http://bad.org/x"),
            (5, "http://good.org/x"), (6, None), (7, "no scheme"), (8, "http://example.com?q=/en/"), (9, "http://notexample.com/en/"), (9, None)]
    outcomes = [("http://bad.org/1", True)] * 40 + [("http://good.org/1", False)] * 40 + [("http://new.org/1", True), (None, None)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(outcomes, "url string, bad boolean")).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in got) == sorted([
        (1, "www.example.com", "/en/a", "www.example.com/en/", "allow"), (2, "m.example.com", "/en/", "example.com/en/", "block"),
        (3, "a.net", "/fr/x", "net/fr/", "block"), (4, "bad.org", "/x", "", "block"), (5, "good.org", "/x", "", "allow"),
        (6, "", "", "", "allow"), (7, "", "", "", "allow"), (8, "example.com", "", "", "allow"),
        (9, "notexample.com", "/en/", "com/", "allow"), (9, "", "", "", "allow")])


def test_hosts_blocked_by_their_pages(spark):
    """Made-up pages: one host has spam in its name, one in its text, one junk text, the others neither."""
    plain, spam = "<p>the rain fell on the old town</p>", "<p>casino bonus and free poker for the old town</p>"
    hosts = {"casino-win.org": plain, "blog.lucky.org": spam, "junk.net": "<p>BUY!!! NOW!!! the</p>", "news.org": plain, "essex.org": plain}
    hosts |= {f"site{k}.net": plain for k in range(20)}
    rows = [(k, f"https://{host}/a/{k}", html) for host, html in hosts.items() for k in range(8)]
    rows += [(8, "https://news.org/a/8", spam), (9, "https://news.org/a/9", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, url_filter.page_outcomes(pages), rules=(("none.example/", "block"),))
    assert {r.host for r in got.where("verdict = 'block'").collect()} == {"casino-win.org", "blog.lucky.org", "junk.net"}


def test_sites_under_suffixes_of_several_labels(spark):
    known = {"www.spam.co.uk": ("co.uk", "spam.co.uk"), "m.spam.co.uk": ("co.uk", "spam.co.uk"), "a.b.github.io": ("github.io", "b.github.io"),
             "a.news.org": ("org", "news.org"), "co.uk": ("co.uk", "co.uk"), "x.shop.any.ck": ("any.ck", "shop.any.ck"),
             "a.www.ck": ("ck", "www.ck"), "ck": ("ck", "ck"), "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in known], "host string")
    got = hosts.select("host", url_filter.suffix_and_domain(hosts["host"]).alias("part")).collect()
    assert {r.host: tuple(r.part) for r in got} == known
    outcomes = [(f"www.spam{k}.co.uk", True) for k in range(3)] * 30 + [(f"www.news{k}.co.uk", False) for k in range(9)] * 30
    outcomes += [("m.spam1.co.uk", None), ("m.news1.co.uk", None)]
    rates = {r.host: r.bad_rate for r in url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert rates["m.spam1.co.uk"] > 0.9 and rates["m.news1.co.uk"] < 0.1


def test_documents_kept_by_language(spark):
    """Made-up languages of a few syllables, and texts in neither of them."""
    rng = random.Random(3)
    languages = {"aa": ["ba", "lo", "mi", "ne"], "bb": ["strk", "ovu", "zhy", "ek"]}
    rows = [(k, " ".join("".join(rng.choices(languages[lang], k=3)) for _ in range(60)), lang)
            for k, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(200, "qxw jjf qpx wfq xjq", "aa"), (201, "12 -- 7", "aa"), (202, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.keep_identified(docs).collect()}
    assert len(kept) >= 119 and kept <= set(range(120))
    unlabelled = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in unlabelled.collect()} == {*range(120), 200}
