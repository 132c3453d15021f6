"""Quality scores on held-out texts, embedding links against all pairs, and archive round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from revlens.llm.embedding_links import Shard, SmallWorld, linked_embeddings
from revlens.llm.quality import score_quality
from revlens.llm.web_archive import CaptureIndex, archive_pages, read_records, url_key, write_archives


def test_quality_is_learned_from_text(spark):
    """Made-up texts: good ones are plain words, bad ones carry symbols or repeat one word."""
    rng = random.Random(1)
    words = ["the", "of", "and", *[f"{a}{b}" for a in "bcdfg" for b in ("ane", "ole", "ish", "ust")]]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text = [w + "$$$" for w in text] if i % 8 else [text[0]] * 60
        rows.append((i, " ".join(text), "old"))
    rows += [(600, None, "x"), (601, "", "x"), (602, "the and " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(599, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] > 0.5) == (i % 4 != 0) for i in range(300, 600)]) > 0.97
    kept = score_quality(docs, labels.limit(0), into="quality").collect()
    assert {r.quality for r in kept} == {0.5} and {r.score for r in kept} == {"old", "x"}
    assert score_quality(docs.limit(0), labels).collect() == []


@pytest.mark.parametrize("shard_rows, guest_shards", [(8192, 8), (60, 8), (60, 1), (40, 2)])
def test_embedding_links_match_all_pairs(spark, monkeypatch, shard_rows, guest_shards):
    monkeypatch.setattr("revlens.llm.embedding_links.GUEST_SHARDS", guest_shards)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.1).tolist() for i in range(400)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(400 + i, vectors[i], i % 2) for i in range(20)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(510, vectors[0], None)]
    unit = np.array([r[1] for r in rows[:420]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:420]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    reach = linked.astype(int)
    for _ in range(9):
        reach = (reach @ reach > 0).astype(int)
    expected = {i: (int(linked[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(420)}
    expected |= {r[0]: (0, r[0]) for r in rows[420:]}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = linked_embeddings(df, 0.98, shard_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert linked_embeddings(df.limit(0)).collect() == []


@pytest.mark.parametrize("enough", [64, 10**9])
def test_links_that_a_narrow_beam_misses_are_found(monkeypatch, enough):
    walk = SmallWorld.within

    def within(self, query, least, beam):
        """Finds small groups with a wide beam only, or never."""
        found = walk(self, query, least, beam)
        return found if beam >= enough or len(found) > 50 else found[:0]

    monkeypatch.setattr(SmallWorld, "within", within)
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(51, 32)), [400, *[2] * 50], axis=0)
    members = centres + rng.normal(size=centres.shape) * 0.02
    members /= np.linalg.norm(members, axis=1, keepdims=True)
    guests = rng.normal(size=(200, 32))
    guests[1] = members[450]
    guests /= np.linalg.norm(guests, axis=1, keepdims=True)
    for vectors in (members, guests):
        shard = Shard(np.arange(500), np.ones(500, int), members, 0.98)
        expected = set(zip(*(x.tolist() for x in np.nonzero(vectors @ members.T >= 0.98))))
        assert set(zip(*(x.tolist() for x in shard.links(vectors)))) == expected


PAGES = [
    (1, "http://www.Example.com/a?q=1", "<p>one</p>"), (2, "https://www.example.com/a?q=1", "<p>one</p>"), (3, None, "ü" * 50_000),
    (4, "http://b.org", None), (5, "http://b.org", ""), (6, "not a url\nat all", "x"), (7, "http://[bad", "y\r\n\r\nz"),
]


def test_pages_come_back_from_the_archives(spark):
    pages = spark.createDataFrame([*PAGES, (None, "u", "h")], "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in archive_pages(spark, pages).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    for page_id, _, html in PAGES:
        payload, record = (html or "").encode(), got[page_id]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.refers_to == {1: 2, 4: 5}.get(page_id)
        assert record.payload == (None if page_id in (1, 4) else payload)
    long_only = archive_pages(spark, pages, min_revisit_bytes=5).where("record_type = 'revisit'")
    assert [r.page_id for r in long_only.collect()] == [1]
    assert archive_pages(spark, pages.limit(0)).collect() == []


def test_lookup_finds_all_captures_across_blocks(spark):
    rows = [(i, f"http://h{i % 50}.net/p" if i % 3 else "http://hot.net/", f"page {i}") for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    index = CaptureIndex.build(write_archives(pages), block_rows=16)
    wanted = spark.createDataFrame([("http://hot.net/",), ("http://h7.net/p",), ("http://none.net/",)], "url string")
    got = {r.page_id: bytes(r.payload) for r in read_records(index.find(wanted)).collect()}
    assert got == {i: h.encode() for i, u, h in rows if u in ("http://hot.net/", "http://h7.net/p")}


def test_lookup_finds_the_keys_behind_one_that_fills_many_blocks(spark):
    # Of 8 index files with 200 captures each, the last that holds the common URL starts with 3 of it.
    urls = [f"http://a{i}.net/" for i in range(276)] + ["http://m.net/"] * 727 + [f"http://z{i}.net/" for i in range(597)]
    rows = [(i, u, f"page {i}") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # so that the index has several files
    try:
        index = CaptureIndex.build(write_archives(pages), block_rows=7)
        assert index.directory.select("file").distinct().count() == 8
        assert sorted(r.page_id for r in index.find(pages).collect()) == list(range(1600))
    finally:
        spark.conf.set(merging, before)


def test_url_keys_put_hosts_together():
    assert url_key("HTTP://user@WWW.Example.com:80/Path?Q") == "com,example,www)/Path?Q"
    assert url_key(None) == "-"
