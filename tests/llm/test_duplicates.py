"""Near and exact duplicates and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from revlens.llm import repeated_passages, simhash
from revlens.llm.exact_dedup import exact_duplicates
from revlens.llm.repeated_passages import remove_repeated_passages
from revlens.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, component_id string, n long"


def _docs(spark, texts):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts(seed=0, n=60):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    near = [" ".join(t.split()[:-1] + ["changed"]) for t in base[:20]]
    odd = [None, "", "  \n", "ÄB c", "äb c", "A b", "a B", "same Text", "SAME text", "same text", "w1 " * 30_000]
    return list(enumerate(base + near + odd + base[:5]))


def _components(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


@pytest.mark.parametrize("slice_rows", [8192, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, slice_rows):
    texts = _texts()
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in texts}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = _components(prints, links)
    monkeypatch.setattr(simhash, "SLICE_ROWS", slice_rows)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 10


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  brown fox\tjumps over the lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) == bits
    assert simhash.fingerprint(b"\x20\n", 4) == 0
    assert simhash.fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest("two words", 42)


@pytest.mark.parametrize("local_bytes", [64 << 20, 100])
def test_exact_duplicates_keep_the_largest_id(spark, monkeypatch, local_bytes):
    monkeypatch.setattr("revlens.llm.exact_dedup.LOCAL_BYTES", local_bytes)
    texts = _texts(1)
    groups = defaultdict(list)
    for i, t in texts:
        groups["".join(c.lower() if c.isascii() else c for c in t or "")].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_duplicates(_docs(spark, [*texts, (None, "no id")])).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(texts)


def test_repeated_rows_of_a_document_stay_together(spark):
    got = exact_duplicates(_docs(spark, [(1, "a"), (1, "a"), (2, "A"), (3, "b")])).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True)]


def test_bytes_that_are_no_valid_utf8_lose_no_document(spark):
    """Made-up damaged texts: a lone 0xFF byte between letters."""
    docs = spark.range(8).selectExpr("id as doc_id", "cast(if(id % 2 = 0, X'4142FF43', X'6162FF63') as string) as text")
    digest = hashlib.sha256(b"ab\xffc").hexdigest()
    got = sorted(tuple(r) for r in exact_duplicates(docs.repartition(4)).collect())
    assert got == [(i, 7, 8, i == 7, digest) for i in range(8)]
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert {(r.doc_id, r.n_bytes) for r in remove_repeated_passages(docs).collect()} == {(i, 4) for i in range(8)}


@pytest.mark.parametrize("slice_rows", [32768, 2])
def test_repeated_passages_match_all_windows(spark, slice_rows):
    rng, length = random.Random(4), 80
    passage = "".join(rng.choices("abcdeé ", k=150))
    texts = []
    for i in range(40):
        text = "".join(rng.choices("abcdefgh ", k=rng.randint(0, 300)))
        at = rng.randint(0, len(text))
        texts.append((i, text[:at] + passage[rng.randint(0, 60) :] * (i % 3) + text[at:]))
    texts += [(40, None), (41, ""), (42, "z" * 300), (43, texts[1][1]), (44, "xy" * 100)]
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    expected = {}
    for i, b in data.items():
        gone = {j for k in range(len(b) - length + 1) if seen[b[k : k + length]] > 1 for j in range(k, k + length)}
        expected[i] = (len(b), len(gone), bytes(c for j, c in enumerate(b) if j not in gone))
    got = remove_repeated_passages(_docs(spark, texts), length, slice_rows).collect()
    assert {r.doc_id: (r.n_bytes, sum(x.stop - x.start for x in r.removed), bytes(r.kept)) for r in got} == expected


def test_long_uniform_texts_are_lined_up_once(spark):
    rule, table = "-" * 79, "ab|cd\n" * 40
    texts = ["z" * 3_000_000, "z" * 79 + "y", "x" + "z" * 80 + "x", rule, rule + "-", table * 9, table[3:87], "q" + table[1:80], table[:60] + "-" * 500 + table[:70]]
    data = {i: t.encode() for i, t in enumerate(texts)}
    seen = Counter(b[k : k + 80] for b in data.values() for k in range(min(len(b), 9000) - 79))
    expected = {i: len({j for k in range(len(b) - 79) if seen[b[k : k + 80]] > 1 for j in range(k, k + 80)}) for i, b in data.items()}
    got = remove_repeated_passages(_docs(spark, enumerate(texts)), 80).collect()
    assert {r.doc_id: sum(x.stop - x.start for x in r.removed) for r in got} == expected
    found, spans = repeated_passages.without_periods(data[0], repeated_passages.anchors(data[0], 80), 80)
    assert len(found[0]) == 1 and spans.tolist()[0] == [0, 3_000_000]


def test_passages_that_end_in_nul_bytes_are_repeated():
    text = bytes(random.Random(7).choices(range(97, 123), k=71))
    data = [text + bytes(9), text, text + bytes(9)]  # made-up segments; the padding of the second looks like NUL bytes
    twice, _ = repeated_passages.AlignedSuffixes(data, np.zeros(3, int), np.zeros(3, int), 80).repeats()
    assert twice.any(axis=1).tolist() == [True, False, True]


def test_long_texts_are_anchored_alike_in_any_chunk(monkeypatch):
    rng = random.Random(2)
    text = bytes(rng.choices(range(256), k=5000))
    whole = repeated_passages.anchors(text, 100)
    monkeypatch.setattr(repeated_passages, "CHUNK", 700)
    assert set(whole[3].tolist()) == set(repeated_passages.anchors(text, 100)[3].tolist())


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, remove_repeated_passages])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(_docs(spark, []).limit(0)).collect() == []
