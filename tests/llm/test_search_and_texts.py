"""Nearest vectors, fill-in-the-middle texts and spelling variants against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from revlens.llm.fill_in_middle import UnitIndex, fill_in_middle, restore_documents
from revlens.llm.permutation_index import PermutationIndex, nearest_vectors
from revlens.llm.spelling_variants import spelling_variants


def _nearest(vectors, query_id, k):
    scores = sorted((-float(np.dot(v, vectors[query_id])), i) for i, v in vectors.items() if i != query_id and len(v) == len(vectors[query_id]))
    return [i for _, i in scores[:k]]


@pytest.mark.parametrize("shard_rows, asked_rows", [(16384, 65536), (150, 40)])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, shard_rows, asked_rows):
    monkeypatch.setattr("revlens.llm.permutation_index.ASKED_ROWS", asked_rows)
    rng = np.random.default_rng(3)
    made = rng.integers(-9, 9, (700, 12)) * rng.choice([1.0, 1.0, 5.0], 700)[:, None]  # of unequal length
    made[100:400] = made[100] * 9  # a very common vector, longer than all others
    vectors = {i: v for i, v in enumerate(made)} | {900: np.ones(5), 901: np.ones(5)}
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(800 + i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 12, "x"), (5, made[5].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)
    got = nearest_vectors(df, df.where("vec_id % 4 = 0"), 7, shard_rows).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id]) and r.score == float(np.dot(vectors[r.query_id], vectors[r.vec_id]))
    expected = {i: _nearest(vectors, i, 7) for i in vectors if i % 4 == 0 and (i > 800 or made[i].any())}
    assert found.keys() == expected.keys()
    assert found[100] == [*range(101, 108)] and found[900] == [901]
    assert np.mean([len({*found[i]} & {*expected[i]}) / len(expected[i]) for i in expected]) >= 0.97
    assert nearest_vectors(df.limit(0), df).collect() == []


def test_the_index_compares_as_many_vectors_as_its_audit_needs():
    vectors = np.random.default_rng(4).normal(size=(5000, 48))
    own, nobody = np.arange(0, 5000, 50), np.full(100, -1)
    index = PermutationIndex(vectors, 10)
    index.audit(vectors[own], own)
    assert 4 * 10 < index.compared < 5000
    true = np.argsort(-(vectors[own] @ vectors.T), axis=1)[:, :10]
    found = index.search(vectors[own], nobody)
    assert np.mean([len({*t} & {*f}) / 10 for t, f in zip(true.tolist(), found)]) > 0.9


TEXT = "Some words, größe 日本 𝒜x! "


def test_unit_ends_are_those_of_the_pattern():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices("aZz@[`{é日𝒜 \n9", k=rng.randint(0, 40)))
        units, at = re.findall(r"[A-Za-z]+|[^A-Za-z]", text), 0
        index = UnitIndex(text.encode())
        assert len(index) == len(units)
        for k, unit in enumerate([*units, ""]):
            assert index.end(k) == at
            at += len(unit.encode())


def test_documents_are_cut_between_units_and_restored(spark):
    rng = random.Random(6)
    texts = [None, "", "a<M>b", "long " * 200_000] + ["".join(rng.choices(TEXT, k=rng.randint(1, 90))) for _ in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string").repartition(3)
    got = restore_documents(fill_in_middle(docs)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    forms = Counter(r.form for r in got)
    assert forms["psm"] > forms["spm"] > 0 and forms["plain"] > 3
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert r.n == len(units) and bytes(r.restored) == text.encode()
        if r.doc_id is None:
            continue
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        if not text or "<M>" in text or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, bytes(r.output)) == ("plain", None, None, text.encode())
            continue
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, bytes(r.output).decode(), r.prefix_chars, r.middle_chars) == (*expected, len(prefix), len(middle))
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_damaged_texts_are_restored(spark):
    """Made-up texts with bytes that are no valid UTF-8."""
    docs = spark.range(50).selectExpr("id as doc_id", "cast(X'4142FF43C320' as string) as text")
    assert {bytes(r.restored) for r in restore_documents(fill_in_middle(docs)).collect()} == {b"AB\xffC\xc3 "}


@pytest.mark.parametrize("markers", [(b"<P>", b"<P>", b"<M>"), (b"aba", b"<S>", b"<M>"), (b"<P>", b">S>", b"<M>"), (b"", b"<S>", b"<M>")])
def test_markers_that_can_overlap_are_refused(spark, markers):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(spark.range(1).selectExpr("id as doc_id", "'' as text"), markers=markers)


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("noise, held", [(None, 1 << 19), (7, 5)])
def test_variants_match_all_pairs_of_words(spark, monkeypatch, noise, held):
    monkeypatch.setattr("revlens.llm.spelling_variants.HELD_WORDS", held)
    rng = random.Random(7)
    base = ["balloon", "baloon", "ballon", "balloons", "größer", "grösser", "letter", "latter", "better", "bitter", "sitter", "aaaa", "aaaaa"]
    texts = [None, "", "balloon " * 50_000] + [" ".join(rng.choices(base, [2 ** (k % 9) for k in range(13)], k=80)).replace("r l", "r, L") for _ in range(60)]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    n = Counter()
    for i, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if noise and h % noise == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += 1
    words = {w: k for w, k in n.items() if len(w) >= 4 and k >= 5}
    near = {w: sorted((-words[v], v) for v in words if _near(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * words[w] else None for w in words}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), k, len(near[w]), words.get(form[w])) for w, k in words.items()}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string").repartition(3)
    assert {tuple(r) for r in spelling_variants(docs, letters=4, noise=noise).collect()} == expected
    assert any(w != root(w) for w in words)
    assert spelling_variants(docs.limit(0)).collect() == []
