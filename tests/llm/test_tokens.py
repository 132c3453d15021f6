"""Token output, packing, counts and mixing: exact round trips and small hand-made tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.mixture_packing import RoundRobin, pack_mixture
from revlens.llm.source_mixing import mix_sources
from revlens.llm.token_counts import TokenTotals, count_tokens, signed_changes
from revlens.llm.token_matrices import best_fit, packed_matrices
from revlens.llm.tokenization import byte_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 1


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["alpha", "beta", "it's", "Größe", "12", "…", "\n", "<|endoftext|>", "日本"]
    made = [(i, " ".join(rng.choices(words, k=rng.randint(1, 300))), rng.choice(["a", "a", "a", "b", None])) for i in range(60)]
    return made + [(60, None, "b"), (61, "", "a"), (62, "long " * 9000, "c"), (63, "tie", "c"), (63, "tie", "c")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, "en", 5) for t in texts], "doc_id long, text string, source string, lang string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    encoder = Tokenizer.from_file(VOCABULARY)
    encoder.encode_special_tokens = True
    return {i: [*encoder.encode(t or "", add_special_tokens=False).ids, END] for i, t, _ in texts}


def test_packing_places_every_token_once_and_fills_windows(docs, texts, ids):
    pieces = defaultdict(list)
    windows = defaultdict(list)
    for r in pack_mixture(docs, VOCABULARY, END, window=256, turn=32).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length, r.source))
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
    for i, copies in Counter(t[0] for t in texts).items():
        covered = Counter(k for r in pieces[i] for k in range(r.start, r.start + r.length))
        assert covered == {k: copies for k in range(len(ids[i]))}
    sizes = []
    for k in range(len(windows)):
        at = 0
        for offset, length, _ in sorted(windows[k], key=lambda w: w[0]):
            assert offset == at
            at += length
        sizes.append(at)
    assert set(sizes[:-1]) == {256}
    totals = Counter()
    for i, _, source in texts:
        totals[source] += len(ids[i])
    for k in range(len(windows) - 1):
        held = Counter()
        for _, length, source in windows[k]:
            held[source] += length
        for source, n in totals.items():
            assert abs(held[source] - 256 * n / sum(totals.values())) <= 2 * 32


@pytest.mark.parametrize("with_targets", [False, True])
def test_round_robin_covers_all_positions(with_targets):
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.integers(0, 2000, rng.integers(1, 9))
        targets = rng.integers(1, 9, len(lengths)) / 7 if with_targets else None
        order, seen = RoundRobin(lengths, 7, targets), np.zeros(lengths.sum(), int)
        queue = np.repeat(np.arange(len(lengths)), order.turns)
        turns = np.arange(len(queue)) - np.repeat(np.cumsum(order.turns) - order.turns, order.turns)
        for q, at, turn in zip(queue, order.starts(queue, turns), turns):
            seen[at : at + min(7, lengths[q] - 7 * turn)] += 1
        assert (seen == 1).all()


def test_windows_hold_the_target_mixture_until_a_source_runs_out(spark, docs):
    targets = {None: 1.0, "a": 1.0, "b": 2.0, "c": 4.0}
    windows, last = defaultdict(Counter), {}
    for r in pack_mixture(docs, VOCABULARY, END, window=256, turn=16, targets=targets).collect():
        windows[r.sequence_id][r.source] += r.length
        last[r.source] = max(last.get(r.source, 0), r.sequence_id)
    assert len(set(last.values())) > 1  # the corpus has another mixture
    for k in range(len(windows) - 1):
        left = sum(t for s, t in targets.items() if last[s] > k)
        if k not in last.values():
            for source, share in targets.items():
                expected = 256 * share / left if last[source] > k else 0
                assert abs(windows[k][source] - expected) <= 2 * 16
    with pytest.raises(ValueError, match="no positive target"):
        pack_mixture(docs, VOCABULARY, END, targets={"a": 1.0})


def test_matrices_hold_every_document(docs, texts, ids):
    found = defaultdict(dict)
    copies = Counter(t[0] for t in texts)
    n = Counter()
    for r in packed_matrices(docs, VOCABULARY, END, width=128, pad_id=7).collect():
        row, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u2")
        assert len(row) == len(positions) == 128 and (row[r.cu_seqlens[-1] :] == 7).all()
        for doc, start, low, high in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc][start] = row[low:high].tolist()
            n[doc] += high - low
            assert positions[low:high].tolist() == list(range(high - low))
    assert {d: [t for _, p in sorted(x.items()) for t in p] for d, x in found.items()} == ids
    assert n == {i: len(ids[i]) * copies[i] for i in ids}


def test_best_fit_takes_the_tightest_row():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(1, 65, 60)
        room: list[int] = []
        for need in sorted(lengths.tolist(), reverse=True):
            fits = [(r, k) for k, r in enumerate(room) if r >= need]
            if fits:
                room[min(fits)[1]] -= need
            else:
                room.append(64 - need)
        assert sorted(64 - sum(lengths[r]) for r in best_fit(lengths, 64)) == sorted(room)


def test_long_white_space_is_encoded():
    assert len(byte_bpe(VOCABULARY).encode(" " * 2_000_000)) > 0


def test_damaged_text_is_encoded_with_replacement_characters(spark):
    """A made-up text with a lone 0xFF byte; its tokens are those of the readable rest and U+FFFD."""
    docs = spark.range(1).selectExpr("id as doc_id", "cast(X'4142FF43' as string) as text", "'s' as source", "'en' as lang")
    n = len(byte_bpe(VOCABULARY).encode("AB\ufffdC"))
    assert count_tokens(docs, VOCABULARY, "v1").first().tokens == n
    assert pack_mixture(docs, VOCABULARY, END).first().doc_tokens == n + 1
    assert packed_matrices(docs, VOCABULARY, END).first().cu_seqlens == [0, n + 1]


def test_token_counts_are_those_of_the_vocabulary(docs, ids):
    assert {r.doc_id: r.tokens + 1 for r in count_tokens(docs, VOCABULARY, "v1").collect()} == {i: len(x) for i, x in ids.items()}


def test_totals_follow_inserts_deletes_and_revisions(spark, docs, tmp_path):
    counts = count_tokens(docs.dropDuplicates(["doc_id"]), VOCABULARY, "v1").cache()
    table = TokenTotals(spark, str(tmp_path / "totals"))
    assert table.totals().count() == 0
    assert table.commit(0, signed_changes(None, counts))
    assert not table.commit(0, signed_changes(None, counts))
    deleted = counts.where("doc_id < 10")
    revised = counts.where("doc_id between 10 and 20")
    again = revised.withColumn("tokens", revised.tokens + 3)
    table.commit(1, signed_changes(deleted.union(revised), again))
    now = counts.where("doc_id > 20").union(again)
    expected = {(r[0], r[1], r[2]): (r[3], r[4]) for r in now.groupBy("source", "lang", "tokenizer").agg(F.count("doc_id"), F.sum("tokens")).collect()}
    # A batch that died before its commit marker counts for nothing.
    spark.createDataFrame([("a", "en", "v1", 1, 999)], "source string, lang string, tokenizer string, documents long, tokens long").write.parquet(
        str(tmp_path / "totals" / "batch=000000000002" / "attempt=dead")
    )
    (tmp_path / "totals" / "batch=000000000002" / "attempt=dead" / "_SUCCESS").unlink()
    assert {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in table.totals().collect()} == expected


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    made = [(i, "w " * rng.randint(1, 50), rng.choice(["a", "b", "c", "d", None])) for i in range(2000)]
    docs = spark.createDataFrame([*made, (2000, None, "a"), (2001, "", "empty")], "doc_id long, text string, source string").repartition(3)
    rows = mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0).collect()
    assert rows and {r.copies for r in rows} <= {0, 1, 2}
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-3
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.01 * size[source]
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(7)).collect(), key=str)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert pack_mixture(none, VOCABULARY).collect() == []
    assert packed_matrices(none, VOCABULARY, END).collect() == []
    assert mix_sources(none).collect() == []
