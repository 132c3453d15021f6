"""The stages from raw documents to packed sequences, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_stages_drop_bad_documents_and_copies(spark, tmp_path):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdgkl" for b in "aeiou" for c in ("n", "st", "re")]
    good = [" ".join(rng.choices(words, k=80)) for _ in range(150)]
    bad = [" ".join(w + "###" for w in rng.choices(words, k=80)) for _ in range(50)]
    near = [t + " end" for t in (" ".join(rng.choices(words, k=900)) for _ in range(5))]
    texts = [*good, *bad, *good[:20], *near, *[t[:-4] for t in near]]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 150), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept[0] == [i for i in range(len(texts)) if not 150 <= i < 200]
    assert kept[1] == [i for i in kept[0] if i >= 20]
    assert len(kept[2]) == 155 and set(kept[2]) <= set(kept[1])
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) > len(kept[2])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept[3])


def test_repeated_rows_are_mixed_like_one(spark, tmp_path):
    rows = [(i, "w " * 9, "en", "s", 18) for i in (*range(40), 7, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = Counter(r.doc_id for r in corpus_pipeline.mixed(spark, docs, str(tmp_path)).collect())
    assert None not in taken and set(taken.values()) - {taken[7]} <= {1, 2}
    assert taken[7] in (0, 3, 6)
