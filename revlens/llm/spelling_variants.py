"""Spelling variants of frequent words, found through their permuterm rotations.

A word is marked with a terminator and turned so that each of its characters comes last
once. Words that differ in that one character then agree in everything before it, and a
word that lacks it agrees as a whole. Sorted by what comes before the last character,
all rotations of near words stand together. Such a group holds one word for each
possible last character at most, so it stays small however frequent the words are.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import materialize

#: Runs of the letters a-z and U+00C0 to U+00FF in lower-cased UTF-8.
RUN = re.compile(rb"[a-z]+(?:\xc3[\x80-\xbf][a-z]*)*|(?:\xc3[\x80-\xbf][a-z]*)+")
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 1 << 19
END = "$"


def count_words(docs: DataFrame, noise: int | None = None) -> DataFrame:
    """Occurrences ``n`` of every ``word`` in whole texts, lower-cased from A to Z only.

    With ``noise``, about one distinct word in ``noise`` of each document loses a character,
    chosen by a hash of the document's id and the word: a known share of misspellings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(RUN.findall((text.as_py() or b"").lower()))
                if noise:
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in [w for w in found if zlib.crc32(w, start) % noise == 0]:
                        letters, n = word.decode(), found.pop(word)
                        at = zlib.crc32(word, start) % len(letters)
                        held[(letters[:at] + letters[at + 1 :]).encode()] += n
                held.update(found)
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counted = texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.select(F.col("word").cast("string"), "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words, their number and the most frequent one.

    ``words`` has distinct texts in ``word``, without the terminator ``$``, and ``n``. Near
    words differ by exactly one inserted, deleted or replaced character. Among equally
    frequent ones the smallest in code-point order counts. Returns ``word``, ``n_near``,
    ``near`` and ``near_n``.
    """
    # All but the last character of each rotation, and whole rotations for words that lack a character.
    turned = f"concat(substring(word, i + 1), '{END}', substring(word, 1, {{}}))"
    # One of several equal letters in a row can be left out in several ways; the first counts.
    counts = "i = 1 or substring(word, i, 1) <> substring(word, i - 1, 1)"
    rotations = words.select(
        "word", "n", F.expr(f"explode(transform(sequence(1, length(word)), i -> struct({turned.format('i - 1')} as rest, false as whole, {counts} as counts)))").alias("r")
    ).unionByName(
        words.select("word", "n", F.expr(f"explode(transform(sequence(0, length(word)), i -> struct({turned.format('i')} as rest, true as whole, false as counts)))").alias("r"))
    ).select("word", "n", "r.*")
    group = Window.partitionBy("rest")
    ranked = group.orderBy(F.desc("n"), "word")
    first, second = (F.nth_value(F.struct((-F.col("n")).alias("n"), "word"), k).over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) for k in (1, 2))
    shortened = F.count_if(~F.col("whole")).over(group)
    neighbours = F.when(F.col("whole"), F.count_if("counts").over(group)).otherwise(
        shortened - 1 + F.when(F.col("counts"), F.count_if("whole").over(group)).otherwise(0)
    )
    scanned = rotations.select("word", F.when(first["word"] == F.col("word"), second).otherwise(first).alias("near"), neighbours.alias("n_near"))
    best = scanned.filter("near is not null").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return best.select("word", "n_near", F.col("near.word").alias("near"), (-F.col("near.n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of the chain that each ``word`` starts through its ``form``.

    Every pass doubles how far all words have looked, so a chain of a thousand forms takes ten.
    """
    while True:
        ahead = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        step = materialize(forms.join(ahead, "form", "left").select("word", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "spelling")
        forms = step.select("word", "form")
        if step.filter("moved").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, least: int = 5, letters: int = 6, ratio: int = 5, noise: int | None = None) -> DataFrame:
    """Frequent words of a corpus, each with the more frequent word it probably stands for.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of ASCII
    letters and U+00C0 to U+00FF with at least ``letters`` characters and ``least``
    occurrences; see :func:`count_words` for ``noise``. A word's ``form`` is its most frequent
    near word if that is at least ``ratio`` times as frequent, and ``root`` is where following
    the forms ends (the word itself if it has none). Null and empty texts hold no words,
    repeated rows count again, rows without an id count like others, and an empty table
    gives an empty result.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = materialize(count_words(docs, noise).filter((F.length("word") >= letters) & (F.col("n") >= least)), "spelling")
    known = words.join(near_words(words), "word", "left")
    enough = F.col("near_n") >= F.col("n") * ratio
    known = materialize(
        known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("near")).alias("form"), F.when(enough, F.col("near_n")).alias("form_n")),
        "spelling",
    )
    roots = _roots(known.filter("form is not null").select("word", "form")).withColumnRenamed("form", "root")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
