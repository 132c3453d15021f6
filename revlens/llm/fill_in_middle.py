"""Fill-in-the-middle training texts: a span from inside a document is moved to its end.

Documents are cut between units: a run of ASCII letters, or one other character. The
cuts are found without splitting the text. Its UTF-8 bytes are read eight at a time as
64-bit words, the last byte of every unit is marked in all eight by arithmetic on the
whole word, and the marks are counted per word. A search in the running counts gives the
word that holds the wanted cut; the byte inside it follows from one multiplication.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKERS = (b"<P>", b"<S>", b"<M>")

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)
_LOWER = np.uint64(0x2020202020202020)
_BYTE, _TOP = np.uint64(8), np.uint64(56)


class UnitIndex:
    """Where each unit of a text ends."""

    def __init__(self, text: bytes):
        # A zero byte at least follows the text: it is neither a letter nor part of a character.
        words = np.frombuffer(text + bytes(8 - len(text) % 8), "<u8")
        low = (words & _LOW7) | _LOWER
        from_a, past_z = low + _ONES * np.uint64(128 - ord("a")), low + _ONES * np.uint64(128 - ord("z") - 1)
        letter = from_a & ~past_z & ~words & _HIGH
        inner = words & ~(words << np.uint64(1)) & _HIGH  # second and later bytes of a character
        self.marks = _HIGH & ~self._next(inner) & ~(letter & self._next(letter))
        self.marks[-1] &= (np.uint64(1) << np.uint64(8 * (len(text) % 8))) - np.uint64(1)
        self.counts = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    @staticmethod
    def _next(marks: np.ndarray) -> np.ndarray:
        """Each byte's mark taken from the byte after it."""
        after = marks >> _BYTE
        after[:-1] |= marks[1:] << _TOP
        return after

    def __len__(self) -> int:
        return int(self.counts[-1])

    def end(self, units: int) -> int:
        """Bytes in the first ``units`` units."""
        if not units:
            return 0
        word = int(np.searchsorted(self.counts, units))
        rank = units - (int(self.counts[word - 1]) if word else 0)
        # Byte i of the product counts the marks up to byte i; those that reach the rank keep their high bit.
        upto = ((int(self.marks[word]) >> 7) * int(_ONES)) & 0xFFFFFFFFFFFFFFFF
        reached = ((upto | int(_HIGH)) - rank * int(_ONES)) & int(_HIGH)
        return 8 * word + 9 - reached.bit_count()


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


def rearranged(text: bytes, draws: list[int], plain: int, suffix_first: int, markers: tuple[bytes, ...]) -> tuple[int, str, bytes, int | None, int | None]:
    """Units, form, output text, and characters of the prefix and the middle."""
    index = UnitIndex(text)
    n = len(index)
    if not text or any(m in text for m in markers) or draws[2] % 100 >= 100 - plain:
        return n, "plain", text, None, None
    low, high = sorted((index.end(draws[0] % (n + 1)), index.end(draws[1] % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    before_prefix, before_suffix, before_middle = markers
    if draws[3] % 100 < suffix_first:
        form, start = "spm", before_suffix + suffix + before_prefix + prefix
    else:
        form, start = "psm", before_prefix + prefix + before_suffix + suffix
    return n, form, start + before_middle + middle, _characters(prefix), _characters(middle)


def restored(output: bytes, form: str, markers: tuple[bytes, ...] = MARKERS) -> bytes:
    """The document that :func:`rearranged` turned into ``output``."""
    before_prefix, before_suffix, before_middle = markers
    if form == "plain":
        return output
    start, middle = output.split(before_middle)
    if form == "psm":
        prefix, suffix = start.removeprefix(before_prefix).split(before_suffix)
    else:
        suffix, prefix = start.removeprefix(before_suffix).split(before_prefix)
    return prefix + middle + suffix


def _check(markers: tuple[bytes, ...]) -> None:
    """Markers must be found again wherever they stand, so no two occurrences may overlap."""
    for i, a in enumerate(markers):
        for j, b in enumerate(markers):
            if not a or (i != j and a in b) or any(b.startswith(a[k:]) for k in range(1, len(a))):
                raise ValueError(f"markers {a!r} and {b!r} can overlap")


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, markers: tuple[bytes, bytes, bytes] = MARKERS
) -> DataFrame:
    """Each document as a fill-in-the-middle training text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two cuts are drawn
    from a hash of ``seed`` and the document's id, so reruns agree, repeated rows give equal
    rows, and rows without an id are all cut alike. ``plain`` percent of the documents,
    empty ones and those that hold a marker stay as they are; of the others,
    ``suffix_first`` percent begin with the suffix. A null text is empty. Texts are handled
    as bytes, valid UTF-8 or not, of any length. An empty table gives an empty result.

    Returns ``doc_id``, ``n`` (units), ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null if plain), and ``output`` (UTF-8 bytes).
    """
    _check(markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                draws = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
                rows.append(rearranged(text.as_py() or b"", draws, plain, suffix_first, markers))
            kinds = {"n": pa.int64(), "form": pa.string(), "output": pa.binary(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *kinds])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, n long, form string, output binary, prefix_chars long, middle_chars long"
    return texts.mapInArrow(run, schema).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def restore_documents(rearranged_docs: DataFrame, markers: tuple[bytes, bytes, bytes] = MARKERS) -> DataFrame:
    """Adds ``restored``, the original text's bytes rebuilt from ``output`` and ``form`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restored(o.as_py(), f, markers) for o, f in zip(batch.column("output"), batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "restored"])

    return rearranged_docs.mapInArrow(run, rearranged_docs.withColumn("restored", F.col("output")).schema)
