"""Fill-in-the-middle training texts: a text's middle moves to its end, by rotations of blocks in place."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seabound.llm.batches import parts

# What opens the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_ADDED = ("text", "n", "form", "prefix_chars", "middle_chars")


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; a last line needs none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four random numbers of 32 bits, the same for a document in every run."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def exchange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, ...]) -> bytearray:
    """The text cut at the bytes ``first`` and ``second``, with its blocks in the order of ``form``."""
    prefix, suffix, middle = marks
    data = bytearray(text)
    data[second:second] = suffix
    data[first:first] = middle
    data[0:0] = prefix
    a, b = first + len(prefix), second + len(prefix) + len(middle)
    rotate(data, *((a, b, len(data)) if form == PREFIX_FIRST else (0, b, len(data))))
    return data


def restore(text: bytes, form: str, marks: tuple[bytes, ...]) -> bytearray:
    """The original of a text that ``exchange`` made."""
    data = bytearray(text)
    if form == PLAIN:
        return data
    prefix, suffix, middle = marks
    if form == PREFIX_FIRST:
        rotate(data, data.index(suffix), data.index(middle), len(data))
    else:
        rotate(data, 0, data.index(prefix), len(data))
    for mark in (suffix, middle, prefix):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return data


def _bytes(texts: pa.Array) -> list[bytes]:
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def _marks(sentinels: tuple[str, str, str]) -> tuple[bytes, ...]:
    meet = lambda a, b: b in a or any(b.startswith(a[k:]) for k in range(1, len(a)))
    if not all(sentinels) or any(meet(a, b) if i != j else meet(a, a + a) for i, a in enumerate(sentinels) for j, b in enumerate(sentinels)):
        raise ValueError(f"no sentinel may be empty, hold another or end as one begins: {sentinels}")
    return tuple(x.encode() for x in sentinels)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Turn each text into a prefix, a suffix and the middle that a model learns to fill in.

    Cuts fall between lines, drawn from ``seed`` and ``doc_id``. ``rate`` per cent of the
    texts are changed, ``suffix_first`` per cent of those begin with the suffix. Returns
    all columns of ``docs`` with the new ``text``, and ``n`` (lines), ``form`` (plain, psm
    or spm), ``prefix_chars`` and ``middle_chars`` (null if plain), which replace columns
    of those names. ``restored`` undoes it.

    A null text counts as empty. Empty texts and those that hold a sentinel stay plain.
    Rows that repeat a doc_id, or lack one, are cut at the same draws.
    """
    marks = _marks(sentinels)

    def one(doc_id: int | None, text: bytes) -> tuple:
        ends = line_ends(text)
        n = len(ends)
        first, second, change, order = draws(seed, doc_id)
        if not text or any(mark in text for mark in marks) or change % 100 >= rate:
            return text, n, PLAIN, None, None
        a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
        form = SUFFIX_FIRST if order % 100 < suffix_first else PREFIX_FIRST
        return bytes(exchange(text, a, b, form, marks)), n, form, len(text[:a].decode()), len(text[a:b].decode())

    def changed(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([some(*x) for x in zip(parts(ids), parts(texts))])

    def some(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [one(*row) for row in zip(ids.to_pylist(), _bytes(texts))]
        types = (pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
        return pa.StructArray.from_arrays([columns[0].cast(pa.string()), *columns[1:]], list(_ADDED))

    moved = F.arrow_udf(changed, "struct<text: string, n: long, form: string, prefix_chars: long, middle_chars: long>")
    whole = docs.select(F.struct(*docs.columns).alias("document")).withColumn("moved", moved("document.doc_id", "document.text"))
    kept = [F.col("moved.text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c not in _ADDED[1:]]
    return whole.select(*kept, *(F.col("moved")[c].alias(c) for c in _ADDED[1:]))


def restored(text: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original text, from what ``fill_in_middle`` made of it and its form."""
    marks = _marks(sentinels)

    def undo(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([bytes(restore(x, y, marks)) for x, y in zip(_bytes(a), b.to_pylist())], pa.binary()).cast(pa.string()) for a, b in zip(parts(texts), parts(forms))]
        )

    return F.arrow_udf(undo, "string")(text, form)
