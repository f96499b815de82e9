"""Removal of lines that many documents repeat, with a store of the lines seen so far."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.llm.batches import parts
from seabound.llm.storage import stored

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
_SPACE = b" \t\n\v\f\r"


def _line_keys(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The lines of a text and each line's key: a hash, or 0 for a short line.

    Lines are equal if they differ only in outer ASCII white space and in the
    case of A-Z. Two different lines share a 64-bit key about once in 10 ** 19 pairs.
    """
    lines = (text or "").encode().split(b"\n")
    keys = np.zeros(len(lines), np.uint64)
    for i, line in enumerate(lines):
        plain = line.strip(_SPACE)
        if len(plain) >= 4 * LEAST_CHARS or len(plain) >= LEAST_CHARS and len(plain.decode()) >= LEAST_CHARS:
            keys[i] = xxhash.xxh3_64_intdigest(plain.lower()) or 1
    return lines, keys.view(np.int64)


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            keys = np.unique(_line_keys(text.as_py())[1])
            found.append(keys[keys != 0])
            ids += [doc] * len(found[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else [], pa.int64()), pa.array(ids, pa.int64())], ["line", "doc_id"])


class LineRuns:
    """Sorted runs of the line keys of all batches so far, in levels.

    Each batch is joined against the runs: its new lines become a run of the first
    level, so every line stands in one run only, and what it adds to known lines is
    kept apart. A level that holds ``fan_in`` runs is merged into one run of the next
    level, so a line is rewritten once per level and a search meets few runs, however
    many batches came before.
    """

    def __init__(self, fan_in: int = 4):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _marked(self, lines: DataFrame) -> DataFrame:
        """``lines`` with ``known``: whether an earlier batch held the key."""
        if not self.runs():
            return lines.withColumn("known", F.lit(False))
        seen = _union(self.runs()).select("line", F.lit(True).alias("held"))
        return lines.join(seen, "line", "left").select(*lines.columns, F.col("held").isNotNull().alias("known"))

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose key no earlier batch held."""
        return self._marked(lines).where("NOT known").drop("known")

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: rows of ``line`` and ``doc_id``, once per document."""
        batch = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        batch = stored(self._marked(batch).sortWithinPartitions("line"), "line-run")
        if self.levels:
            self.again.append(batch.where("known").drop("known"))
        run = batch.where("NOT known").drop("known")
        for depth in range(len(self.levels) + 1):
            if depth == len(self.levels):
                self.levels.append([])
            self.levels[depth].append(run)
            if len(self.levels[depth]) < self.fan_in:
                return
            run = stored(_union(self.levels[depth]).repartition("line").sortWithinPartitions("line"), "line-run")
            self.levels[depth] = []

    def repeated(self, least: int) -> DataFrame:
        """Keys held by at least ``least`` documents, with the largest doc_id that holds each."""
        lines = _union(self.runs())
        if self.again:
            more = _union(self.again).groupBy("line").agg(F.sum("documents").alias("more"), F.max("last").alias("later"))
            total = F.col("documents") + F.coalesce("more", F.lit(0))
            lines = lines.join(more, "line", "left").select("line", total.alias("documents"), F.greatest("last", "later").alias("last"))
        return lines.where(F.col("documents") >= least).select("line", "last")


def _union(tables: list[DataFrame]) -> DataFrame:
    result = tables[0]
    for table in tables[1:]:
        result = result.union(table)
    return result


def _without(text: pa.Array, dropped: pa.Array) -> pa.Array:
    return pa.concat_arrays([_cleaned(*some) for some in zip(parts(text), parts(dropped))])


def _cleaned(text: pa.Array, dropped: pa.Array) -> pa.Array:
    texts, counts, gone = [], [], []
    for one, keys in zip(text, dropped):
        lines, own = _line_keys(one.as_py())
        lost = np.isin(own, keys.values.to_numpy()) if keys.is_valid else np.zeros(len(lines), bool)
        counts.append(len(lines))
        gone.append(int(lost.sum()))
        texts.append(b"\n".join(x for x, y in zip(lines, lost) if not y).decode() if gone[-1] else one.as_py())
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, batches: int = 5) -> DataFrame:
    """Drop lines of 20 characters or more that three or more documents hold.

    The document with the largest doc_id keeps such a line; elsewhere every
    occurrence goes, and the other lines stay in order. Returns all columns of
    ``docs`` with the new ``text``, and ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of the same names.

    The documents come in ``batches`` equal parts, as deliveries would. A null or
    empty text is one empty line. Rows that repeat a doc_id each count as a
    document. Rows without a doc_id count as holders but lose no line.
    """
    lines = docs.select("doc_id", "text").mapInArrow(_distinct_lines, "line long, doc_id long")
    lines = stored(lines.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "lines")
    seen = LineRuns()
    for batch in range(batches):
        seen.add(lines.where(F.col("batch") == batch))
    repeated = lines.join(seen.repeated(LEAST_DOCUMENTS), "line").where("doc_id <> last")
    dropped = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    without = F.arrow_udf(_without, "struct<text: string, n_lines: long, n_dropped: long>")
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("document")).join(dropped, "doc_id", "left")
    cleaned = whole.select("document", without("document.text", "dropped").alias("cleaned"))
    kept = [F.col("cleaned.text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*kept, "cleaned.n_lines", "cleaned.n_dropped")
