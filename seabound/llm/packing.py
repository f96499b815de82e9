"""Packing of tokenized documents into training sequences by vector best-fit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.llm.batches import parts
from seabound.llm.storage import stored
from seabound.llm.token_ids import encoder

TOKENS = 2048
GROUP = 20_000
# Weights of tokens, documents and attention cost. The small ones decide between bins of equal token room.
WEIGHTS = (1.0, 1e-7, 1e-7)
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = TOKENS, end: int = 0) -> DataFrame:
    """Tokenize whole texts, close each with the id ``end`` and cut long ones.

    A document of more than ``tokens`` ids becomes pieces of that length, the
    first one shorter if need be. Returns ``doc_id``, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length`` and ``ids``, its ids as little-endian
    unsigned 32-bit integers. Null texts are empty ones.
    """
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in filter(len, batches):
            for some in parts(batch):
                rows = []
                for doc, ids in zip(some.column("doc_id").to_pylist(), encode([x or "" for x in some.column("text").to_pylist()])):
                    ids += last
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % tokens + 1, n + 1, tokens)]
                    rows += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: int, weights: Sequence[float] = WEIGHTS, rule: str = "norm") -> np.ndarray:
    """The bin of each item, by vector best-fit in order of falling length.

    A bin holds at most ``tokens`` tokens, ``documents`` items and an attention
    cost (sum of squared lengths) of ``cost``. Among the bins with room for an item
    in all three, ``norm`` takes the one with the least weighted norm of what is
    left, ``dot`` the one with the largest weighted dot product of item and room.
    An item that fits no bin opens one, even if it alone exceeds a capacity.
    """
    capacity = np.array([tokens, documents, cost], float)
    scale = np.asarray(weights, float)
    used = np.flatnonzero(scale)
    room = np.zeros((3, len(lengths)))
    # Bins without room for the shortest item are closed and no longer searched.
    open_bins = np.empty(len(lengths), np.int64)
    n_open = n_bins = 0
    shortest = lengths.min() / tokens if len(lengths) else 0
    bins = np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        item = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / capacity
        fits = np.flatnonzero((room[:, :n_open] >= item[:, None] - 1e-12).all(axis=0))
        if len(fits):
            left = room[:, fits]
            if rule == "norm":
                value = sum(scale[d] * (left[d] - item[d]) ** 2 for d in used)
            else:
                value = -sum(scale[d] * left[d] * item[d] for d in used)
            at = fits[np.argmin(value)]
        else:
            at = n_open
            room[:, at], open_bins[at] = 1, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i] = open_bins[at]
        room[:, at] -= item
        if room[0, at] < shortest - 1e-12:
            n_open -= 1
            room[:, at], open_bins[at] = room[:, n_open], open_bins[n_open]
    return bins


def pack(
    pieces: DataFrame, tokens: int = TOKENS, documents: int | None = None, cost: int | None = None, weights: Sequence[float] = WEIGHTS, rule: str = "norm"
) -> DataFrame:
    """Assign each piece to a sequence and a place in it.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``, so the ids
    of a sequence are those of its pieces in order of ``offset``. Without limits on
    documents and attention cost only the tokens bind; ``weights`` and ``rule`` choose
    between sequences with room, as in :func:`best_fit`. Pieces are packed in random
    groups of about 20,000, so a task's work is bounded, and a group wastes at most
    the room of its last sequences. Packing sees only lengths; the ids join afterwards.
    """
    columns = pieces.columns
    # Rows that repeat a doc_id are told apart by a number, and ordered by their ids.
    pieces = stored(pieces.withColumns({"row": F.monotonically_increasing_id(), "digest": F.crc32("ids")}), "pieces", "zstd")
    groups = max(1, round(pieces.count() / GROUP))

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "digest"], kind="stable", ignore_index=True)
        bins = best_fit(group["length"].to_numpy(), tokens, documents or tokens, cost or tokens**2, weights, rule)
        group["sequence_id"] = bins + (int(key[0]) << 32)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group[["row", "sequence_id", "offset"]]

    grouped = pieces.select("row", "doc_id", "piece", "length", "digest", F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), "piece"), F.lit(groups)).alias("group"))
    places = grouped.groupBy("group").applyInPandas(fill, "row long, sequence_id long, offset long")
    # Hashing the places spares a sort of the ids.
    return pieces.join(places.hint("shuffle_hash"), "row").select(*columns, "sequence_id", "offset")
