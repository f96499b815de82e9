"""Groups of near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seabound.llm.batches import parts
from seabound.llm.components import components
from seabound.llm.shingles import mixed, shingle_set
from seabound.llm.storage import stored

WIDTH = 5
PERCENT = 75
# A pair at the 75 % limit misses all 48 bands of 5 minima once in 400,000 times.
BANDS, ROWS = 48, 5
# Six standard deviations below the limit for 240 minima: no pair at the limit is lost to the estimate.
LEAST_AGREEMENT = 0.58
# Bucket centres that a document is compared with before the pairs that these leave open.
CENTRES = 3

_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(0, 1 << 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
_COLUMNS = _rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(best, (low[start : start + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=best)
    return best


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal minima in the same band."""
    rows = (least.reshape(BANDS, ROWS).astype(np.uint64) * _COLUMNS).sum(axis=1, dtype=np.uint64)
    return mixed(rows + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """512 bits, each the parity of the number of shingles that fall on it.

    Two sets differ in at least as many shingles as their bits differ.
    """
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[bytes, np.ndarray] = {}
        sizes, digests, keys = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), WIDTH)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
            if digest and digest not in known:
                known[digest] = band_keys(minima(shingles))
            sizes.append(len(shingles))
            digests.append(digest)
            keys.append(known.get(digest))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "content", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Sets are larger than their texts, so few of them are held at a time.
    for batch in chain.from_iterable(map(parts, batches)):
        sets = [shingle_set(text.as_py(), WIDTH) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([x.tobytes() for x in sets], pa.binary()),
                pa.array([minima(x).astype(np.uint16).tobytes() for x in sets], pa.binary()),
                pa.array([parity(x) for x in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "shingles", "minima", "parity"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose minima agree well enough and whose full sets reach the limit."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for c in ("minima_a", "minima_b"))
        hits = []
        for i in np.flatnonzero((left == right).mean(axis=1) >= LEAST_AGREEMENT):
            a, b = (np.frombuffer(batch.column(c)[int(i)].as_py(), np.uint64) for c in ("shingles_a", "shingles_b"))
            both = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * both >= PERCENT * (len(a) + len(b) - both):
                hits.append(int(i))
        yield batch.select(["a", "b"]).take(pa.array(hits, pa.int64()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) that are near duplicates."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}"), F.col("minima").alias(f"minima_{side}")), side)
    return pairs.mapInArrow(_confirmed, "a long, b long")


def _bits(sets: DataFrame, node: str, prefix: str) -> DataFrame:
    """The parity bits of each document as eight columns."""
    return sets.select(F.col("doc_id").alias(node), *(F.col("parity")[i].alias(f"{prefix}{i}") for i in range(8)))


# In how many places the parity bits of two documents differ, and whether that rules out a link: sets of m and n
# shingles that are 75 % alike differ in (m + n) / 7 shingles at most.
_APART = " + ".join(f"bit_count(p{i} ^ q{i})" for i in range(8))
_POSSIBLE = f"{100 + PERCENT} * ({_APART}) <= {100 - PERCENT} * (n + m)"


def _to_centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each document with the nearest of the centres of its buckets.

    Every bucket draws its own centre, so the members of a large group meet
    different ones and grow together without all their pairs.
    """
    pairs = members.select("id", "n", F.col("centre.id").alias("a"), F.col("centre.n").alias("m")).where("id <> a").distinct()
    near = pairs.join(_bits(sets, "id", "p"), "id").join(_bits(sets, "a", "q"), "a").where(_POSSIBLE)
    # A document has one centre per band at most.
    nearest = near.groupBy("id").agg(F.slice(F.array_sort(F.collect_set(F.struct(F.expr(_APART).alias("apart"), "a"))), 1, CENTRES).alias("centres"))
    return nearest.select(F.explode("centres.a").alias("a"), F.col("id").alias("b"))


def _across(members: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of one bucket that are still in different components and may be near duplicates.

    Each bucket's largest component meets only the documents outside it, so a
    large group of copies never meets itself.
    """
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    placed = stored(placed.join(mixed_buckets, "bucket").join(_bits(sets, "id", "p"), "id"), "unresolved")
    main = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = placed.join(main, "bucket").where("component <> main").select("bucket", F.col("id").alias("x"), F.col("n").alias("m"), F.col("component").alias("cx"), "main", *(F.col(f"p{i}").alias(f"q{i}") for i in range(8)))
    return (
        outside.join(placed, "bucket")
        .where("component <> cx AND (component = main OR x < id)")
        .where(_POSSIBLE)
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that share at least 75 % of their five-word shingles.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether that is the document itself).

    Documents with equal shingle sets are one class, compared once. Each class is
    first compared with the nearest centres of its MinHash buckets; pairs of a bucket that
    still lie in different components are compared next, so no link that would
    join two components is left out.

    Null texts and texts without words have no shingles and stay alone. Rows that
    repeat a doc_id count as one document. Rows without a doc_id get a null
    component and are kept. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    prints = stored(texts.mapInArrow(_fingerprints, "doc_id long, n_shingles long, content binary, bands array<long>"), "fingerprints")
    classes = prints.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    banded = prints.join(classes, ["content", "doc_id"], "left_semi").select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    centre = F.min_by(F.struct("id", "n"), F.xxhash64("id", "bucket")).alias("centre")
    shared = banded.groupBy("bucket").agg(centre, F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last").select("bucket", "centre")
    members = stored(banded.join(shared, "bucket"), "buckets")
    sets = stored(texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary, minima binary, parity array<long>"), "shingles")
    near = stored(_links(_to_centres(members, sets), sets), "near")
    rest = stored(_links(_across(members, components(near), sets), sets), "near")
    found = components(near.union(rest))
    groups = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("content", F.coalesce("component", "doc_id").alias("component"))
    return (
        prints.join(groups, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
