"""Exact Jaccard join of word n-gram sets, in which related sets spare each other work.

All sets list their n-grams in one order, rare ones first. Two sets that are alike
enough share one of the first few, so only those enter the index lists (prefix
filter). The rest is skipped by what sets have in common:

* A list is cut into blocks by set size. The later an n-gram stands in a set, the less
  can still be shared, so a set visits only the blocks that its position leaves within reach.
* Each block has two leaders, the set with the fewest n-grams of its own and a random one.
  Every set is compared with the nearest of its leaders first. What separates a set from
  its leader is kept: two sets with the same leader differ exactly where these differences
  do, so their answer follows without their n-grams.
* Sets that these answers have joined to one component are not compared again, nor are
  sets whose parity bits prove them apart.
"""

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
from seabound.llm.hot_keys import join_counted
from seabound.llm.near_duplicates import parity
from seabound.llm.shingles import shingle_set
from seabound.llm.storage import stored

WIDTH = 5
PERCENT = 80
# Only n-grams with a hash below this are counted, three in ten; all others rank behind them, by hash.
COUNTED = int(0.3 * 2**64)
# Leaders that a set is compared with before the pairs that these leave open.
LEADERS = 3
# At most this many n-grams, or sets with copies, are sent to the rows that hold them.
COMMON = 50_000


def _content(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)


_PRINTS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("content", pa.binary()), ("ngrams", pa.list_(pa.int64()))])
_SETS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("ngrams", pa.binary()), ("parity", pa.list_(pa.int64()))])
_ANSWERS = pa.schema([("id", pa.int64()), ("leader", pa.int64()), ("apart", pa.int64()), ("linked", pa.bool_()), ("difference", pa.binary())])


def first_ngrams(n: int, percent: int) -> int:
    """How many n-grams of a set of ``n`` must be looked up to meet every similar set."""
    return n + percent * -n // 100 + 1


def _prints(width: int, percent: int):
    """Size and content of each text's set, and the n-grams that can be among its first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(parts, batches)):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ngrams = shingle_set(text.as_py(), width)
                counted = int(np.searchsorted(ngrams, np.uint64(COUNTED)))
                rows.append((doc, len(ngrams), _content(ngrams), ngrams[: max(counted, first_ngrams(len(ngrams), percent))].view(np.int64)))
            yield _columns(rows, _PRINTS)

    return run


def _sets(width: int):
    """The whole sets of the wanted texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(parts, batches)):
            found = zip(batch.column("doc_id").to_pylist(), batch.column("content").to_pylist(), (shingle_set(x.as_py(), width) for x in batch.column("text")))
            yield _columns([(doc, len(x), x.tobytes(), parity(x)) for doc, content, x in found if _content(x) == content], _SETS)

    return run


def _differences(percent: int):
    """How each set differs from its leader, and whether the two are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(parts, batches)):
            rows = []
            for doc, leader, a, b in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ngrams_a", "ngrams_b"))):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                difference = np.setxor1d(a, b, assume_unique=True)
                linked = (100 + percent) * len(difference) <= (100 - percent) * (len(a) + len(b))
                rows.append((doc, leader, len(difference), linked, difference.tobytes()))
            yield _columns(rows, _ANSWERS)

    return run


def _linked(percent: int):
    """The pairs that are alike enough, by their sets or by their differences from one leader."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(parts, batches)):
            hits = []
            for i, (total, a, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("total", "ngrams_a", "ngrams_b")))):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                if (100 + percent) * len(np.setxor1d(a, b, assume_unique=True)) <= (100 - percent) * total:
                    hits.append(i)
            yield batch.select(["a", "b"]).take(pa.array(hits, pa.int64()))

    return run


def index_lists(prints: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """The blocks that each set enters: ``ngram``, ``block``, ``id``, ``n``, ``place`` and ``home``.

    ``prints`` has the ``row`` and ``ngrams`` of every text, ``chosen`` one row per distinct
    set: ``row``, ``id``, ``n`` and ``known`` (how many n-grams it gave). ``place`` is the
    n-gram's place in the set, rare n-grams first. A set is at home in the block of its
    own size and visits those of larger sets within its reach.
    """
    postings = prints.select("row", F.explode("ngrams").alias("ngram"))
    early = F.col("ngram").between(0, COUNTED - 1)
    counts = stored(postings.where(early).groupBy("ngram").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "ngram-counts")
    total = prints.agg(F.coalesce(F.sum(F.size("ngrams")), F.lit(0))).first()[0]
    rank = lambda late, copies: F.struct(F.lit(late).alias("late"), copies.alias("copies"), "ngram").alias("rank")
    shared = join_counted(postings.where(early), counts, "ngram", total, COMMON).select("row", rank(0, F.col("copies")))
    late = postings.where(~early).select("row", rank(1, F.lit(0).cast("long")))
    ranked = shared.union(late).groupBy("row").agg(F.sort_array(F.collect_list("rank")).alias("ranked"))
    # N-grams that no other set holds come first; they take up places but need no list.
    placed = ranked.join(chosen, "row").withColumn("own", F.col("known") - F.size("ranked")).withColumn("first", F.expr(f"int(n - ceil({percent} * n / 100) + 1)"))
    placed = placed.where("own < first").select("id", "n", "own", F.posexplode(F.expr("slice(ranked, 1, first - own)")).alias("at", "rank"))
    entries = placed.select("id", "n", (F.col("own") + F.col("at")).alias("place"), "rank.ngram")
    block = lambda size: F.floor(F.log(size) / F.log(F.lit(100 / percent)) + 1e-9)
    reach = F.greatest(F.col("n").cast("double"), F.lit((100 + percent) / percent) * (F.col("n") - F.col("place")) - F.col("n"))
    visited = entries.select("*", block(F.col("n")).alias("own_block"), F.explode(F.sequence(block(F.col("n")), block(reach))).alias("block"))
    return visited.select("ngram", "block", "id", "n", "place", (F.col("block") == F.col("own_block")).alias("home"))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("ngrams").alias(f"ngrams_{side}")), side)
    return pairs


# In how many places the parity bits of two sets differ; the sets differ in at least as many n-grams.
_APART = " + ".join(f"bit_count(parity[{i}] ^ parity_x[{i}])" for i in range(8))


def _open_pairs(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a block that may be linked and lie in different components.

    The largest component of a block meets only the sets outside it.
    """
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    key = ["ngram", "block"]
    open_blocks = placed.groupBy(*key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select(*key)
    placed = stored(placed.join(open_blocks, key).join(sets.select("id", "parity"), "id"), "open-blocks")
    main = placed.groupBy(*key, "component").count().groupBy(*key).agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = placed.join(main, key).where("component <> main")
    outside = outside.select(*key, "main", *(F.col(c).alias(f"{c}_x") for c in ("id", "n", "place", "home", "component", "parity")))
    met = outside.join(placed, key).where("component <> component_x AND (component = main OR id_x < id) AND (home OR home_x)")
    near = met.where(f"{percent} * (n + n_x) <= {100 + percent} * least(n - place, n_x - place_x) AND {100 + percent} * ({_APART}) <= {100 - percent} * (n + n_x)")
    return near.select(F.least("id", "id_x").alias("a"), F.greatest("id", "id_x").alias("b")).distinct()


def _answered(pairs: DataFrame, answers: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The linked ones among ``pairs``; those with a common leader are told by their differences from it."""
    known = answers.select("id", "leader")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("id").alias(side), F.col("leader").alias(f"leader_{side}")), side, "left")
    pairs = stored(pairs.select("a", "b", F.coalesce(F.expr("leader_a = leader_b"), F.lit(False)).alias("related")), "open-pairs")
    steps = answers.join(sets.select("id", "n"), "id").select("id", "n", F.col("difference").alias("ngrams"))
    both = _with_sets(pairs.where("related"), steps).unionByName(_with_sets(pairs.where("NOT related"), sets))
    return both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "ngrams_a", "ngrams_b").mapInArrow(_linked(percent), "a long, b long")


def similar_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group the documents whose sets of ``width``-word n-grams have a Jaccard likeness of ``percent`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest doc_id reachable over links.

    Equal sets are joined once, as one. A text with fewer words is one n-gram; null
    texts and those without words have none and stay alone. Rows that repeat a doc_id
    are one document, with the text that has the most n-grams. Rows without a doc_id
    take no part and have no component. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    prints = stored(texts.mapInArrow(_prints(width, percent), "doc_id long, n long, content binary, ngrams array<long>").withColumn("row", F.monotonically_increasing_id()), "ngram-prints")
    usable = prints.where("doc_id IS NOT NULL AND content IS NOT NULL")
    one_each = usable.groupBy("doc_id").agg(F.max(F.struct("n", "content")).alias("text")).select("doc_id", "text.content")
    classes = stored(one_each.groupBy("content").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    sizes = usable.select("row", "doc_id", "content", "n", F.size("ngrams").alias("known"))
    chosen = sizes.join(classes.select("content", F.col("id").alias("doc_id")), ["content", "doc_id"]).dropDuplicates(["doc_id"])
    entries = stored(index_lists(usable, chosen.select("row", F.col("doc_id").alias("id"), "n", "known"), percent), "index-lists")
    at_home = lambda order: F.min_by("id", F.when(F.col("home"), order))
    leaders = F.array_distinct(F.array(at_home(F.struct("place", "id")), at_home(F.struct(F.xxhash64("id", "ngram"), "id")))).alias("leaders")
    lists = entries.groupBy("ngram", "block").agg(leaders, F.min("id").alias("first"), F.max("id").alias("last"), F.max("home").alias("used")).where("first <> last AND used")
    members = stored(entries.join(lists.select("ngram", "block", "leaders"), ["ngram", "block"]), "blocks")

    wanted = members.select("id").distinct().join(classes, "id").select(F.col("id").alias("doc_id"), "content")
    sets = stored(texts.join(wanted, "doc_id").mapInArrow(_sets(width), "id long, n long, ngrams binary, parity array<long>").dropDuplicates(["id"]), "ngram-sets")

    met = members.select("id", F.explode("leaders").alias("leader")).where("id <> leader").distinct()
    bits = sets.select(F.col("id").alias("leader"), F.col("parity").alias("parity_x"))
    near = met.join(sets.select("id", "parity"), "id").join(bits, "leader").select("id", F.struct(F.expr(_APART).alias("apart"), "leader").alias("leader"))
    nearest = near.groupBy("id").agg(F.slice(F.array_sort(F.collect_list("leader")), 1, LEADERS).alias("leaders"))
    pairs = nearest.select(F.col("id").alias("a"), F.explode("leaders.leader").alias("b"))
    compared = stored(_with_sets(pairs, sets).mapInArrow(_differences(percent), "id long, leader long, apart long, linked boolean, difference binary"), "answers")
    links = compared.where("linked").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    closest = compared.groupBy("id").agg(F.min(F.struct("apart", "leader")).alias("best")).select("id", "best.*")
    answers = compared.join(closest, ["id", "apart", "leader"], "left_semi")

    rest = stored(_answered(_open_pairs(members.drop("leaders"), components(links), sets, percent), answers, sets, percent), "links")
    found = components(links.union(rest)).withColumnRenamed("node", "id")
    groups = classes.join(found, "id", "left").select("content", "copies", F.coalesce("component", "id").alias("component_id"))
    placed = join_counted(one_each, groups, "content", one_each.count(), COMMON).select("doc_id", "component_id")
    return prints.join(placed, "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
