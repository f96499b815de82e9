"""Document fingerprints from the content words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seabound.llm.storage import stored

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in a is that it was for on are with as by at from this or an be not have "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch "
    "le la les et un une est que pour qui dans du au sur par plus pas avec "
    "el los las y del se por con no su para al lo como"
).split()
CHAIN = 3
REACH = 8
FIRST = -(2**63)


def signatures(text: Column) -> Column:
    """The sorted distinct spot signatures of a text, as an array of 32-bit hashes.

    A signature is a common word and the next content words, up to three among the
    eight words that follow. The start of the text counts as a common word, so every
    text with a word has a signature. So does a word after three that are not common:
    every word is part of a signature, in any language. Null texts and texts without
    words have none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    chain = lambda all_words, start: F.slice(F.filter(F.slice(all_words, start, REACH), lambda w: ~w.isin(ANCHORS)), 1, CHAIN)
    far = lambda all_words, i: (i >= CHAIN) & ~F.exists(F.slice(all_words, F.greatest(F.lit(1), i - CHAIN + 1), CHAIN), lambda w: w.isin(ANCHORS))
    spots = lambda ws: F.concat(
        F.when(F.size(ws) > 0, F.array(F.hash(F.slice(ws, 1, CHAIN)))).otherwise(F.array().cast("array<int>")),
        F.array_compact(F.transform(ws, lambda w, i: F.when(w.isin(ANCHORS) | far(ws, i), F.hash(w, chain(ws, i + 2))))),
    )
    # A lambda variable holds the words, so that they are split once.
    return F.array_sort(F.array_distinct(F.transform(F.array(words), spots)[0]))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature arrays; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / F.greatest(F.lit(1), F.size(a) + F.size(b) - both))


def as_text(spots: Column) -> Column:
    """A signature array as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(spots, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def similar(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """How many different fingerprints are at least ``least`` alike to each document's own.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    doc_id with the same fingerprint) and ``n_links``. Fingerprints are dealt by
    length and compared only if their lengths allow the likeness and their rarest
    signatures meet: of n signatures, alike ones share one of the n - least * n + 1
    rarest. So no similar pair is missed, and frequent signatures bring none together.

    Null texts and texts without words are one class without links. In an empty
    table the result is empty.
    """
    spots = signatures(F.col("text"))
    prints = stored(docs.select("doc_id", spots.alias("spots")).withColumn("print", F.md5(as_text(F.col("spots")))), "signatures")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("class_id"), F.first("spots").alias("spots")), "classes")
    single = classes.select("print", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    by_rarity = F.array_sort(F.collect_list(F.struct("count", "spot")))
    rarest = F.slice(by_rarity, 1, F.col("n") - F.ceil(least * F.col("n") - 1e-9).cast("int") + 1)
    keys = single.join(single.groupBy("spot").count(), "spot").groupBy("print", "n").agg(rarest.alias("rarest"))
    keys = stored(keys.select("print", "n", F.explode("rarest.spot").alias("spot")), "rarest")
    length = lambda n: F.floor(F.log2(n) / F.log2(F.lit(1 / least)) + 1e-9)
    longer = keys.select("spot", length(F.col("n")).alias("length"), F.col("print").alias("b"), F.col("n").alias("m"))
    shorter = keys.select("spot", F.explode(F.sequence(length(F.col("n")), length(F.col("n") / least))).alias("length"), F.col("print").alias("a"), "n")
    possible = (F.col("n") >= least * F.col("m") - 1e-9) & ((F.col("n") < F.col("m")) | (F.col("n") == F.col("m")) & (F.col("a") < F.col("b")))
    pairs = shorter.join(longer, ["spot", "length"]).where(possible).select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("print").alias(side), F.col("spots").alias(f"spots_{side}")), side)
    links = pairs.where(likeness(F.col("spots_a"), F.col("spots_b")) >= least).select(F.explode(F.array("a", "b")).alias("print")).groupBy("print").agg(F.count("*").alias("n_links"))
    found = classes.select("print", "class_id").join(links, "print", "left")
    return prints.join(found, "print").select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def with_next(docs: DataFrame, added: dict[str, Column]) -> DataFrame:
    """Give each document the values of the next one by ascending doc_id, and the last one those of the first.

    ``docs`` has ``doc_id`` and ``text``; ``added`` are further columns to derive. The
    next document's values get ``next_`` before their names. Documents are dealt to ranges of doc_id, several per shuffle partition, in one shuffle; the
    first document of a range also goes to the range before it.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(FIRST))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 20_000).alias("cuts"), F.min(key).alias("first")).first()
    cuts = sorted(set(found["cuts"] or []) - {found["first"]})
    bounds = F.array(*map(F.lit, cuts)).cast("array<long>")
    own = F.struct(F.size(F.filter(bounds, lambda b: b <= F.col("key"))).alias("range"), F.lit(0).alias("copy"))
    before = F.struct((F.size(F.filter(bounds, lambda b: b < F.col("key")))).alias("range"), F.lit(1).alias("copy"))
    last = F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("copy"))
    places = F.when(F.col("key") == found["first"], F.array(own, last)).when(F.array_contains(bounds, F.col("key")), F.array(own, before)).otherwise(F.array(own))
    dealt = docs.select("doc_id", "text", key.alias("key")).withColumn("place", F.explode(places)).select("doc_id", "text", "key", "place.*")
    order = Window.partitionBy("range").orderBy((F.col("copy") == 2), "key", "text")
    rows = dealt.withColumn("next_text", F.lead("text").over(order)).withColumns(added)
    rows = rows.withColumns({f"next_{name}": F.lead(name).over(order) for name in added})
    return rows.where("copy = 0")
