"""Exact top-k inner products by term-at-a-time accumulation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 4096
QUERIES = 2048
_AT_ONCE = 64


def _terms(vectors: pd.Series, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The scaled, rounded-down components that are not 0, as rows, terms and values in order of terms."""
    sizes = np.array([len(v) for v in vectors], int)
    values = np.floor(scale * np.concatenate([np.empty(0), *(np.asarray(v, float) for v in vectors)]))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(terms, kind="stable")
    order = order[values[order] != 0]
    return rows[order], terms[order], values[order]


def best_matches(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, scale: float) -> pd.DataFrame:
    """The k best candidates of each query within one pair of blocks.

    Each term's postings are added, weighted, to the score rows of the queries that
    hold the term. Candidates are in order of id, so ties go to the smaller one.
    """
    candidates = candidates.sort_values("vec_id", ignore_index=True)
    ids = candidates["vec_id"].to_numpy()
    rows, terms, values = _terms(candidates["embedding"], scale)
    postings = {int(t): (rows[a:b], values[a:b]) for t, a, b in zip(*_runs(terms))}
    found = []
    for at in range(0, len(queries), _AT_ONCE):
        some = queries.iloc[at : at + _AT_ONCE]
        q_rows, q_terms, weights = _terms(some["embedding"], scale)
        largest = float(np.abs(values).max(initial=0)) * float(np.abs(weights).max(initial=0)) * max(1, len(postings))
        # Whole numbers beyond 2 ** 53 are added as Python integers, which stay exact.
        kind = float if largest < 2**53 else object
        scores = np.zeros((len(some), len(ids)), kind)
        for t, a, b in zip(*_runs(q_terms)):
            if int(t) in postings:
                own, value = postings[int(t)]
                if kind is object:
                    value, weight = (np.array([int(x) for x in y], object) for y in (value, weights[a:b]))
                else:
                    weight = weights[a:b]
                if len(own) == len(ids) and b - a == len(some):
                    scores += weight[:, None] * value
                else:
                    scores[q_rows[a:b, None], own] += weight[:, None] * value
        for query, row in zip(some["vec_id"], scores):
            others = np.flatnonzero(ids != query)
            own = row[others]
            if len(own) > k:
                others = others[own >= np.partition(own, len(own) - k)[len(own) - k]]
            best = others[np.argsort(-row[others], kind="stable")[:k]]
            found += [(query, ids[i], max(-(2**63), min(2**63 - 1, int(row[i])))) for i in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def _runs(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct value of a sorted array, and where its run starts and ends."""
    distinct, starts = np.unique(terms, return_index=True)
    return distinct, starts, np.append(starts[1:], len(terms))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k vectors with the highest inner product for each query, over all vectors.

    Both tables have ``vec_id`` and ``embedding``. Components count as
    ``floor(scale * x)``, so scores are exact whole numbers; missing ones count as 0.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id. A row is no candidate for a query with its id. Rows that are
    null, or hold a null or non-finite component, take no part. Scores beyond 64
    bits are cut to the limit. Queries and vectors meet in pairs of bounded blocks.
    """
    whole = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors = vectors.select("vec_id", "embedding").where(whole)
    queries = queries.select("vec_id", "embedding").where(whole).dropDuplicates(["vec_id"])
    parts, blocks = (max(1, -(-table.count() // size)) for table, size in ((vectors, CANDIDATES), (queries, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumn("block", own(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    right = vectors.withColumn("part", own(parts)).withColumn("block", every(blocks)).groupBy("block", "part")
    found = left.cogroup(right).applyInPandas(lambda q, c: best_matches(q, c, k, scale), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
