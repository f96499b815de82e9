"""Fill-in-the-middle texts and whitened embeddings, against direct computations."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seabound.llm.fill_middle import fill_in_middle, restored
from seabound.llm.whitening import whiten


def rearranged(doc_id, text, seed, rate, suffix_first):
    """Lines, form, cuts and new text, by slicing strings."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_middles_move_and_return(spark, corpus, rate):
    # Made-up texts with sentinels, parts of sentinels, blank lines and letters of several bytes.
    odd = ["\n", "\n\n\n", "a\n\nb", "ünï\ncödé 🙂\n日本\n語", "holds <M> itself\nand more", "<P\n>\n<S\n<M", "no line feed", "a\r\nb\r\n"]
    docs = corpus.unionByName(spark.createDataFrame([(300 + 10 * k + i, text) for k in range(3) for i, text in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    docs = docs.withColumn("form", F.lit("clash"))
    found = fill_in_middle(docs, rate=rate)
    assert found.columns == [*(c for c in docs.columns if c != "form"), "n", "form", "prefix_chars", "middle_chars"]
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in found.collect()), key=str)
    assert got == sorted(((r.doc_id, *rearranged(r.doc_id, r.text or "", 7, rate, 50)) for r in docs.collect()), key=str)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}
    back = found.select("doc_id", restored(F.col("text"), F.col("form")).alias("text")).collect()
    assert sorted(map(str, map(tuple, back))) == sorted(str((r.doc_id, r.text or "")) for r in docs.collect())
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_sentinels_that_could_merge_are_refused(corpus):
    for sentinels in (("<P>", "", "<M>"), ("ab", "bc", "<M>"), ("<P>", "<P>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(corpus, sentinels=sentinels)


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_vectors_have_unit_covariance(spark, count_copies):
    rng = np.random.default_rng(3)
    base = rng.normal(0, 1, (400, 5)) @ rng.normal(0, 0.4, (5, 5))
    vectors = [*base.tolist(), *[base[0].tolist()] * 300, *[base[7].tolist()] * 2]
    odd = [(None, [0.5] * 5), (5, vectors[5]), (900, None), (901, [0.1, None]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [0.25, 0.5]), (905, [])]
    rows = [*enumerate(vectors), *odd]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, n string").repartition(5)
    kept = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v + [0.0] * (5 - len(v))] for _, v in kept])
    fitted = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (fitted * n - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    white = (x * n - sums) / n @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])

    found = whiten(table, components=3, count_copies=count_copies).toPandas()
    assert len(found) == len(kept) and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found.explained.iloc[0], variances[::-1][:3] / variances.sum())
    order = lambda ids, values: sorted((-1 if i is None or i != i else int(i), int(d), *np.round(np.abs(w), 6)) for i, d, w in zip(ids, *values))
    deviation = [sum(int(a) ** 2 for a in row) for row in x * n - sums]
    assert order(found.vec_id, (found.deviation, found.whitened)) == order([i for i, _ in kept], (deviation, white))


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [0.5, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<double>")
    rows = whiten(same).collect()
    assert len(rows) == 6 and {(abs(round(r.whitened[0], 9)), r.whitened[1], r.explained[0], r.explained[1]) for r in rows} == {(1.0, 0.0, 1.0, 0.0)}
    assert {tuple(r.whitened) for r in whiten(same.where("vec_id = 1")).collect()} == {(0.0, 0.0)}
    assert whiten(same.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")).count() == 2
