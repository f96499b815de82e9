"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seabound.llm.mixture import water_fill

UNDETERMINED = "und"
ORDERS = 3
BUCKETS = 1 << 16
SAMPLE = 4000
LEAST_OF_EACH = 50
EPOCHS = 3
# Letters, and a few signs such as ½ that have to be told from them.
_LETTER = re.compile(r"[^\W\d_]")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_AT_ONCE = 1 << 18


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The hashed n-grams of 1 to 3 characters of the lower-cased text, in blocks."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(codes), _AT_ONCE):
        block = codes[at : at + _AT_ONCE + ORDERS - 1]
        key = np.zeros(len(block), np.uint32)
        for n in range(min(ORDERS, len(block))):
            key = key[: len(block) - n] + (block[n:] + np.uint32(n)) * _MIX[n]
            yield ((key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[:_AT_ONCE]


@dataclass
class LanguageModel:
    """``scores`` holds a row of n-gram scores per language, IDF and temperature included."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not text or not self.languages or not any(found[0].isalpha() for found in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for keys in ngrams(text):
            total += [row.take(keys).sum() for row in self.scores]
            count += len(keys)
        p = _softmax(total / count + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each n-gram occurs."""
    found = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            seen = np.zeros(BUCKETS, bool)
            for keys in ngrams(text.as_py() or ""):
                seen[keys] = True
            found += seen
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at], pa.int64())], ["ngram", "documents"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each text and their share of the text, as 16-bit numbers and 32-bit floats."""
    for batch in batches:
        for i, text in enumerate(batch.column("text")):
            counts = sum((np.bincount(keys, minlength=BUCKETS) for keys in ngrams(text.as_py() or "")), np.zeros(BUCKETS, np.int64))
            at = np.flatnonzero(counts)
            shares = counts[at] / max(1, counts.sum())
            row = [batch.column("lang").slice(i, 1), pa.array([at.astype(np.uint16).tobytes()]), pa.array([shares.astype(np.float32).tobytes()])]
            yield pa.RecordBatch.from_arrays(row, ["lang", "ngrams", "shares"])


class FollowTheLeader:
    """Softmax regression by FTRL-proximal steps, with L1 and L2 penalties."""

    def __init__(self, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.0005, l2: float = 0.001):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((BUCKETS + 1, classes))
        self.n = np.zeros((BUCKETS + 1, classes))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        wrong = _softmax(x @ w)
        wrong[label] -= 1
        g = x[:, None] * wrong
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] += g * g


def train(docs: DataFrame, learn: Column) -> LanguageModel:
    """Learn from the rows of ``docs`` that ``learn`` picks and whose ``lang`` is not null.

    Document frequencies cover all of these rows; the weights are fitted to a
    seeded sample of about 4,000 of them, a fifth of which sets the temperature. Every
    language gets an equal part of the sample, about 50 rows at least, or all its rows
    if it has fewer; the bias then restores the true shares. Without such rows the
    model knows no language.
    """
    docs = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    found = docs.select("text").mapInArrow(_frequencies, "ngram int, documents long").groupBy("ngram").agg(F.sum("documents").alias("documents")).toPandas()
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    total = sum(sizes.values())
    idf = np.full(BUCKETS, np.log(1 + total))
    idf[found["ngram"]] = np.log((1 + total) / (1 + found["documents"])) + 0.1
    most = max(LEAST_OF_EACH, *water_fill(SAMPLE, [1] * len(sizes), list(sizes.values())))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n))))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(3)), F.lit(1 << 40)) / (1 << 40)
    sample = docs.where(draw < shares[F.col("lang")]).select("text", "lang").mapInArrow(_counts, "lang string, ngrams binary, shares binary").toPandas()
    sample = sample.sort_values(["lang"], kind="stable", ignore_index=True)
    languages = sorted(set(sample["lang"]))
    rows = [(at, share, languages.index(lang)) for lang, at, share in zip(sample["lang"], sample["ngrams"], sample["shares"]) if at]

    def example(i: int) -> tuple[np.ndarray, np.ndarray, int]:
        # Weighted when needed, so the sample is held once and in its short form.
        at, share = np.frombuffer(rows[i][0], np.uint16), np.frombuffer(rows[i][1], np.float32)
        return np.append(at, BUCKETS), np.append(share * idf[at] * 10, 0.1), rows[i][2]

    order = np.random.default_rng(3).permutation(len(rows))
    # Every fifth row of a language is held, so that each language is fitted.
    turn = np.zeros(len(languages), int)
    fitted, held = [], []
    for i in order:
        turn[rows[i][2]] += 1
        (fitted if turn[rows[i][2]] % 5 else held).append(i)
    model = FollowTheLeader(len(languages))
    for _ in range(EPOCHS):
        for i in fitted:
            model.learn(*example(i))
    w = model.weights(slice(None))
    logits = np.array([x @ w[at] for at, x, _ in map(example, held)]).reshape(-1, len(languages))
    labels = np.array([rows[i][2] for i in held], int)
    heats = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in heats]
    heat = heats[int(np.argmin(loss))] if len(labels) else 1.0
    drawn = sample["lang"].value_counts()
    prior = np.log([sizes[lang] / total * len(sample) / drawn[lang] for lang in languages])
    return LanguageModel(languages, np.ascontiguousarray((w[:-1] * idf[:, None] * 10 / heat).T, np.float32), w[-1] * 0.1 / heat + prior)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language of each whole text and its probability.

    They replace columns of the same names. Null texts and texts without a letter
    get ``und`` and 0. Only the text counts, so equal texts get equal results.
    """

    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())], ["lang_pred", "score"])

    predicted = F.arrow_udf(predict, "struct<lang_pred: string, score: double>")("text")
    rows = docs.select(F.struct(*docs.columns).alias("document"), predicted.alias("predicted"))
    return rows.select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")), "predicted.*")
