"""Toxicity scores from subword embeddings that are averaged into a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
SIZE = 8
SHORTEST, LONGEST = 3, 7
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 4000
EPOCHS = 12
BATCH = 64
KNOWN_WORDS = 600_000
WORDS_AT_ONCE = 20_000
_WORD = re.compile(r"\w+")
_FACTOR = np.uint64(0x100000001B3)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character n-grams of ``<word>``, and the place of the word of each."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    of = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    key, found, owners = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, LONGEST + 1):
        key = key[: len(codes) - n + 1] * _FACTOR + codes[n - 1 :]
        if n >= SHORTEST:
            inside = of[: len(key)] == of[n - 1 :]
            grams = key[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 17)
            found.append(grams.astype(np.int64))
            owners.append(of[: len(key)][inside])
    return np.concatenate(found), np.concatenate(owners)


def _grams_by_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all words, word by word, and their number for each word.

    Takes some words at a time, as :func:`subwords` needs many times the room of its result.
    """
    found, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = words[start : start + WORDS_AT_ONCE]
        grams, of = subwords(some)
        found.append(grams[np.argsort(of, kind="stable")].astype(np.int32))
        counts.append(np.bincount(of, minlength=len(some)))
    return np.concatenate(found), np.concatenate(counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """``grams`` is each subword vector's pull towards the toxic class, ``bias`` that of any word."""

    grams: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def word_logits(self, words: list[str]) -> np.ndarray:
        grams, of = subwords(words)
        return np.bincount(of, self.grams[grams], len(words)) / np.maximum(1, np.bincount(of, minlength=len(words))) + self.bias

    def score(self, text: str | None) -> float:
        """The probability of the text's most toxic word; that of an empty word without any."""
        parts = set((text or "").split())
        new = parts.difference(self.known)
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = parts
            split = [(part, word) for part in new for word in _WORD.findall(part.lower()) or [""]]
            for start in range(0, len(split), 50_000):
                some = split[start : start + 50_000]
                for (part, _), logit in zip(some, self.word_logits([w for _, w in some]).tolist()):
                    self.known[part] = max(logit, self.known.get(part, logit))
        return float(_sigmoid(max(map(self.known.__getitem__, parts), default=self.bias)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text."""
    for batch in batches:
        words = [sorted(set(_WORD.findall((text.as_py() or "").lower()))) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])


def fit(bags: Iterable[Iterable[str]], toxic: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Train subword vectors and the softmax jointly from labelled documents.

    A label holds for the document, not for a word: a document is toxic if any
    of its words is, so its probability joins those of its distinct words.
    """
    places: dict[str, int] = {}
    docs = [np.array([places.setdefault(w, len(places)) for w in bag], np.int32) for bag in bags]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (SIZE, BUCKETS)).astype(np.float32)
    output = rng.normal(0, 0.3, (SIZE, 2)).astype(np.float32)
    bias = np.array([3.0, -3.0], np.float32)
    if not len(docs) or not places:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -6.0)
    grams, counts = _grams_by_word(list(places))
    ends = np.cumsum(counts)
    squares = [np.full_like(a, 1e-8) for a in (vectors, output, bias)]
    for epoch in range(EPOCHS):
        rate = 0.15 * (1 - epoch / EPOCHS)
        for some in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // BATCH)):
            words = np.concatenate([docs[i] for i in some])
            owner = np.repeat(np.arange(len(some)), [len(docs[i]) for i in some])
            if not len(words):
                continue
            n = counts[words]
            starts = np.cumsum(n) - n
            own = grams[np.repeat(ends[words] - n - starts, n) + np.arange(n.sum())]
            mean = np.stack([np.add.reduceat(v[own], starts) for v in vectors]) / n
            logits = output.T @ mean + bias[:, None]
            p = _sigmoid(logits[1] - logits[0])
            clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-7)), len(some))
            any_toxic = np.maximum(-np.expm1(clean), 1e-7)
            blame = np.where(toxic[some] == 1, -(1 - any_toxic) / any_toxic, 1.0)[owner] * p / len(some)
            pull = (output[:, 1] - output[:, 0])[:, None] * (blame / n)
            steps = [
                np.stack([np.bincount(own, np.repeat(row, n), BUCKETS) for row in pull]),
                np.stack([-(mean @ blame), mean @ blame], axis=1),
                np.array([-blame.sum(), blame.sum()]),
            ]
            for value, square, step in zip((vectors, output, bias), squares, steps):
                square += step * step
                value -= rate * step / np.sqrt(square)
    return ToxicityModel(((output[:, 1] - output[:, 0]) @ vectors).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Learn from labelled documents that ``learn`` picks, a condition on ``doc_id``.

    Fits a seeded sample of at most 2,000 toxic and 4,000 clean documents. Rows
    without a label or text teach nothing.
    """
    labels = labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    turn = [F.xxhash64("doc_id", F.lit(5)), F.col("doc_id")]
    chosen = labels.where("toxic = 1").orderBy(*turn).limit(TOXIC_SAMPLE).union(labels.where("toxic = 0").orderBy(*turn).limit(CLEAN_SAMPLE))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(_bags, "toxic int, words array<string>").toArrow()
    # The words stay in Arrow's short form; only those of one text at a time become strings.
    toxic, words = sample["toxic"].to_numpy(), sample["words"]
    order = sorted(range(len(words)), key=lambda i: (toxic[i], " ".join(words[i].as_py()[:20])))
    return fit((words[i].as_py() for i in order), toxic[order])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic, and ``predicted``, 1 from 0.5 on.

    They replace columns of the same names. Null and empty texts get the low score
    of a text without words. Equal texts get equal scores.
    """

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    own = F.arrow_udf(scores, "double")("text")
    rows = docs.select(F.struct(*docs.columns).alias("document"), own.alias("score"))
    kept = (F.col("document")[c].alias(c) for c in docs.columns if c not in ("score", "predicted"))
    return rows.select(*kept, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
