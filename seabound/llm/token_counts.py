"""Token counts under a unigram vocabulary, scoring each shared word beginning once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from math import log
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of counted words kept from batch to batch, about 600,000 words of usual length.
KNOWN_BYTES = 90_000_000
SPACE = "▁"
# What an unknown character costs beyond the rarest piece.
UNKNOWN = 10.0
_BREAK = re.compile("(?<=[^ ]) ")


def unigram_pieces(model: str) -> dict[str, float]:
    """The pieces of a SentencePiece file with log-probabilities by Zipf's law.

    The file lists its pieces from frequent to rare but holds no probabilities, so
    a piece's probability is taken to fall with the inverse of its rank.
    """
    from sentencepiece import SentencePieceProcessor

    found = SentencePieceProcessor(model_file=model)
    own = [i for i in range(found.get_piece_size()) if not (found.is_control(i) or found.is_unknown(i) or found.is_byte(i) or found.is_unused(i))]
    total = log(sum(1 / rank for rank in range(1, len(own) + 1)))
    return {found.id_to_piece(i): -log(rank) - total for rank, i in enumerate(own, 1)}


def _pretokens(text: str | None) -> list[str]:
    if not text:
        return []
    return _BREAK.split(text) if "  " in text else text.split(" ")


class UnigramCounter:
    """Counts the pieces of the likeliest segmentation of each text.

    A text is a row of pre-tokens, each a word with the spaces before it. Sorted,
    the distinct pre-tokens of all texts of a batch are the depth-first order of their
    trie: a pre-token goes on from the forward scores of the beginning it shares with
    the one before. Counts of complete pre-tokens are kept in ``known`` for later
    batches; it is emptied when they take more than ``KNOWN_BYTES``.
    """

    def __init__(self, pieces: Mapping[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN
        self.known: dict[str, int] = {}
        self.held = 0
        self.steps = 0

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of pieces of each text; ``texts`` is read twice."""
        new: set[str] = set()
        for text in texts:
            new.update(_pretokens(text))
        new.difference_update(self.known)
        self._learn(sorted(new))
        found = [sum(map(self.known.__getitem__, _pretokens(text))) for text in texts]
        self.held += sum(map(getsizeof, new)) + 100 * len(new)
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.held = 0
        return found

    def _learn(self, words: list[str]) -> None:
        pieces, longest = self.pieces.get, self.longest
        before, scores, counts = "", [0.0], [0]
        for word in words:
            token = SPACE + word.replace(" ", SPACE)
            shared = 0
            for a, b in zip(before, token):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], counts[shared + 1 :]
            self.steps += len(token) - shared
            for end in range(shared + 1, len(token) + 1):
                last = token[end - 1]
                best, count = (scores[-1] + self.unknown, counts[-1] + len(last.encode())) if last not in self.pieces else (-1e300, 0)
                for start in range(max(0, end - longest), end):
                    piece = pieces(token[start:end])
                    if piece is not None and scores[start] + piece > best:
                        best, count = scores[start] + piece, counts[start] + 1
                scores.append(best)
                counts.append(count)
            before = token
            self.known[word] = counts[-1]


class _Texts:
    """An Arrow column as Python texts, one at a time, as often as they are read."""

    def __init__(self, column: pa.Array):
        self.column = column

    def __iter__(self) -> Iterator[str | None]:
        return (text.as_py() for text in self.column)


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text, replacing a column of that name.

    Characters without a piece count as their UTF-8 bytes. Null and empty texts have no tokens.
    Texts are counted whole, however long; equal texts get equal counts, and an empty table none.
    """
    pieces = dict(pieces)

    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(pieces).count(_Texts(texts)), pa.int64())

    return docs.withColumn("n_tokens", F.arrow_udf(counts, "long")("text"))


_counters: list[UnigramCounter] = []


def _counter(pieces: dict[str, float]) -> UnigramCounter:
    """The process's counter for a vocabulary; tasks with the same one share what it knows."""
    if not _counters or _counters[0].pieces != pieces:
        _counters[:] = [UnigramCounter(pieces)]
    return _counters[0]
