"""Token ids of whole texts by a byte-level BPE tokenizer, encoding each distinct word once."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path
from sys import getsizeof

import numpy as np

# Bytes of encoded words kept from batch to batch, about 700,000 words of usual length.
KNOWN_BYTES = 150_000_000
_SPACES = tuple(c + " " for c in map(chr, range(0x3001)) if c.isspace())
_BREAK = re.compile(r" (?=\S)")
# Byte-level vocabularies write a byte as the character of its number if that is
# visible, and the other bytes, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTES = {chr(b): b for b in range(256) if b not in _HIDDEN} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}
# How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ASCII = dict.fromkeys(range(128))
_loaded: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]


def _merger(path: str) -> tuple[Callable[[list[str]], list[bytes]], Callable[[str], list[int]]]:
    """The merges of a tokenizer file, applied to words of letters with a space before each, and to any text.

    tiktoken merges single words several times faster than tokenizers. It takes
    the lowest id first, so ids must rise in the order of the merges. Many words go
    in one call, as a call costs more than merging a word; the lengths of the tokens
    tell where each word ends.
    """
    from tiktoken import Encoding

    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    merges = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    merged = [model["vocab"][piece] for piece in merges]
    if merged != sorted(merged):
        raise ValueError(f"token ids do not follow the order of the merges: {path}")
    letters = [piece for piece in model["vocab"] if len(piece) == 1]
    ranks = {bytes(_BYTES[c] for c in piece): model["vocab"][piece] for piece in letters + merges}
    encode, split = (Encoding(Path(path).stem, pat_str=x, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for x in (" [^ ]+", _SPLIT))
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(piece) for piece in ranks]

    def merged(words: list[str]) -> list[bytes]:
        if not words:
            return []
        text = " " + " ".join(words)
        ids = np.array(encode(text), "<u4")
        starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
        cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]) - sizes[ids], starts)).tolist()
        found = ids.tobytes()
        return [found[a:b] for a, b in zip(cuts, [*cuts[1:], len(found)])]

    return merged, split


class WordEncoder:
    """Encodes texts word by word.

    The tokenizer never joins a space to what stands before it, so a text's ids
    are those of its parts, each starting at a space. ``known`` maps a part
    without its leading space to its ids; the first part of a text, which has
    none, is kept under a space and the part. It is emptied when its words take more
    than ``KNOWN_BYTES``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merged, self.split = _merger(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends = {c: array("I", self.tokenizer.encode(c, add_special_tokens=False).ids).tobytes() for c in ".,"}
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = []
        for text in texts:
            own = _BREAK.split(text) if any(s in text for s in _SPACES) else text.split(" ")
            own[0] = " " + own[0]
            parts.append(own)
        new = set().union(*parts).difference(self.known)
        self._learn(new)
        ids = self.known.__getitem__
        found = [b"".join(map(ids, own)) for own in parts]
        self.held += sum(map(getsizeof, new)) + sum(map(getsizeof, map(ids, new))) + 100 * len(new)
        if self.held > KNOWN_BYTES:
            self.known.clear()
            self.held = 0
        return found

    def _learn(self, words: set[str]) -> None:
        other, ended, stems = [], [], set()
        for word in words:
            stem = word[:-1] if word[-1:] in (".", ",") else word
            if not stem.isalpha():
                other.append(word)
                continue
            stems.add(stem)
            if stem is not word:
                ended.append(word)
        # A space and a word of letters are never split by the tokenizer.
        plain = list(stems.difference(self.known))
        self.known.update(zip(plain, self.merged(plain)))
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.ends[word[-1]]
        rest = []
        for word in other:
            raw = word[1:] if word[:1] == " " else " " + word
            # Letters and ASCII characters are of the same kind in every version of Unicode.
            if (word.isascii() or (word.translate(_ASCII) or "a").isalpha()) and not any(token in raw for token in self.added):
                self.known[word] = array("I", self.split(raw)).tobytes()
            else:
                rest.append((word, raw))
        for (word, _), found in zip(rest, self.tokenizer.encode_batch([raw for _, raw in rest], add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
