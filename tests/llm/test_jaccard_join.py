"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from seabound.llm.jaccard_join import first_ngrams, similar_sets


def ngrams(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def smallest_reachable(texts, percent=80):
    """The smallest id that each document reaches over links, by comparing all pairs."""
    sets = {i: ngrams(text) for i, text in texts.items()}
    smallest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            return smallest


def edited_copies():
    """Made-up texts: groups of near copies, some around a lost original, others in chains; and passages that many texts share."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([4, 5, 6, 9, 20, 60, 200]))]
        text = base
        for _ in range(rng.randrange(2, 14)):
            text = list(text if group % 3 == 0 else base)
            for _ in range(rng.randrange(1 + len(base) // 40 + group % 2)):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text + [word() for _ in range(rng.randrange(3))]))
    texts += [" ".join([*passage, *(word() for _ in range(rng.randrange(4, 25)))]) for _ in range(40)]
    return texts


@pytest.mark.parametrize("percent", [80, 60])
def test_groups_equal_those_of_all_pairs(spark, corpus, percent):
    made = spark.createDataFrame([(1000 + 7 * i % 997, text) for i, text in enumerate(edited_copies())], "doc_id long, text string")
    docs = corpus.unionByName(made, allowMissingColumns=True).repartition(4)
    found = similar_sets(docs, percent=percent).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    want = smallest_reachable(texts, percent)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert len(found) == docs.count() and len(set(want.values())) < len(want) - 50
    assert all(r.n_shingles == len(ngrams(texts[r.doc_id])) for r in found if r.doc_id is not None)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_no_documents(corpus):
    assert similar_sets(corpus.limit(0)).count() == 0


def test_first_ngrams():
    assert [first_ngrams(n, 80) for n in (1, 4, 5, 10, 100)] == [1, 1, 2, 3, 21]
