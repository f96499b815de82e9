"""Models, fingerprints, token counts and vector search."""

import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from seabound.llm import language_id, toxicity
from seabound.llm.queries import document_languages, document_toxicity
from seabound.llm.spot_signatures import likeness, signatures, with_next
from seabound.llm.token_counts import UnigramCounter, count_tokens, unigram_pieces
from seabound.llm.vector_search import top_k


def test_languages_of_held_out_documents(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


def test_toxicity_of_held_out_documents(spark, data_dir):
    found = document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").toPandas()
    assert (found.toxic == found.predicted).mean() > 0.97


def test_models_without_training_rows(corpus):
    model = language_id.train(corpus, F.lit(False))
    assert {r.lang_pred for r in language_id.identify(corpus, model).collect()} == {"und"}
    labels = corpus.sparkSession.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score(corpus, toxicity.train(corpus, labels, F.lit(True)))
    assert scored.where("predicted = 1").count() == 0 and scored.count() == corpus.count()


def test_rare_languages_are_learned(spark, monkeypatch):
    # Made-up texts of two languages; four texts are of the second, far fewer than a sample of all would meet.
    monkeypatch.setattr(language_id, "SAMPLE", 100)
    words = lambda letters, i: " ".join(letters[(i * k) % 7 :][:4] + letters[(i + k) % 9 :][:3] for k in range(1, 40))
    rows = [(i, words("abcdefghiklm", i), "aa") for i in range(3_000)] + [(20_000 + i, words("nopqrstuvwxyz", i), "bb") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = language_id.train(docs, F.lit(True))
    assert [model.predict(words(letters, 5_000))[0] for letters in ("abcdefghiklm", "nopqrstuvwxyz")] == ["aa", "bb"]
    # Fractions, powers and Roman numeral signs are no letters.
    assert [model.predict(text)[0] == "und" for text in ("½ ²", "Ⅷ 12 _!", "", None, "½ a")] == [True, True, True, True, False]


def test_misspelt_words_share_subwords():
    bags = [["nice", "day", "horrible"] if i % 2 else ["nice", "day", f"word{i}"] for i in range(1280)]
    model = toxicity.fit(bags, np.arange(1280) % 2)
    assert model.score("a horriblle day") > model.score("a nice day") + 0.2


def test_subwords_of_many_words_take_little_memory():
    words = [f"training{i}" for i in range(100_000)]
    tracemalloc.start()
    grams, counts = toxicity._grams_by_word(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * grams.nbytes
    of = np.repeat(np.arange(len(words)), counts)
    every, owners = toxicity.subwords(words)
    assert (grams == every[np.argsort(owners, kind="stable")]).all() and (of == np.sort(owners)).all()


def test_token_counts_equal_a_unigram_model(tokenizers):
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizers}/piece_bpe_32k.model"
    pieces = unigram_pieces(path)
    model = pb.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        if piece.type == 1:
            piece.score = pieces[piece.piece]
    other = SentencePieceProcessor(model_proto=model.SerializeToString())
    counter = UnigramCounter(pieces)
    texts = ["", "a", "Counting the tokens of shared beginnings: count, counted, counter.", "two  spaces   here ", "línea\nnueva 🙂", "x" * 500]
    assert counter.count([*texts, None]) == [*(len(other.encode(text)) for text in texts), 0]


def test_token_counts_equal_a_plain_search(spark, monkeypatch):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -3.1, "▁ab": -4.4, "aba": -4.0, "ba": -3.3}
    rng = np.random.default_rng(4)
    texts = [None, "", " ", "  a", "é ab", *("".join(rng.choice(list("aab b"), n)) for n in range(60))]

    def plain(text):
        token = "▁" + text.replace(" ", "▁")
        best = [(0.0, 0)]
        for end in range(1, len(token) + 1):
            ways = [(best[start][0] + pieces[token[start:end]], best[start][1] + 1) for start in range(end) if token[start:end] in pieces]
            best.append(max(ways) if ways else (best[-1][0] - 100, best[-1][1] + len(token[end - 1].encode())))
        return best[-1][1]

    # Pre-tokens are counted on their own: a word and the spaces before it, all but the last of which are part of it.
    whole = [sum(map(plain, re.split("(?<=[^ ]) ", text))) if text else 0 for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").repartition(3)
    found = count_tokens(docs, pieces)
    assert sorted((r.text or "", r.n_tokens) for r in found.collect()) == sorted((text or "", n) for text, n in zip(texts, whole))
    assert found.columns == ["n_tokens", "text"] and count_tokens(docs.limit(0), pieces).count() == 0


def test_texts_of_a_batch_share_word_beginnings():
    pieces = {c: -1.0 for c in "▁abcdefghij"}
    texts = [f"abcdefgh{end}" for end in "abcdefghij"]
    together, alone = UnigramCounter(pieces), UnigramCounter(pieces)
    assert together.count(texts) == [n for text in texts for n in alone.count([text])]
    assert (together.steps, alone.steps) == (9 + 10, 100)


def test_fingerprints_and_next_documents(corpus):
    rows = with_next(corpus.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), {"spots": signatures(F.col("text"))}).select("*", likeness(F.col("spots"), F.col("next_spots")).alias("near")).collect()
    rows.sort(key=lambda r: r.doc_id)
    assert [r.next_text for r in rows] == [r.text for r in [*rows[1:], rows[0]]]
    assert all((r.spots == s.spots) for r in rows for s in rows if r.text == s.text)
    near = {r.doc_id: r.near for r in rows}
    assert near[202] == near[203] == near[200] == 1.0
    for r in rows:
        a, b = set(r.spots), set(r.next_spots)
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_every_word_counts_in_a_fingerprint(spark):
    # Made-up texts without common words of the listed languages, and one with some.
    words = [f"slovo{i}" for i in range(30)]
    some = ["the" if i % 11 == 5 else w for i, w in enumerate(words)]
    rows = [(" ".join([*own[:i], "jine", *own[i + 1 :]]),) for own in (words, some) for i in range(30)]
    found = spark.createDataFrame(rows, "text string").select(signatures(F.col("text")).alias("spots")).collect()
    assert len({tuple(r.spots) for r in found}) == 60


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [round(x, 2) for x in rng.normal(0, 0.3, 6).tolist()]) for i in range(60)] + [(60, [0.5] * 6), (61, [0.5] * 6), (62, None), (63, [0.1, None]), (64, [float("nan")]), (65, [1.0, 2.0]), (66, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_k(table, table.where("vec_id % 20 = 0")).collect())) == sorted(want)
