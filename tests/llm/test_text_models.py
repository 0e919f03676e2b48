"""Quality, languages, licences and the language model.  Texts are made up."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsift.llm.language_model import (PhraseKeys, _chunk_batch, _chunks, _counts, _tokens, _writer, fit_ngrams,
                                        perplexity_scores)
from jobsift.llm.languages import LanguageModel, text_languages
from jobsift.llm.licences import evaluate, licence_notices, postfix
from jobsift.llm.quality import quality_scores

RNG = random.Random(5)
EN = "the of and to in that is was for it with as his on be at by had not are but from or have an they".split()
DE = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split()


def prose(words, n):
    return " ".join(RNG.choice(words) for _ in range(n)).capitalize() + "."


def test_quality_on_held_out_texts(spark):
    docs = [(i, prose(EN, RNG.randrange(20, 200)) if i % 2 else "spam###!! " * RNG.randrange(5, 200), "x")
            for i in range(200)] + [(None, None, "x"), (500, "", "x"), (501, "word " * 50_000, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_scores(table, labels, F.col("doc_id") < 100).collect()}
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == i % 2 for i in range(100, 200)) >= 97
    one_class = quality_scores(table, labels.filter("quality = 1")).select("score").distinct().collect()
    assert [r.score for r in one_class] == [0.5]
    assert quality_scores(table.limit(0), labels).count() == 0


def test_languages_of_mixed_texts(spark):
    learn = spark.createDataFrame([(prose(EN, 80), "en") for _ in range(40)] + [(prose(DE, 80), "de") for _ in range(40)]
                                  + [("?", None)], "text string, lang string")
    model = LanguageModel.fit(learn)
    docs = spark.createDataFrame([(1, prose(EN, 50)), (2, prose(DE, 50)), (3, prose(EN, 90) + prose(DE, 30)), (4, None),
                                  (5, "12 + 3"), (6, ""), (6, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in text_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert set(got[1].languages) == {"en"} and set(got[3].languages) == {"en", "de"}
    assert got[3].languages["en"] == pytest.approx(0.75, abs=0.08) and got[4].score == 0
    untaught = text_languages(docs, LanguageModel.fit(learn.limit(0))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in untaught] == ["und"]


def test_licence_expressions():
    assert postfix("MIT OR GPL-2.0 WITH Classpath-exception AND ISC") == \
        ["mit", "gpl-2.0", "classpath-exception", "with", "isc", "and", "or"]
    assert postfix("(MIT OR") == ["mit"] and postfix("") == [] and postfix(") AND") == []
    assert evaluate(postfix("MIT AND GPL-2.0")) == (0.4, {"mit", "gpl-2.0"})
    assert evaluate(postfix("MIT OR GPL-2.0"))[0] == 1.0 and evaluate(postfix("GPL-2.0 WITH x"))[0] == 0.7


def test_licence_places(spark):
    texts = [(1, "Under the MIT-License. Under the mit LICENSE, x"), (2, None), (3, "under the mit licenses"),
             (4, "été cc by/nc 4\n# SPDX-License-Identifier: ISC OR MIT\n"), (5, "under the mit license " * 20_000)]
    got = {r.doc_id: tuple(r)[1:7] for r in licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: (9, 2, 0, 4, "mit", "mit"), 2: (0, 0, None, None, "", ""), 3: (4, 0, None, None, "", ""),
                   4: (11, 1, 1, 1, "cc-by-nc", "cc-by-nc,isc,mit"), 5: (80_000, 20_000, 0, 79_996, "mit", "mit")}


def test_language_model_counts_and_sums_to_one(spark):
    texts = ["the cat sat", "The cat ran", "a dog sat on the cat", None, "", "the cat sat"] * 3
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = fit_ngrams(docs)
    words = [w for t in texts for w in [*(t or "").lower().split(), None]]
    assert (model.words, model.vocabulary) == (len(words), len(set(words)))
    got = {r.doc_id: r for r in perplexity_scores(docs, model).collect()}
    base = sum(math.log10((words.count(w) + 1) / (len(words) + len(set(words)) + 1)) for w in ["the", "cat", "sat", None])
    assert got[0].base_score == pytest.approx(base) and (got[0].n_tokens, got[0].n_known) == (4, 4)
    assert got[0].score > base and got[3].n_tokens == 1
    for context in ("the", "cat", "never-seen", "the cat", "on the cat", "cat the"):
        tokens, offsets = _tokens(pa.array([context] + [f"{context} {w}" for w in {*words, "new"} if w]))
        _, logs = model.log10(tokens, offsets)
        assert sum(10 ** logs[i + len(context.split())] for i in offsets[:-1]) == pytest.approx(1, abs=1e-6)
    empty = fit_ngrams(docs.limit(0))
    assert perplexity_scores(docs, empty).filter("score > 0 or base_score <> 0").count() == 0


def test_phrases_of_three_words_count(spark):
    # Every pair of words is equally frequent; only whole phrases tell a from b.
    learn = ["x a p", "y a q", "x b q", "y b p"] * 20
    docs = spark.createDataFrame(list(enumerate(learn)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "x a p"), (2, "x a q")], "doc_id long, text string")

    def scores(order):
        return [r.score for r in perplexity_scores(asked, fit_ngrams(docs, order=order)).orderBy("doc_id").collect()]

    assert scores(2)[0] == pytest.approx(scores(2)[1])
    assert scores(3)[0] > scores(3)[1] + 0.5 and scores(4)[0] > scores(3)[0]


def test_counts_beyond_32_bits(tmp_path):
    many = np.array([5_000_000_000], np.int64)
    write = _writer(tmp_path.as_uri(), PhraseKeys(0, 0))
    rows = [r for _ in range(2) for r in _chunks("word", np.array([7], np.uint64), many, 0)]
    file = next(write([_chunk_batch(rows)])).to_pylist()[0]
    assert _counts(file["path"], file["n"]).tolist() == [10_000_000_000]
