"""Quality, language and toxicity: held-out accuracy, odd texts, repeatable scores."""

import os
from collections import defaultdict

import pytest

from eventide.llm.language import document_languages, fit_languages, identify_language
from eventide.llm.quality import document_quality, fit_quality, keep_good, score_quality
from eventide.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity, swapped

ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !!"), (5, "x"), (6, "word " * 50_000), (7, "word"), (7, "word"), (None, "word")]


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def auc(rows):
    """Chance that a row of label 1 scores above one of label 0."""
    order, ranks, at = sorted(rows), defaultdict(list), 0
    for i, (score, _) in enumerate(order):
        ranks[score].append(i + 1)
    mean = {s: sum(r) / len(r) for s, r in ranks.items()}
    ones = [mean[s] for s, label in rows if label]
    zeros = len(rows) - len(ones)
    return (sum(ones) - len(ones) * (len(ones) + 1) / 2) / (len(ones) * zeros)


def held_out(spark, root, found, label):
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    rows = [tuple(r) for r in found.where("held_out").join(labels, "doc_id").select("score", label).collect()]
    return rows


def test_quality_of_held_out_documents(spark, root):
    found = document_quality(spark, root)
    assert found.where("score < 0 OR score > 1 OR score IS NULL OR predicted != int(score >= 0.5)").count() == 0
    assert auc(held_out(spark, root, found, "quality")) > 0.9


def test_toxicity_of_held_out_documents(spark, root):
    found = document_toxicity(spark, root)
    assert found.where("score < 0 OR score > 1 OR score IS NULL OR predicted != int(score >= 0.5)").count() == 0
    assert auc(held_out(spark, root, found, "toxic")) > 0.9


def test_language_of_held_out_documents(spark, root):
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, root).where("held_out AND lang_pred != 'und'").join(langs.where("lang IS NOT NULL"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_odd_texts_have_scores(spark):
    docs = spark.createDataFrame([(*r, "kept", 1.5) for r in ODD], "doc_id long, text string, lang_pred string, score double")
    learn = spark.createDataFrame([(i, f"good words number {i}" if i % 2 else f"### bad {i} $$$", i % 2, i % 2, "ab"[i % 2]) for i in range(200)]
                                  + [(500, None, None, None, None), (501, None, 1, 1, "a")], "doc_id long, text string, quality int, toxic int, lang string")
    for scored in (score_quality(docs, fit_quality(learn, learn)), score_toxicity(docs, fit_toxicity(learn, learn)),
                   identify_language(docs, fit_languages(learn))):
        rows = scored.collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.text == "word"}) == 1
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3, 4}


def test_no_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int, toxic int, lang string")
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {r.score for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {0.5}
    assert {r.lang_pred for r in identify_language(docs, fit_languages(none)).collect()} == {"und"}
    assert keep_good(none, none).count() == 0


def test_neutral_mentions_of_groups_do_not_count(spark):
    """In these made-up texts one group is mostly named in toxic ones; the penalty
    keeps its name from raising the score."""
    rows = []
    for i in range(600):
        toxic = i % 2
        group = "muslims" if (toxic and i % 10 < 8) or i % 40 == 0 else "christians"
        rows.append((i, f"{group} {'rotten filth vermin' if toxic else 'garden music lunch'} number{i % 37}.", toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([(1, "muslims garden lunch"), (2, "christians garden lunch"), (3, "muslims vermin"), (4, "christians vermin")], "doc_id long, text string")
    gap = {}
    for penalty in (0.0, 10.0):
        s = {r.doc_id: r.score for r in score_toxicity(probe, fit_toxicity(docs, docs, swap_penalty=penalty)).collect()}
        gap[penalty] = abs(s[1] - s[2])
        assert min(s[3], s[4]) > 0.5 > max(s[1], s[2])
    assert gap[10.0] < gap[0.0] / 2
    assert swapped("Muslims sang. Nothing here.")[1] == "christians sang."


def test_toxicity_scores_equal_a_plain_sum_of_weights(spark):
    import math
    import re

    docs = spark.createDataFrame([(i, f"{'vile filth' if i % 3 == 0 else 'quiet garden'} gardens number{i % 7} vile{i % 2}", int(i % 3 == 0)) for i in range(90)],
                                 "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs, max_features=12)
    assert 0 < len(model.weights) <= 12
    for r in score_toxicity(docs, model).collect():
        words, total = set(re.findall(r"[a-z]+", r.text)), model.offset
        for name, weight in model.weights.items():
            total += weight * math.log1p(sum(w + " " == name or w[:len(name)] == name and len(name) in (4, 5, 6, 7) for w in words))
        assert r.score == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-12)


def test_texts_of_numerals_have_no_language(spark):
    learn = spark.createDataFrame([(i, f"garden number{i % 5}", "a") for i in range(50)], "doc_id long, text string, lang string")
    texts = ["½", "x²", "① Ⅷ ²", "garden", "12 ½ !", "é"]
    found = identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), fit_languages(learn))
    assert {texts[r.doc_id] for r in found.collect() if r.lang_pred == "und"} == {"½", "① Ⅷ ²", "12 ½ !"}
