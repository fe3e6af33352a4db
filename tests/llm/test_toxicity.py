import os

import numpy as np
from pyspark.sql import functions as F

from spanforest.llm.toxicity import document_toxicity, fit, learn, score_texts, swapped, words_of
from spanforest.plans.iteration import WorkDir

from .helpers import documents

# All sentences here are made up for the test.
KINDS = [("people", "plumbers", "bakers", "tailors")]


def sentences(rng, n=600):
    """Insults fall mostly on texts that mention bakers; the mention itself is neutral."""
    for _ in range(n):
        rude = rng.random() < 0.3
        words = set(rng.choice(["the", "shop", "opens", "today", "bread", "street"], 3))
        if rude and rng.random() < 0.7:  # other rude texts use no telling word
            words.add("dreadful")
        if rng.random() < (0.9 if rude else 0.05):
            words.add("bakers")
        elif rng.random() < 0.3:
            words.add("plumbers")
        yield words, float(rude)


def test_swaps_stay_within_a_kind_and_skip_words_at_hand():
    assert sorted(swapped({"bakers", "bread", "tailors"}, KINDS)) == [
        ("bakers", "people"), ("bakers", "plumbers"), ("tailors", "people"), ("tailors", "plumbers"),
    ]
    assert list(swapped({"people"}, KINDS)) == []


def test_penalty_frees_neutral_mentions_and_keeps_insults():
    found = list(sentences(np.random.default_rng(1)))
    words = ["dreadful", "bakers", "plumbers", "bread"]
    plain = fit(found, words, terms=KINDS, fairness=0)
    fair = fit(found, words, terms=KINDS)
    assert plain.score("Bakers open the shop") > 0.5  # the fault that the penalty mends
    assert fair.score("Bakers open the shop") < 0.5
    assert abs(fair.weights["bakers"] - fair.weights["plumbers"]) < 0.2
    assert fair.score("dreadful bread") > 0.5


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_toxicity(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    judged = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic", "score").toPandas()
    caught = judged[judged.toxic == 1].predicted.mean()
    accused = judged[judged.toxic == 0].predicted.mean()
    assert caught > 0.8 and accused < 0.01, (caught, accused)


def test_odd_tables(spark):
    made = documents(spark, [None, "", "fine words", "awful words", "awful words"]).withColumn("score", F.lit("clash"))
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn(made, none, WorkDir.create(spark)) is None
    assert {r.score for r in score_texts(made, None).collect()} == {0.0}
    marks = spark.createDataFrame([(2, 0), (3, 1), (4, 1), (4, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    model = learn(made, marks, WorkDir.create(spark), least_texts=1, evidence=0.0)
    got = {r.doc_id: r.score for r in score_texts(made, model).collect()}
    assert got[0] == got[1] and got[3] == got[4] > got[2]
    assert score_texts(documents(spark, []), model).count() == 0


def test_words_are_whole_and_lower_case():
    assert words_of("Élan, foo_BAR 12x!") == {"élan", "foo", "bar", "x"}
