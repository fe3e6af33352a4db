import random

import numpy as np

from spanforest.llm.langid import drop_unidentified, gram_counts, identify, learn_profiles, ranked

from .helpers import DOCUMENTS, documents

WORDS = {
    "en": "the of and that with which have from they this would there their about other into could".split(),
    "de": "der die und nicht über für eine sich werden schon müssen können zwischen wieder".split(),
    "fr": "le la les des que pour dans être avec même où après déjà très leur cette".split(),
}


def made_up(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_profiles_tell_held_out_texts_apart(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, lang, 60), lang, "made up", 0, "x", 1) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    profiles = learn_profiles(spark.createDataFrame([*rows, (98, None, "en", "", 0, "", 1), (99, "x", None, "", 0, "", 1)], DOCUMENTS))
    assert sorted(profiles) == ["de", "en", "fr"]
    new = [made_up(rng, lang, 25) for lang in ["en", "de", "fr"] * 20]
    odd = [None, "", "12 %%% !", "日本語", "the " * 400_000]
    got = {r.doc_id: r for r in identify(documents(spark, new + odd), profiles).collect()}
    assert [got[i].lang_pred for i in range(60)] == ["en", "de", "fr"] * 20
    assert [got[i].lang_pred for i in (60, 61, 62)] == ["und"] * 3
    assert got[63].lang_pred in profiles and got[64].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_grams_match_brute_force():
    text = "Ab, ab  c'É " * 30
    whole = gram_counts(text)
    clean = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    want = {}
    for n in (1, 2, 3):
        for i in range(len(clean) - n + 1):
            gram = clean[i : i + n]
            if gram != " ":
                want[gram] = want.get(gram, 0) + 1
    assert sorted(whole[1].tolist()) == sorted(want.values())
    top = ranked(*whole, 3)
    assert len(top) == 3 and whole[1][np.searchsorted(whole[0], top)].tolist() == sorted(want.values())[: -4 : -1]


def test_stage_drops_only_what_has_no_language(spark):
    docs = documents(spark, ["the of and that", None, "...", "with which have", "der die und nicht"])
    kept = drop_unidentified(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
    assert drop_unidentified(spark, documents(spark, []), "").count() == 0


def test_stage_keeps_texts_when_no_label_was_learned(spark):
    rows = [(i, text, None, "made up", 0, "x", 1) for i, text in enumerate(["the of and", None, "12 %", "日本語", "é"])]
    kept = drop_unidentified(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]


def test_stage_drops_texts_that_no_learned_language_explains(spark):
    """Made-up English and French; which of them stays depends on what was learned."""
    rng = random.Random(3)
    french = "où déjà même très après être"
    rows = [(i, made_up(rng, "en", 40), "en", "made up", 0, "x", 1) for i in range(20)]
    rows += [(100, french, None, "", 0, "x", 1), (101, "日本語 日本語", None, "", 0, "x", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumnRenamed("digest", "score").withColumnRenamed("n", "row")
    kept = drop_unidentified(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(20)) and kept.where("doc_id = 101").count() == 0
    strict = drop_unidentified(spark, docs, "", least_score=0.45)
    assert strict.where("doc_id = 100").count() == 0
    learned = docs.unionByName(docs.where("doc_id = 100").selectExpr("doc_id + 1 as doc_id", "text", "'fr' as lang", "source", "n_chars", "score", "row"))
    assert drop_unidentified(spark, learned, "", least_score=0.45).where("doc_id = 100").count() == 1
