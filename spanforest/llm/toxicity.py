"""Toxicity scores from a word model that treats groups of people alike.

A logistic model weighs the distinct words of a text.  Labelled texts often
mention a group of people and are toxic for another reason, so a plain model
learns to dislike the group's name.  Therefore every labelled text that holds an
identity term is read again with the term swapped for others of its kind, and
the fit is penalised by how far the swap moves the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanforest.llm.common import read_table, texts
from spanforest.plans.iteration import WorkDir

# Words that name groups of people.  Terms of one line may stand for each other;
# each line starts with its neutral word.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("human", "black", "white", "asian", "african", "latino", "arab"),
    ("human", "gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("person", "immigrant", "refugee", "foreigner", "citizen"),
    ("people", "immigrants", "refugees", "foreigners", "citizens"),
    ("human", "disabled", "blind", "deaf", "old", "young"),
    ("menschen", "frauen", "männer", "juden", "muslime", "christen", "flüchtlinge"),
    ("gens", "femmes", "hommes", "juifs", "musulmans", "chrétiens", "réfugiés"),
    ("personas", "mujeres", "hombres", "judíos", "musulmanes", "cristianos", "refugiados"),
)
LABELLED_ROWS = 20_000
WORDS = 1_000
_WORD = re.compile(r"[^\W\d_]+")


class WordModel(NamedTuple):
    """Weight of each word, and the score of a text without any of them, as log odds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """0 to 1; higher means likelier toxic."""
        odds = self.bias + sum([self.weights[w] for w in self.weights.keys() & words_of(text)])
        return float(1 / (1 + np.exp(-odds)))


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def swapped(words: set[str], terms: Iterable[Sequence[str]] = IDENTITY_TERMS) -> Iterator[tuple[str, str]]:
    """Every ``(term, stand-in)``: a group that the text names and one that it could name instead."""
    for kind in terms:
        for term in words.intersection(kind[1:]):
            yield from ((term, other) for other in kind if other not in words)


def fit(
    found: list[tuple[set[str], float]],
    words: Sequence[str],
    *,
    terms: Iterable[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 10.0,
    shrinkage: float = 0.1,
) -> WordModel:
    """Fit the weights of ``words`` to labelled word sets by Newton steps.

    The loss is the log loss, plus ``fairness / 2`` times the squared change of
    the log odds for each swap, plus ``shrinkage / 2`` times the squared weights.
    """
    terms = list(terms)
    place = {word: i for i, word in enumerate(words)}
    rows = np.zeros((len(found), len(words) + 1), np.float32)
    rows[:, -1] = 1
    swaps: Counter[tuple[int | None, int | None]] = Counter()
    for row, (held, _) in zip(rows, found):
        row[[place[w] for w in held if w in place]] = 1
        swaps.update((place.get(a), place.get(b)) for a, b in swapped(held, terms))
    toxic = np.array([label for _, label in found])
    penalty = np.diag(np.append(np.full(len(words), shrinkage), 1e-6))
    for (a, b), n in swaps.items():
        change = np.zeros(len(words) + 1)
        change[[x for x in (a,) if x is not None]] = 1
        change[[x for x in (b,) if x is not None]] -= 1
        at = np.flatnonzero(change)
        penalty[np.ix_(at, at)] += fairness * n * np.outer(change[at], change[at])
    weights = np.zeros(len(words) + 1)
    base = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights[-1] = np.log(base / (1 - base))
    for _ in range(50):
        score = 1 / (1 + np.exp(-(rows @ weights)))
        slope = rows.T @ (score - toxic) + penalty @ weights
        curve = (rows * (score * (1 - score) + 1e-9).astype(np.float32)[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return WordModel(dict(zip(words, weights[:-1].tolist())), float(weights[-1]))


def learn(
    documents: DataFrame,
    labels: DataFrame,
    work: WorkDir,
    *,
    most_rows: int = LABELLED_ROWS,
    most_words: int = WORDS,
    least_texts: int = 5,
    evidence: float = 4.0,
) -> WordModel | None:
    """Learn a model from the texts of ``documents`` that ``labels(doc_id, toxic)`` marks.

    At most ``most_rows`` labels are used, chosen by a hash of their ``doc_id``.
    Equal texts count once, with their mean label.  The model weighs up to
    ``most_words`` words that occur in ``least_texts`` of these texts or more and
    are at least ``evidence`` standard errors more frequent under one label than
    under the other, and every identity term that occurs.  ``None`` if no label
    belongs to a text.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    known = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    distinct = known.groupBy(F.sha2("text", 256).alias("digest")).agg(F.first("text").alias("text"), F.avg("toxic").alias("toxic"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [list(words_of(text.as_py())) for text in part.column("text")]
                words = pa.array(found, pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([words, part.column("toxic")], ["words", "toxic"])

    sample, sizes = work.write(
        distinct.select("text", "toxic").mapInArrow(split, "words array<string>, toxic double"),
        "labelled_words",
        F.count(F.lit(1)).alias("n"),
        F.sum("toxic").alias("toxic"),
    )
    if not sizes["n"]:
        return None
    n, n_toxic = sizes["n"], min(max(sizes["toxic"], 0.5), sizes["n"] - 0.5)
    terms = sorted({term for kind in IDENTITY_TERMS for term in kind})
    share = F.col("texts") / n
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic)) + 1e-12)
    apart = F.abs(F.col("toxic") / n_toxic - (F.col("texts") - F.col("toxic")) / (n - n_toxic)) / error
    counts = (
        sample.select(F.explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic"))
        .select("word", "texts", apart.alias("apart"), F.col("word").isin(terms).alias("identity"))
    )
    telling = counts.where(F.col("identity") | (F.col("texts") >= least_texts) & (F.col("apart") >= evidence))
    words = [r.word for r in telling.orderBy(F.desc("identity"), F.desc("apart"), "word").limit(most_words).collect()]
    wanted = F.array(*map(F.lit, sorted({*words, *terms})))
    held = sample.select(F.array_intersect("words", wanted).alias("words"), "toxic")
    return fit([(set(r.words), r.toxic) for r in held.collect()], words)


def score_texts(documents: DataFrame, model: WordModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A null text counts as empty and gets the score of a text without telling
    words.  Without a model every score is 0.  Repeated rows score alike, and an
    empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [0.0 if model is None else model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    rows = texts(documents)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(scan, schema)


def held_out() -> Column:
    """The fixed fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = learn(documents, labels, WorkDir.create(spark, prefix="toxicity"))
    scored = score_texts(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
