"""Language identification by rank-order n-gram profiles.

A language's profile lists the most frequent n-grams of its labelled training
texts, ranked by count.  A document is ranked the same way.  Its out-of-place
distance to a profile is the sum of the rank differences of its n-grams, where
one that the profile lacks costs the full profile length.  The nearest profile
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanforest.llm.common import read_table, unused

UNDETERMINED = "und"
FOREIGN_SCORE = 0.2  # a text that scores less shares next to no n-grams with any learned language
PROFILE = 400
LONGEST = 3
SLICE = 1 << 20
_SPACE = 0
_LENGTH = np.uint32(1 << 30)  # the two high bits of a code hold the n-gram's length


def _letter_codes() -> np.ndarray:
    """A 10-bit code per code point: letters of common alphabets get their own, others share."""
    points = np.arange(0x110000)
    codes = np.where(points < 0x250, points, 0x250 + points % (1024 - 0x250)).astype(np.uint32)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    codes[~letter] = _SPACE
    return codes


_CODES: list[np.ndarray] = []


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all 1- to 3-grams of a whole text.

    Letters are lower-cased; everything else is a word boundary, and repeated
    boundaries count once.  Long texts are counted slice by slice, so the work
    arrays stay small.
    """
    if not _CODES:
        _CODES.append(_letter_codes())
    found = []
    for at in range(0, max(1, len(text)), SLICE):
        piece = f" {text[max(0, at - LONGEST + 1) if at else 0 : at + SLICE]} ".lower()
        letters = _CODES[0][np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
        letters = letters[keep]
        grams, run = [letters[letters != _SPACE] | _LENGTH], letters
        for n in range(2, LONGEST + 1):
            run = (run[:-1] << np.uint32(10)) | letters[n - 1 :]
            grams.append(run | np.uint32(n) * _LENGTH)
        found.append(np.unique(np.concatenate(grams), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([c for _, c in found])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, ties to the smaller code."""
    if len(counts) > most:
        least = np.partition(counts, len(counts) - most)[len(counts) - most]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:most]


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """A profile per ``lang`` from every labelled text; rows without text or label are skipped.

    Only the profiles reach the driver: ``size`` n-grams per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                by_lang.setdefault(lang, []).append(gram_counts(text.as_py()))
            for lang, found in by_lang.items():
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    counts = (
        labelled.select("lang", "text")
        .where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def identify(
    documents: DataFrame,
    profiles: dict[str, np.ndarray],
    size: int = PROFILE,
    columns: Sequence[str] = ("doc_id",),
    names: Sequence[str] = ("lang_pred", "score"),
) -> DataFrame:
    """``columns``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    ``names`` are what the two new columns are called.

    ``lang_pred`` is the language of the nearest profile, ties to the first in
    alphabetical order; ``und`` if the text is null, has no letter, or nothing
    was learned.  ``score`` is the share of the largest possible distance that
    the document stays below, 0 for ``und``.
    """
    langs = sorted(profiles)
    every = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.zeros(0, np.int64)
    ranks = np.full((len(every) + 1, len(langs)), -1, np.int64)  # the last row is for unknown n-grams
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(every, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        if text is None or not langs or not has_letter(text):
            return UNDETERMINED, 0.0
        own = ranked(*gram_counts(text), size)
        at = np.searchsorted(every, own)
        at[every[np.minimum(at, len(every) - 1)] != own] = len(every)
        theirs = ranks[at]
        off = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(0)
        best = int(off.argmin())
        return langs[best], float(1 - off[best] / (size * len(own)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [nearest(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(name) for name in columns),
                        pa.array([x for x, _ in found], pa.string()),
                        pa.array([x for _, x in found], pa.float64()),
                    ],
                    [*columns, *names],
                )

    new = [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    schema = T.StructType([*documents.select(*columns).schema.fields, *new])
    return documents.select(*dict.fromkeys([*columns, "text"])).mapInArrow(scan, schema)


def held_out() -> Column:
    """The fixed quarter of all documents that profiles never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents, learn_profiles(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(
    spark: SparkSession, documents: DataFrame, data_dir: str, least_score: float = FOREIGN_SCORE
) -> DataFrame:
    """``documents`` in a language that the labelled ones are written in.

    A document goes if its text is null or has no letter, or if even the nearest
    profile is so far away that the score stays under ``least_score``: another
    script, encoded data, random letters.  Where no label was there to learn from,
    every text with a letter stays.  An empty table stays empty.
    """
    profiles = learn_profiles(documents.where(~held_out()))
    lang, score = unused(documents, "lang_pred", "score")
    found = identify(documents, profiles, columns=documents.columns, names=(lang, score))
    known = (F.col(lang) != UNDETERMINED) & (F.col(score) >= least_score)
    return found.where(known if profiles else F.col("text").rlike(r"\p{L}")).select(documents.columns)
