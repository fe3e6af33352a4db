"""Fill-in-the-middle training texts, cut at word borders.

A text is cut into prefix, middle and suffix, and the middle moves to the end,
so that a left-to-right model learns to fill gaps.  Cuts fall between units: a
run of ASCII letters, or any other single character.  The units' ends are kept
as a compressed boundary set, which gives the offset of both cuts by rank.

Where the cuts fall and which form a text takes depends on its ``doc_id`` and
the seed alone, so a rerun or another partitioning gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforest.llm.boundary_sets import BoundarySet
from spanforest.llm.common import read_table, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_OUT = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(text: str) -> BoundarySet:
    """0 and the end offset of every unit, in code points."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = points | np.uint32(32)
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    border = np.ones(len(points) + 1, bool)
    border[1:-1] = ~(letter[1:] & letter[:-1])
    return BoundarySet(np.flatnonzero(border))


def transform(text: str, key: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, prefix and middle length, and the text to train on.

    ``rate`` and ``suffix_first`` are percentages; ``key`` decides the cuts.
    """
    ends = unit_ends(text)
    units = len(ends) - 1
    digest = sha256(key.encode()).hexdigest()
    one, two, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, PLAIN, None, None, text
    start, end = (ends.select(cut) for cut in sorted((one % (units + 1), two % (units + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return units, SUFFIX_FIRST, start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, PREFIX_FIRST, start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, *, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """One training text per row of ``documents``, from its whole text.

    ``rate`` percent of the texts are cut; of those, ``suffix_first`` percent put
    the suffix before the prefix.  Returns ``doc_id``, ``n_units``, ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null
    for plain texts) and ``output``.

    An empty text, and one that holds a mark of the format, stays plain.  A null
    text counts as empty, and a null ``doc_id`` takes the cuts of an empty id.
    Repeated rows give equal results, and an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("doc_id")
                rows = [
                    transform(text.as_py(), f"{seed}:{'' if doc_id is None else doc_id}", rate, suffix_first)
                    for doc_id, text in zip(ids.to_pylist(), part.column("text"))
                ]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    return texts(documents).mapInArrow(scan, _OUT)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from a training text and its form."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document was cut, with digests of its training text and of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
