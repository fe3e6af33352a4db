"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as it is, with null as the empty string."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and whole ``text`` only, so that no other column can clash."""
    return documents.select("doc_id", whole_text())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key(digest: Column | None = None) -> Column:
    """What a row is known by: its ``doc_id``, null after all others, and the SHA-256 of its whole text.

    ``digest`` is that hash as lowercase hex, where it is at hand.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("nameless"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        (F.sha2(whole_text(), 256) if digest is None else digest).alias("digest"),
    )


def unused(documents: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened by underscores until no column of ``documents`` has it."""
    taken = {column.lower() for column in documents.columns}
    return [next(n for k in range(len(taken) + 1) if (n := name + "_" * k).lower() not in taken) for name in names]


def only(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``documents`` for each ``row_key`` in ``kept``; all columns stay.

    Of rows that repeat both id and text, any one stays.  Columns of ``documents``
    may have any name.
    """
    keyed = documents.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return keyed.join(kept.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
