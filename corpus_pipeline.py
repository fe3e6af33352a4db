"""From raw documents to packed training sequences.

Each stage reads what the stage before it wrote, decides over all of it, and
passes on the documents it keeps; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanforest.llm.common import read_table
from spanforest.llm.exact_dedup import drop_exact_copies
from spanforest.llm.langid import drop_unidentified
from spanforest.llm.packing import pack_for_training
from spanforest.llm.shared_passages import drop_repeated_passages
from spanforest.llm.simhash import drop_near_copies
from spanforest.plans.iteration import WorkDir

STAGES = [
    ("language", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("shared_passages", drop_repeated_passages),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    work = WorkDir.create(spark, prefix="corpus")
    documents = read_table(spark, data_dir, "documents")
    previous = None
    for name, stage in STAGES:
        documents, _ = work.write(stage(spark, documents, data_dir), name)
        if previous:
            work.release(previous)
        previous = name
    return documents
