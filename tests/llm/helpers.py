"""Small document tables for the tests; all texts are made up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, digest string, n int"


def documents(spark, texts, first_id=0, partitions=3):
    """One row per text, ids rising from ``first_id``; extra columns clash with names used inside."""
    rows = [(first_id + i, t, "en", "made up", None if t is None else len(t), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions) if rows else spark.createDataFrame([], DOCUMENTS)
