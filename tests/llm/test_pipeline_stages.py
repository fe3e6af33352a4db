"""The corpus pipeline from end to end, over a table with columns of awkward names."""

import os

import corpus_pipeline


def test_pipeline_keeps_one_copy_of_everything_clean(spark, scratch):
    # All texts are made up.
    english = ["the cat and the dog went over there with that", "of all the things which they would have, this", "about other words"]
    long = "a passage that stands in two documents and has far more than fifty bytes in it"
    texts = [*english, english[0], None, "", "....", "日本語", f"{long} the end", f"so it begins: {long}"]
    rows = [(i, text, "en" if text in english else None, "made up", 0.5, "x", 7) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, score double, row_key string, passage_removed int"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 3, 8, 9}
    assert all(len(p.ids) % 4 == 0 for p in pieces)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
