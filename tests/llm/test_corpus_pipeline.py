"""The stages of the corpus pipeline one after the other on stored documents."""

from __future__ import annotations

import corpus_pipeline
from dwkeeper.sources.scratch import materialize


def test_each_stage_takes_effect_on_what_the_one_before_kept(spark, odd_dir):
    docs, sizes = spark.read.parquet(f"{odd_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS
        sizes.append(docs.count())
    good, distinct, masked, mixed = sizes
    assert good > distinct == masked and mixed > 0
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.where("start = 0").count() == mixed


def test_documents_without_an_id_or_with_a_shared_one_are_told_apart_by_text(spark, odd_dir):
    # The texts are made up for the test.
    a, b, c, d, e = (" ".join(f"{word}{k}" for k in range(40)) for word in ("ash", "birch", "cedar", "date", "elm"))
    given = [(None, a), (None, b), (None, c), (-5, c), (7, d), (7, e), (7, e), (8, d), (30, a + " more")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in given],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir).collect()]
    assert sorted(found, key=str) == sorted([(None, b), (-5, c), (7, d), (7, e), (30, a + " more")], key=str)
