import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from tagloom.llm import queries


def test_stages_over_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = queries.table(spark, folder, "documents")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == documents.columns
        docs = kept.checkpoint()
    left = {r.doc_id for r in docs.collect()}
    assert 0 < len(left) < documents.count()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left
    assert packed.where("ids IS NULL OR length(ids) != 4 * length").count() == 0
