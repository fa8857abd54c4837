"""The stages of the corpus pipeline hand on whole documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, odd_docs, data_root, tmp_dir, tokenizers_dir):
    # Columns that are called like those which the stages work with.
    clashing = ["n_tokens", "hits", "start", "n_lines", "n_dropped", "N_Words", "hit_items", "kept"]
    docs = odd_docs.drop(*clashing).withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in clashing})
    root, given = f"{data_root}/sf0.001", docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, root)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == given, name
        found.write.parquet(f"{tmp_dir}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_dir}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            kept = docs.where("doc_id IS NOT NULL").select("doc_id", *clashing).collect()
            assert len(kept) > 20 and all(r[c] == f"{c}{r.doc_id}" for r in kept for c in clashing), name
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count() > 20
