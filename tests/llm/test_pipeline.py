import os

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, tables)
    assert 100 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_each_group_keeps_one_row_whatever_the_ids(spark):
    # Invented rows: different texts with null or shared ids, a copy, a repeated row and texts without words.
    texts = [" ".join(f"{start}{i * step % 97}" for i in range(80)) for start, step in (("a", 5), ("b", 7), ("c", 11), ("d", 13))]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (9, texts[2]), (5, texts[3]), (7, None), (8, "")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, component_id int")
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect() if r.text) == sorted((str(i), t) for i, t in rows[:4])
    assert [r.doc_id for r in kept.collect() if not r.text] == [7]
    assert corpus_pipeline.near_dedup(spark, docs.limit(0), "").count() == 0
