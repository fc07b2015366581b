"""The stages one after the other on a small set of documents with one case of each kind."""

import corpus_pipeline
from texts import edited, invented


def test_each_stage_drops_its_own_cases(spark, scratch_dir):
    item = invented(900, 40, 5000)
    clean = [(i, invented(i, 150, 5000), "en", f"s{i % 3}") for i in range(60)]
    copies = [(100, clean[0][1], "en", "s0"), (101, edited(clean[1][1], 149), "en", "s1")]
    leak = [(102, f"{invented(901, 80, 5000)} {item} {invented(902, 80, 5000)}", "en", "s2")]
    blank = [(103, None, None, None), (104, "12 34 !!", "en", "s0")]
    documents = spark.createDataFrame([*clean, *copies, *leak, *blank], "doc_id long, text string, lang string, source string")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = [{i for i, *_ in [*clean, *copies, *leak]}, {i for i, *_ in [*clean, *leak]}, {i for i, *_ in clean}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, left):
        documents = stage(spark, documents, scratch_dir)
        assert {r.doc_id for r in documents.collect()} == ids
    result = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in result.collect()} <= left[-1] and result.count() >= 60
