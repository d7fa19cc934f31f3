from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.mixing import mix_sources


def test_stages_pass_documents_on(spark, sf001):
    first = docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.schema == first.schema
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.where("start = 0").count() == counts[4]


def test_empty_table(spark, sf001, scratch):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_rows_that_share_an_id_or_have_none(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300).cache()
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        once = sorted((r["doc_id"], r["text"]) for r in stage(spark, docs, sf001).collect())
        twice = stage(spark, docs.union(nameless).union(docs), sf001).collect()
        assert sorted((r["doc_id"], r["text"]) for r in twice) == once
        assert stage(spark, nameless.union(nameless), sf001).count() == len(once)


def test_mix_repeats_rows_not_ids(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    for doc_id in (F.lit(None).cast("long"), F.lit(7).cast("long"), F.col("doc_id")):
        same = docs.withColumn("doc_id", doc_id).cache()
        words = Counter()
        for r in corpus_pipeline.mix(spark, same, sf001).collect():
            words[r["source"]] += len((r["text"] or "").encode().split())
        planned = mix_sources(same.withColumn("name", F.col("source")), carried=("name",)).groupBy("name").agg(
            F.sum(F.col("copies") * F.col("size"))).collect()
        assert words == Counter(dict(map(tuple, planned)))


def test_other_columns_of_any_name_pass_through(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    names = ["copies", "_row", "row", "group", "best", "size", "order", "bucket", "label", "kept"]
    more = docs.select("*", *(F.lit(name).alias(name) for name in names)).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, more, sf001)
        assert got.columns == more.columns
        assert sorted(map(str, got.select(*docs.columns).collect())) == sorted(map(str, stage(spark, docs, sf001).collect()))
        assert all(r[name] == name for r in got.limit(3).collect() for name in names)
    assert corpus_pipeline.pack_sequences(spark, more, sf001).where("start = 0").count() == 200
