"""Each stage of the corpus pipeline on odd documents; the added texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COPY = "one two three four five six seven eight nine ten"
ODD = [(None, None, None, None), (None, "", "en", "web"), (900_001, None, None, "web"), (900_002, "", "en", None), (900_003, COPY, "en", "web"),
       (900_004, COPY, "en", "web"), (900_004, COPY, "en", "web"), (900_005, "x" * 300_000, "en", "rare"), (900_006, "word " * 50_000, None, "web")]
# Names that the operators use themselves.
NAMES = ("row", "key", "id", "score", "quality", "toxic", "label", "rows", "copy", "component_id", "mix_epoch", "mix_times", "tokens")


@pytest.fixture(scope="module")
def docs(spark, small):
    given = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang", "source")
    added = spark.createDataFrame(ODD, given.schema)
    return given.unionByName(added).withColumns({n: F.lit(n) for n in NAMES})


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]], ids=[n for n, _ in pipeline.STAGES[:-1]])
def test_stages_return_whole_rows(spark, small, docs, stage):
    left = stage(spark, docs, small)
    assert left.columns == docs.columns
    kept = set(left.collect())
    assert kept and kept <= set(docs.collect())
    assert stage(spark, docs.limit(0), small).count() == 0


def test_one_copy_stays(spark, small, docs):
    left = pipeline.drop_copies(spark, docs, small).where("doc_id is null or doc_id > 900000")
    assert sorted(str(r.doc_id) for r in left.collect()) == ["900001", "900002", "900003", "900005", "900006", "None", "None"]


def test_mix_keeps_every_document(spark, small, docs):
    mixed = pipeline.mix_sources(spark, docs, small)
    assert set(mixed.collect()) == set(docs.collect())


def test_last_stage_encodes_every_row(spark, small, docs):
    encoded = pipeline.encode(spark, docs, small)
    assert encoded.count() == docs.count()
    assert {r.n_tokens for r in encoded.where("doc_id in (900001, 900002)").collect()} == {0}


@pytest.mark.parametrize("labels", ["false", "toxic is null"])
def test_documents_stay_without_labels_to_learn_from(spark, small, docs, tmp_path, labels):
    given = spark.read.parquet(f"{small}/labels.parquet")
    given.withColumn("toxic", F.when(F.lit(labels != "toxic is null"), F.col("toxic"))).where(labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
