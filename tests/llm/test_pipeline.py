"""The corpus pipeline stage by stage, on small rows made up here."""

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, mixed_n string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 0, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def make(spark):
    words = "river stone light cloud apple garden window summer paper music".split()
    text = lambda i: " ".join(words[(i * k + k * k // 3) % 10] + str(i * k % 17) for k in range(1, 40))
    rows = [(i, text(i) + (" grumblewort" if i % 4 == 0 else ""), "en", f"s{i % 3}", 0, "x") for i in range(200)]
    odd = [(None, text(1), None, None, None, None), (None, "no id", None, None, None, None), (3, text(3), "en", "s0", 0, "x"),
           (500, text(7) + " ", "en", "s1", 0, "x"), (501, None, "en", "s1", 0, "x"), (502, "", "en", "s1", 0, "x")]
    return spark.createDataFrame(rows + odd, COLUMNS)


def test_stages(spark, tables):
    docs = make(spark)
    clean = pipeline.drop_toxic(spark, docs, tables)
    assert clean.columns == docs.columns
    assert clean.where("text LIKE '%grumblewort%'").count() == 0 and clean.where("doc_id % 4 <> 0").count() >= 150
    unique = pipeline.drop_exact_copies(spark, docs, tables)
    assert unique.columns == docs.columns
    texts = [r.text or "" for r in unique.collect()]
    assert len(texts) == len(set(texts)) and {r.doc_id for r in unique.collect()} >= {1, 3, 7} and "no id" in texts
    apart = pipeline.drop_near_copies(spark, docs, tables)
    assert apart.columns == docs.columns and 0 < apart.count() <= unique.count()
    mixed = pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert pipeline.encode_texts(spark, docs, tables).where("NOT exact").count() == 0


def test_documents_from_files_give_the_same_rows(spark, tables, scratch):
    docs = make(spark)
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    files = spark.read.parquet(f"{scratch}/docs")
    for stage in (pipeline.drop_exact_copies, pipeline.drop_near_copies, pipeline.mix_sources):
        ids = [sorted(r.doc_id for r in stage(spark, d, tables).where("doc_id IS NOT NULL AND doc_id <> 3").collect())
               for d in (docs, files)]
        assert ids[0] == ids[1]


def test_stages_take_an_empty_table(spark, tables):
    for _, stage in pipeline.STAGES:
        assert stage(spark, make(spark).limit(0), tables).count() == 0
