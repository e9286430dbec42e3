"""Language predictions on the documents that no model is fitted on."""

from pyspark.sql import functions as F

from strata.llm.language_id import fit, held_out, identify


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    scored = identify(docs, model).join(docs.where(held_out(F.col("doc_id"))), "doc_id").where("lang IS NOT NULL")
    right, total = scored.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_odd_rows(made_up, no_documents):
    texts, frame = made_up
    labelled = frame.withColumn("lang", F.when(F.col("doc_id") % 3 == 0, "aa").when(F.col("doc_id") % 3 == 1, "bb"))
    found = {r["doc_id"]: r for r in identify(frame, fit(labelled)).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        letters = any(map(str.isalpha, text or ""))
        assert found[i]["lang_pred"] in ({"aa", "bb"} if letters else {"und"})
        assert 0 <= found[i]["score"] <= 1
    assert {r["lang_pred"] for r in identify(frame, fit(no_documents)).collect()} == {"und"}
    assert identify(no_documents, fit(labelled)).count() == 0
