"""The stages one after another, each judged on its own input."""

import corpus_pipeline
from test_decontamination import expected as contamination_of
from test_line_dedup import expected as lines_of
from test_near_dedup import classes


def test_stages_on_the_odd_tables(spark, data_root, documents):
    folder = f"{data_root}/odd"
    columns = documents[1].columns
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    docs = documents[1]
    before = documents[0]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        rows = docs.collect()
        if name == "tokenised":
            assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in before.items()}
            break
        assert docs.columns == columns
        after = {r["doc_id"]: r["text"] for r in rows}
        if name == "known languages":
            assert set(before) - set(after) == {i for i, t in before.items() if not any(map(str.isalpha, t or ""))}
        elif name == "unshared lines":
            assert after == {i: kept for i, (_, _, kept) in lines_of(before).items()}
        elif name == "one of each group":
            assert set(after) == {i for i, least in classes(before).items() if i == least}
        else:
            assert set(after) == {i for i, (*_, flag) in contamination_of(before, items).items() if not flag}
        docs = spark.createDataFrame(rows, docs.schema)
        before = after


def test_run_keeps_the_last_stage_columns(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns[:2] == ["doc_id", "n_tokens"] and result.count() > 100
