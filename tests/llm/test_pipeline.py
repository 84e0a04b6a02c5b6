import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, generate_text, collect_rows
from tillcast.sources.writers import materialize

CONFLICTING_COLUMNS = "score rejected n_dropped kept contaminated leaks document row node rank token_ids decoded".split()


def make_benchmark_table(*texts):
    return pa.table(
        {
            "item_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    banner = generate_text("banner", 60)
    benchmark_text = generate_text("item", 30)
    texts = {n: generate_text(n, 120) for n in range(80)} | {
        80: generate_text("long", 30_000)
    }
    clean_ids = set(texts)
    texts |= {n: f"{banner}\n{texts[n]}" for n in range(5)}
    texts |= {
        100: None,
        101: "123 456",
        102: "Это текст на совсем другом языке",
        103: f"{banner}\n{texts[10]}",
        104: apply_random_edits(texts[11], 0, 1),
        105: f"{generate_text('host', 100)} {benchmark_text}",
        None: generate_text("no id", 50),
    }
    ids = [*texts, 20]
    langs = [None if doc_id in (7, 102) else "en" for doc_id in ids]
    docs_table = corpora.table([texts[doc_id] for doc_id in ids], ids, langs)
    data_dir = corpora.write_corpus(
        tmp_path, benchmark=make_benchmark_table(benchmark_text, None)
    )
    docs_df = spark.createDataFrame(docs_table).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )

    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(collect_rows(docs_df))

    id_diffs = [{row["doc_id"] for row in result} ^ clean_ids for result in results]
    assert id_diffs == [
        {None, 103, 104, 105},
        {None, 103, 104, 105},
        {None, 105},
        {None},
        {None},
    ]
    assert [sum(row["doc_id"] == 20 for row in result) for result in results] == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert all(
        banner not in row["text"] and row["n_chars"] == len(row["text"])
        for row in results[1]
    )
    assert all(row[name] == "own" for row in results[3] for name in CONFLICTING_COLUMNS)
    assert all(
        row["round_trip_ok"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in results[4]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = corpora.write_corpus(
        tmp_path, documents=corpora.table([]), benchmark=make_benchmark_table()
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert "token_ids" in result_df.columns and not result_df.collect()


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    calls = []

    def filter_docs(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df.filter("doc_id > 0")

    def fail_once(spark, docs_df, sf_dir):
        calls.append("second")
        return docs_df.withColumn(
            "n_tokens", F.col("doc_id") / (calls.count("second") - 1)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_docs), ("second", fail_once)]
    )
    monkeypatch.setattr(corpus_pipeline, "create_session", lambda _: spark)
    data_dir = corpora.write_corpus(tmp_path, documents=corpora.table(["a", "b", "c"]))
    state_dir = tmp_path / "state"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.resume_pipeline(spark, data_dir, str(state_dir))
    for _ in range(2):
        corpus_pipeline.main([data_dir, str(state_dir)])
        assert capsys.readouterr().out == "2 documents, 3.0 tokens\n"
    assert (
        calls == ["first", "second", "second"]
        and (state_dir / "second/attempt-2/_SUCCESS").exists()
    )
