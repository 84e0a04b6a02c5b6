import duckdb
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tillcast.llm import queries
from tillcast.llm.defining_sql import LINE_DEDUP_SQL
from tillcast.llm.line_dedup import drop_boilerplate, extract_host
from tillcast.operators import skew


def assert_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(LINE_DEDUP_SQL).fetchall()
    assert any(0 < n_dropped < n_lines for _, _, n_lines, n_dropped, _ in expected)
    assert sorted(
        map(tuple, queries.line_dedup(spark, data_dir).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_drops_lines_by_per_site_document_frequency(spark):
    pages_by_site = {
        "small": [
            "menu\none\n\nmenu",
            " menu\r\ntwo\n",
            "menu",
            "echo\necho\necho\necho",
        ],
        "half": ["menu\nhalf"] * 3 + ["other", None, ""],
        "tiny": ["menu", "menu"],
    }
    sources, texts = zip(
        *((site, text) for site, pages in pages_by_site.items() for text in pages)
    )
    result = collect_by_doc_id(
        drop_boilerplate(
            make_documents_df(spark, texts, sources=sources), max_ratio=0.5
        )
    )
    assert [result[n]["text"] for n in range(len(texts))] == [
        "one\n",
        "two\n",
        "",
        *texts[3:],
    ]
    assert [(result[n]["n_lines"], result[n]["n_dropped"]) for n in (0, 2, 3, 8)] == [
        (4, 2),
        (1, 1),
        (4, 0),
        (0, 0),
    ]


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://WWW.Example.com/a",
        "http://example.com:80/b#c",
        "http://example.com",
        "http://example.net",
        "::",
    ]
    docs_df = make_documents_df(spark, [f"footer\n{url}" for url in urls], sources=urls)
    result = collect_by_doc_id(drop_boilerplate(docs_df, extract_host(F.col("source"))))
    assert [result[n]["n_dropped"] for n in range(5)] == [1, 1, 1, 0, 0]


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_reference_sql(spark, sample_dir)


def test_query_matches_reference_sql_with_hot_keys(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "HOT_KEYS", 5)
    assert_matches_reference_sql(spark, sample_dir)


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS * 3,
        long_text,
        long_text,
        f"{long_text}\nend",
        "x\ny",
        "x\ny",
        "x\nz",
        "x\nz",
    ]
    ids = [*range(len(texts) - 4), None, None, 0, 0]
    sources = [*["site"] * (len(texts) - 4), None, None, None, "other"]
    assert_matches_reference_sql(
        spark,
        corpora.write_corpus(
            tmp_path, documents=corpora.table(texts, ids, sources=sources)
        ),
    )
