"""Contract tests for all operators: empty tables, edge-case rows and column name collisions."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillcast.llm import queries
from tillcast.llm.byte_bpe import encode_texts
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.language_id import identify_languages, train_identifier
from tillcast.llm.license_scan import scan_licenses
from tillcast.llm.line_dedup import drop_boilerplate
from tillcast.llm.substring_dedup import remove_repeated_words
from tillcast.llm.suffix_dedup import remove_repeated_bytes

INTERNAL_COLUMN_NAMES = "id id_hash content_hash found site line lines position count label n first bucket held_out".split()
OPERATORS = {
    "kept_text": remove_repeated_words,
    "kept_bytes": remove_repeated_bytes,
    "licenses": scan_licenses,
    "n_dropped": drop_boilerplate,
    "token_ids": lambda docs: encode_texts(
        docs, queries.vocabulary_path(queries.RANK_FILE)
    ),
    "leaks": lambda docs: mark_contamination(docs, docs, item_col="doc_id"),
    "score": lambda docs: identify_languages(docs, train_identifier(docs)),
}
EXPECTED_SCHEMAS = {
    queries.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.license_scan: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    queries.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.line_dedup: "doc_id bigint, source string, n_lines bigint, n_dropped bigint, text string",
    queries.minhash_near_dedup: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.byte_bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.token_plane_store: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.benchmark_decontamination: "doc_id bigint, contaminated boolean, n_items bigint, item_ids array<bigint>, "
    "bm25 double, question_overlap double, answer_overlap double",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean, "
    "cross_entropy double",
}


@pytest.mark.parametrize("result_column", OPERATORS)
def test_preserves_all_rows_and_columns(spark, result_column):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 99), generate_text(0, 99)]
    ids = [None, None, *range(len(texts) - 4), 0, 0]
    docs = make_documents_df(
        spark,
        texts,
        ids,
        langs=[None, *["en"] * (len(texts) - 1)],
        sources=[None] * len(texts),
    )
    # The last text is deliberately invalid UTF-8.
    docs = docs.union(
        spark.range(1).selectExpr("id", "string(X'61FF20C3')", "'en'", "'site'", "4")
    )
    extra_columns = {
        name: F.create_map(F.lit("own"), F.lit(name))
        for name in [*INTERNAL_COLUMN_NAMES, "a.b", result_column]
    }
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("string"), **extra_columns})

    result_df = OPERATORS[result_column](docs)
    assert result_df.columns[: len(docs.columns)] == docs.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    input_rows, output_rows = (
        df.withColumn("text", F.hex("text")).collect() for df in (docs, result_df)
    )
    n_preserved_cols = len(docs.columns) - 1
    assert Counter(repr(row[:n_preserved_cols]) for row in output_rows) == Counter(
        repr(row[:n_preserved_cols]) for row in input_rows
    )
    assert not any(
        row[result_column] is None or isinstance(row[result_column], dict)
        for row in output_rows
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    data_dir = corpora.write_corpus(
        tmp_path,
        documents=corpora.table([]),
        benchmark=pa.schema({"item_id": pa.int64(), "text": pa.string()}).empty_table(),
        embeddings=pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    )
    result_df = query(spark, data_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
        and not result_df.collect()
    )
