import hashlib
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    compute_duplicate_masks,
    collect_rows,
    mask_to_spans,
    split_into_words,
)
from tillcast.llm import pieces, queries, substring_dedup
from tillcast.llm.arrays import window_hashes
from tillcast.llm.defining_sql import SUBSTRING_DEDUP_SQL
from tillcast.llm.frames import row_key
from tillcast.llm.minimisers import NgramOrder, WindowConfig, build_ngram_order
from tillcast.llm.substring_dedup import remove_repeated_words
from tillcast.llm.suffix_dedup import remove_repeated_bytes

HASH_ONLY_ORDER = NgramOrder(np.empty(0, np.uint64), np.empty(0))


def assert_words_removed(df, texts, window):
    masks = compute_duplicate_masks([split_into_words(text) for text in texts], window)
    rows = collect_rows(df)
    assert len(rows) == len(texts)
    for row in rows:
        words = split_into_words(row["text"])
        mask = masks[words]
        assert (row["n_words"], row["n_removed"], row["removed_spans"]) == (
            len(words),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row["kept_text"] == " ".join(
            word for word, removed in zip(words, mask) if not removed
        )


def assert_bytes_removed(df, texts, length):
    masks = compute_duplicate_masks([(text or "").encode() for text in texts], length)
    rows = collect_rows(df)
    assert len(rows) == len(texts)
    for row in rows:
        text_bytes = (row["text"] or "").encode()
        mask = masks[text_bytes]
        assert (row["n_bytes"], row["n_removed"], row["removed_spans"]) == (
            len(text_bytes),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row["kept_bytes"] == bytes(
            byte for byte, removed in zip(text_bytes, mask) if not removed
        )


def make_edge_case_corpus() -> tuple[list, list]:
    """Return texts and IDs with partial overlaps, periodic and long texts, duplicate rows, and null or duplicate IDs."""
    passage = generate_text("passage", 80, "fr")
    long_text = generate_text("long", 40_000)
    texts = [
        *corpora.generate_overlapping_texts(1, 60, 900),
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {passage}\n{generate_text(-n, 20)}"
            for n in range(25)
        ),
        passage.replace(" ", " \n\t"),
        "a" * 3000,
        "\x00" * 401,
        "buy now " * 300,
        long_text,
        long_text[32_500:33_100] + long_text[-700:],
    ]
    duplicates = [generate_text("twice", 90)] * 2
    return [
        *texts,
        *duplicates,
        *duplicates,
        generate_text("a", 70),
        generate_text("b", 70),
    ], [*range(len(texts)), 5, 5, None, None, None, 5]


def test_word_dedup_matches_brute_force(spark):
    texts, ids = make_edge_case_corpus()
    assert_words_removed(
        remove_repeated_words(
            make_documents_df(spark, texts, ids), bucket_bytes=10_000
        ),
        texts,
        35,
    )


def test_byte_dedup_matches_brute_force(spark):
    texts, ids = make_edge_case_corpus()
    assert_bytes_removed(
        remove_repeated_bytes(
            make_documents_df(spark, texts, ids), bucket_bytes=10_000
        ),
        texts,
        400,
    )


@pytest.mark.parametrize("window", [1, 9])
def test_word_dedup_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        *(" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(60)),
        "only once",
    ]
    assert_words_removed(
        remove_repeated_words(make_documents_df(spark, texts), window), texts, window
    )


@pytest.mark.parametrize("length", [1, 13])
def test_detects_duplicates_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    texts = [
        *("".join(rng.choices("a\x00", k=rng.randint(0, 90))) for _ in range(60)),
        "xyz",
    ]
    assert_bytes_removed(
        remove_repeated_bytes(make_documents_df(spark, texts), length, bucket_bytes=40),
        texts,
        length,
    )


def test_minimum_duplicate_length_equals_window_length(spark, tmp_path):
    words = split_into_words(generate_text("w", 69))
    chars = generate_text("d", 300).replace(" ", "")
    passages = [" ".join(words[:34]), " ".join(words[34:]), chars[:399], chars[400:800]]
    texts = [
        f"{delimiter}{sep}{passage}{sep}{delimiter}"
        for passage, sep in zip(passages, [" ", " ", "", ""])
        for delimiter in "<>"
    ]
    data_dir = corpora.write_corpus(tmp_path, documents=corpora.table(texts))
    word_result = collect_by_doc_id(queries.substring_dedup(spark, data_dir))
    byte_result = collect_by_doc_id(queries.suffix_array_dedup(spark, data_dir))
    assert [word_result[n]["n_removed"] for n in range(8)] == [0, 0, 35, 35, 0, 0, 0, 0]
    assert [byte_result[n]["n_removed"] for n in range(8)] == [
        0,
        0,
        0,
        0,
        0,
        0,
        400,
        400,
    ]
    assert word_result[2]["kept_sha256"] == hashlib.sha256(b"< <").hexdigest()
    assert list(byte_result[7].values()) == [
        7,
        402,
        400,
        1,
        hashlib.sha256(b">>").hexdigest(),
    ]


def test_substring_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(SUBSTRING_DEDUP_SQL).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert sorted(
        map(tuple, queries.substring_dedup(spark, sample_dir).collect())
    ) == sorted(expected)


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    def hash_with_initial_collisions(codes, width, seed):
        return window_hashes(codes, width, seed) * np.uint64(seed > 0)

    monkeypatch.setattr(substring_dedup, "window_hashes", hash_with_initial_collisions)
    is_duplicate = substring_dedup.find_duplicate_windows(
        np.array([1, 2, 3, 1, 2, 4]), np.arange(5), 2
    )
    assert is_duplicate.tolist() == [True, False, False, True, False]


def split_texts_into_pieces(texts, window_config, order):
    keys = np.arange(len(texts))
    return pieces.split_into_pieces(
        [pa.record_batch({"id_hash": keys, "content_hash": keys, "text": texts})],
        window_config,
        order,
    )


@pytest.mark.parametrize(
    "windows", [WindowConfig(True, 35, 5), WindowConfig(False, 400, 32)]
)
def test_common_passage_does_not_cause_minimiser_skew(spark, windows):
    texts = [
        f"{generate_text(n, 70)} {generate_text('hot', 90)} {generate_text(-n, 70)}"
        for n in range(1, 301)
    ]

    def get_max_pieces_per_minimiser(order):
        combined_pieces, _ = pieces.Pieces.concat(
            list(split_texts_into_pieces(texts, windows, order))
        ).combined()
        return np.unique(combined_pieces["minimiser"], return_counts=True)[1].max()

    assert get_max_pieces_per_minimiser(HASH_ONLY_ORDER) > 250
    assert (
        get_max_pieces_per_minimiser(
            build_ngram_order(make_documents_df(spark, texts), windows)
        )
        < 30
    )


def test_samples_single_large_document(spark):
    text = F.repeat(F.lit("word "), 2_000_000).cast("binary")
    texts_df = spark.range(1).select(*row_key("id", text), text.alias("text"))
    sample_df = pieces.PieceShuffle.plan(
        texts_df, WindowConfig(False, 400, 32), bucket_bytes=1 << 20
    ).sample
    assert 100_000 < sample_df.agg(F.sum(F.length("text"))).first()[0] < 500_000


def test_bucket_combines_duplicates_incrementally(monkeypatch):
    monkeypatch.setattr(pieces, "_BLOCK_BYTES", 10_000)
    (batch,) = split_texts_into_pieces(
        [generate_text(0, 100)], WindowConfig(True, 35, 5), HASH_ONLY_ORDER
    )
    buffered = []
    for block in pieces._coalesce_into_blocks([batch] * 200, buffered):
        assert block.nbytes < 20_000
        buffered.append(block.combined()[0])
    assert [part.texts for part in buffered] == [batch.texts]
