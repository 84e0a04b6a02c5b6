import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_parquet_rows,
)
from tillcast.llm import queries
from tillcast.llm.decontamination import BenchmarkIndex, LeakRule, mark_contamination
from tillcast.llm.wand import BlockMaxIndex


def make_benchmark_table(questions, answers=None):
    text_columns = {"question": questions, "answer": answers or [""] * len(questions)}
    ids = pa.array(range(len(questions)), pa.int64())
    return pa.table(
        {
            "item_id": ids,
            **{
                name: pa.array(values, pa.string())
                for name, values in text_columns.items()
            },
        }
    )


def leaks(benchmark, texts):
    matches = (
        BenchmarkIndex(benchmark, LeakRule())
        .leaks(pa.array(texts, pa.string()))
        .to_pylist()
    )
    return {
        (leak["text"], leak["item"]): (leak["question_overlap"], leak["answer_overlap"])
        for leak in matches
    }


@pytest.mark.parametrize("block_size", [1, 3, 16])
@pytest.mark.parametrize("threshold", [0.2, 1.5, 3.0])
def test_wand_threshold_search_matches_brute_force(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = rng.random((40, 120)) ** 3 * (
        rng.random((40, 120)) < np.linspace(0.05, 0.9, 40)[:, None]
    )
    query_term_mask = rng.random((200, 40)) < rng.random((200, 1)) / 2
    scores = query_term_mask @ impacts
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block_size)
    hits = sorted(index.search(*np.nonzero(query_term_mask), threshold))
    assert hits and [hit[:2] for hit in hits] == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert [hit[2] for hit in hits] == pytest.approx(
        scores[scores >= threshold].tolist()
    )


@pytest.mark.parametrize("length", [4, 15, 64, 1000])
def test_detects_benchmark_item_at_any_offset(length):
    item = generate_text("item", length)
    benchmark = make_benchmark_table([item, *(generate_text(n, 30) for n in range(20))])
    texts = [
        f"{generate_text('before', offset)} {item} {generate_text('after', offset % 7)}"
        for offset in range(0, 200, 3)
    ]
    assert leaks(benchmark, texts) == {
        (text_index, 0): (1, 1) for text_index in range(len(texts))
    }


def test_question_and_answer_are_verified_independently():
    question = generate_text("question", 30)
    answer = generate_text("answer", 90)
    texts = [
        f"{question} {generate_text(0, 10)} {answer}",
        question,
        answer,
        "“" + question.upper().replace(" ", "”,\n“"),
        apply_random_edits(question, 0, 2),
        " ".join(question.split()[:12]),
        " ".join(
            f"{a} {b} and" for a, b in zip(question.split(), question.split()[1:])
        ),
    ]
    overlaps = leaks(make_benchmark_table([question], [answer]), texts)
    assert 0.7 < overlaps.pop((4, 0))[0] < 1
    assert overlaps == {(0, 0): (1, 1), (1, 0): (1, 0), (2, 0): (0, 1), (3, 0): (1, 0)}


def test_flags_13_word_excerpts_but_not_12_word_excerpts():
    words = generate_text("item", 100).split()
    benchmark = make_benchmark_table(
        [" ".join(words), *(generate_text(n, 30) for n in range(20))]
    )
    for length, expected in ((13, 88), (12, 0)):
        texts = [
            f"{generate_text(0, 60)} {' '.join(words[start : start + length])} {generate_text(1, 9)}"
            for start in range(88)
        ]
        assert (
            sum(item_index == 0 for _, item_index in leaks(benchmark, texts))
            == expected
        )


def test_matches_do_not_cross_document_boundaries():
    words = generate_text(0, 12).split()
    assert not leaks(
        make_benchmark_table([" ".join(words)]),
        [" ".join(words[:6]), " ".join(words[6:])],
    )


def test_detects_leaks_in_scripts_without_spaces():
    assert leaks(
        make_benchmark_table(["世界上最高的山峰是哪一座"]),
        ["请问世界上最高的山峰是哪一座呢", "世界很大"],
    ) == {(0, 0): (1, 1)}


def test_empty_or_trivial_benchmark_yields_no_leaks():
    assert not leaks(
        make_benchmark_table([]), [generate_text(0, 50), ""]
    ) and not leaks(make_benchmark_table(["", "yes"]), ["yes"])


def test_sharded_benchmark_handles_edge_case_items(spark):
    questions = [*(generate_text(n, 25) for n in range(12)), None, "", "a"]
    benchmark_df = spark.createDataFrame(make_benchmark_table(questions, [None] * 15))
    texts = [
        *(f"{generate_text(-n, 40)} {questions[n]}" for n in range(1, 12)),
        " ".join(questions[:3]),
        *EDGE_CASE_TEXTS,
        "a",
    ]
    options = {"question_col": "question", "answer_col": "answer", "index_bytes": 1000}
    result = collect_by_doc_id(
        mark_contamination(
            make_documents_df(spark, texts), benchmark_df.union(benchmark_df), **options
        )
    )
    leaked_ids = [
        [leak["item_id"] for leak in result[n]["leaks"]] for n in range(len(texts))
    ]
    assert leaked_ids == [
        *([n] for n in range(1, 12)),
        [0, 1, 2],
        *[[]] * (len(EDGE_CASE_TEXTS) + 1),
    ]
    assert all(row["contaminated"] == bool(row["leaks"]) for row in result.values())


@pytest.mark.parametrize("index_bytes", [1200, 1 << 20])
def test_bm25_uses_global_statistics_regardless_of_sharding(spark, index_bytes):
    questions = [
        f"{generate_text('instruction', 6)} {generate_text(n, 15 + n)}"
        for n in range(12)
    ]
    term_freqs = [Counter(pairwise(question.split())) for question in questions]
    doc_freqs = Counter(term for item_terms in term_freqs for term in item_terms)
    mean_words = np.mean([len(question.split()) for question in questions])

    def compute_bm25(item_id):
        length_norm = 1.2 * (0.25 + 0.75 * len(questions[item_id].split()) / mean_words)
        idf = {
            term: math.log(1 + (12.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            for term in term_freqs[item_id]
        }
        return sum(
            idf[term] * count * 2.2 / (count + length_norm)
            for term, count in term_freqs[item_id].items()
        )

    docs = make_documents_df(spark, questions)
    benchmark_df = spark.createDataFrame(make_benchmark_table(questions))
    result = collect_by_doc_id(
        mark_contamination(
            docs, benchmark_df, question_col="question", index_bytes=index_bytes
        )
    )
    actual = [
        [(leak["item_id"], leak["bm25"]) for leak in result[n]["leaks"]]
        for n in range(12)
    ]
    assert actual == [[(n, pytest.approx(compute_bm25(n)))] for n in range(12)]


def test_query_matches_substring_search_on_sample_data(spark, sample_dir):
    items = read_parquet_rows(sample_dir, "benchmark")
    result = collect_by_doc_id(queries.benchmark_decontamination(spark, sample_dir))
    expected = {
        row["doc_id"]: [
            item["item_id"] for item in items if item["text"] in row["text"]
        ]
        for row in read_parquet_rows(sample_dir)
    }
    assert (
        any(expected.values())
        and {doc_id: row["item_ids"] for doc_id, row in result.items()} == expected
    )
