import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    collect_rows,
    read_parquet_rows,
)
from tillcast.llm import kneser_ney, language_id, queries
from tillcast.llm.kneser_ney import (
    CharacterModel,
    DistinctNgrams,
    iter_char_ngrams,
    count_ngrams,
    estimate,
)
from tillcast.llm.language_id import (
    identify_languages,
    load_identifier,
    train_identifier,
)

TRAINING_TEXTS = [generate_text(n, 40, "fr") for n in range(5)]


def model_of(spark, order, min_share):
    training_df = spark.createDataFrame(
        pa.table({"label": ["fr"] * len(TRAINING_TEXTS), "text": TRAINING_TEXTS})
    )
    entries = estimate(count_ngrams(training_df, order), order, min_share).toArrow()
    return CharacterModel(entries, order), entries


def reference_probability(ngram: str) -> float:
    padded = [" " * (len(ngram) - 1) + text for text in TRAINING_TEXTS]
    counts = Counter(
        text[n : n + len(ngram)]
        for text in padded
        for n in range(len(text) - len(ngram) + 1)
    )

    def interpolate(ngram: str, counts: Counter) -> float:
        if not ngram:
            return 1 / 65536
        lower_order_prob = interpolate(
            ngram[1:], Counter(observed[1:] for observed in counts)
        )
        successor_counts = [
            count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
        ]
        return (
            (
                max(counts[ngram] - 0.75, 0)
                + 0.75 * len(successor_counts) * lower_order_prob
            )
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    return interpolate(ngram, counts)


@pytest.fixture(scope="module")
def identifier(spark):
    langs = [*SYLLABLES] * 60
    texts = [generate_text(n, 60, lang) for n, lang in enumerate(langs)]
    return train_identifier(
        make_documents_df(
            spark, [*texts, None, "ohne", ""], langs=[*langs, "xx", None, "yy"]
        )
    )


def test_probabilities_match_kneser_ney_reference(spark):
    text = f"{generate_text('new', 6, 'fr')} xyz ￮"
    expected = [
        reference_probability(f"   {text}"[n : n + 4]) for n in range(len(text))
    ]
    ((block, _),) = iter_char_ngrams([text], 4)
    ngrams = DistinctNgrams(block, 4)
    assert model_of(spark, 4, 0)[0].probabilities(ngrams)[
        ngrams.codes
    ] == pytest.approx(expected, rel=1e-9)


def test_pruned_model_size_is_bounded_and_probabilities_sum_to_one(spark):
    model, entries = model_of(spark, 3, 0.02)
    assert max(Counter(entries["order"].to_pylist()).values()) <= 50
    for first, second in ("ea", "zz", " é"):
        ngrams = (np.arange(65536, dtype=np.uint64) << np.uint64(32)) + np.uint64(
            (ord(second) << 16) + ord(first)
        )
        assert model.probabilities(DistinctNgrams(ngrams, 3)).sum() == pytest.approx(1)


def test_classifies_unseen_texts_of_any_length(identifier):
    langs, texts = zip(
        *(
            (lang, generate_text("new", length, lang))
            for lang in SYLLABLES
            for length in (3, 50, 80_000)
        )
    )
    results = identifier.identify(pa.array(texts)).to_pylist()
    assert sorted(identifier.models) == sorted(SYLLABLES)
    assert [(row["lang_pred"], row["rejected"]) for row in results] == [
        (lang, False) for lang in langs
    ]
    assert all(0.5 < row["score"] <= 1 for row in results)


@pytest.mark.parametrize("block_grams", [1, 7])
def test_cross_entropies_are_independent_of_block_size(
    identifier, monkeypatch, block_grams
):
    texts = [generate_text(0, 5), "é", "𐐷 abc", generate_text(1, 9, "de")]
    expected, lengths = identifier.cross_entropies(texts)
    monkeypatch.setattr(kneser_ney, "BLOCK_GRAMS", block_grams)
    assert lengths[1:3].tolist() == [1, 6] and identifier.cross_entropies(texts)[
        0
    ] == pytest.approx(expected)


def test_unknown_language_and_noise_are_rejected_but_keep_top_prediction(identifier):
    # The second text is synthetic keyboard noise.
    for row in identifier.identify(
        pa.array(["Это текст на совсем другом языке", "xq7#kj zv9 wpf" * 9])
    ).to_pylist():
        assert row["rejected"] and row["score"] < 0.5 and row["lang_pred"] in SYLLABLES


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_rows(
        identify_languages(
            make_documents_df(spark, [None, "", " \n", "12 + 3 = 15", "🙂"]), identifier
        )
    )
    results = [
        (row["lang_pred"], row["score"], row["rejected"], row["cross_entropy"])
        for row in rows
    ]
    assert results == [("und", 0.0, True, None)] * 5


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    result = collect_by_doc_id(queries.language_id(spark, sample_dir))
    rows = read_parquet_rows(sample_dir)
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in result.items() if row["held_out"]
    }
    assert (
        np.mean([result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.97
    )
    assert np.mean([result[row["doc_id"]]["rejected"] for row in held_out]) < 0.02
    assert len(result) == len(rows) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )


def test_held_out_labels_are_excluded_from_training_and_ties_break_alphabetically(
    spark, tmp_path
):
    folds = {doc_id: zlib.crc32(str(doc_id).encode()) % 4 for doc_id in range(20)}
    ids = [
        next(doc_id for doc_id, fold in folds.items() if fold == target_fold)
        for target_fold in (0, 1, 2)
    ]
    docs_table = corpora.table(
        ["same text", "same text", "ßßß üüü"], ids, langs=["b", "a", "secret"]
    )
    result = collect_by_doc_id(
        queries.language_id(spark, corpora.write_corpus(tmp_path, documents=docs_table))
    )
    assert [result[doc_id]["lang_pred"] for doc_id in ids] == ["a"] * 3


@pytest.mark.parametrize("count", [0, 60])
def test_loaded_identifier_matches_trained_predictions(spark, tmp_path, count):
    langs = [("en", "de")[n % 2] for n in range(count)]
    model_dir = str(tmp_path / "languages")
    training_df = make_documents_df(
        spark, [generate_text(n, 40, lang) for n, lang in enumerate(langs)], langs=langs
    )
    trained = train_identifier(training_df, order=3, folder=model_dir)
    loaded = load_identifier(spark, model_dir)
    texts = pa.array(
        [
            generate_text("new", 30, "en"),
            generate_text("new", 30, "de"),
            "Это текст на совсем другом языке",
            "",
        ]
    )
    assert loaded.identify(texts) == trained.identify(texts)
    assert loaded.identify(texts).field("rejected").to_pylist() == [
        not count,
        not count,
        True,
        True,
    ]
    with pytest.raises(FileExistsError):
        train_identifier(training_df, folder=model_dir)


def test_raises_when_model_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_GRAMS", 10)
    with pytest.raises(ValueError, match="min_share"):
        train_identifier(make_documents_df(spark, TRAINING_TEXTS), order=1)
