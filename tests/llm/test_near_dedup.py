from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    generate_text,
    collect_rows,
    read_parquet_rows,
    split_into_words,
)
from tillcast.llm import minhash, queries
from tillcast.llm.arrays import mix64
from tillcast.llm.minhash import Similarity, _permutations, compute_signature
from tillcast.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillcast.operators import skew


def get_shingles(text, width):
    words = split_into_words(lower_ascii(text))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_groups_brute_force(texts: dict, width: int, threshold_pct: int) -> dict:
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(group),
            "kept": doc_id == min(group),
        }
        for doc_id, group in groups.items()
    }


def test_signature_values_are_minima_of_shifted_permutation():
    shingles = mix64(np.arange(2000))
    initial_permutation, shifts = _permutations(12, 0)
    positions = initial_permutation[shingles >> np.uint64(44)]
    assert np.array_equal(np.sort(shifts[:, 0]), np.arange(2**20))
    assert compute_signature(shingles, 12).tolist() == [
        np.roll(shifts[:, 0], -k)[positions].min() for k in range(12)
    ]


def test_band_collision_rate_matches_expected_probability():
    collisions = []
    for start in range(0, 400_000, 1000):
        shingles = mix64(np.arange(start, start + 200))
        collisions.append(
            compute_signature(shingles[:185], 150)
            == compute_signature(shingles[15:], 150)
        )
    band_collisions = np.reshape(collisions, (400, 25, 6)).all(axis=2)
    assert np.mean(collisions) == pytest.approx(0.85, abs=0.01)
    assert (
        band_collisions.mean() == pytest.approx(0.85**6, abs=0.02)
        and band_collisions.any(axis=1).all()
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(22)]
    texts = pa.array([" ".join(words[:count]) for count in (22, 19, 18)])
    assert Similarity(3, 0.85).links(texts)[0, 1:].tolist() == [True, False]


def test_bitmap_filter_prunes_most_non_matches_without_false_negatives():
    similarity = Similarity(3, 0.85)
    base_text = generate_text(0, 400)
    texts = pa.array([apply_random_edits(base_text, n, n % 20) for n in range(100)])
    sizes, parities = similarity.parities(texts).flatten()
    is_match = similarity.links(texts)
    is_candidate = similarity.may_link(sizes.to_numpy(), parities)
    assert (
        is_match.mean() > 0.1
        and is_candidate[is_match].all()
        and is_candidate[~is_match].mean() < 0.05
    )


def test_bitmap_filter_is_independent_of_tile_size(monkeypatch):
    similarity = Similarity(3, 0.85)
    base_text = generate_text(0, 400)
    sizes, parities = similarity.parities(
        pa.array([apply_random_edits(base_text, n, n % 20) for n in range(40)])
    ).flatten()
    expected = similarity.may_link(sizes.to_numpy(), parities)
    monkeypatch.setattr(minhash, "_BITMAPS_AT_ONCE", 7)
    assert np.array_equal(similarity.may_link(sizes.to_numpy(), parities), expected)


@pytest.mark.parametrize("cell_nodes", [512, 4, 1])
def test_groups_match_brute_force(spark, cell_nodes):
    base_text = generate_text("base", 200)
    long_text = generate_text("long", 30_000)
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 4))
    distant_variants = [apply_random_edits(base_text, n, 9) for n in range(15)]
    texts = [
        *distant_variants,
        *(apply_random_edits(text, text, 4) for text in distant_variants),
        *(apply_random_edits(base_text, -n, n % 6) for n in range(30)),
        *chain[::2],
        *chain[1::2],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[
            "Two words",
            "two\nWORDS ",
            "two",
            "É",
            "é",
            "a b a b a",
            "b a b a b a",
            long_text,
            apply_random_edits(long_text, 0, 300),
        ],
    ]
    expected = find_groups_brute_force(dict(enumerate(texts)), 3, 85)
    assert (
        collect_by_doc_id(
            near_duplicate_groups(
                make_documents_df(spark, texts), Similarity(3, 0.85), cell_nodes
            )
        )
        == expected
    )


def test_groups_match_brute_force_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    base_text = generate_text("base", 200)
    texts = [
        *[generate_text("same", 50)] * 30,
        *(apply_random_edits(base_text, n, n % 10) for n in range(40)),
        generate_text(0, 50),
        None,
        None,
    ]
    expected = find_groups_brute_force(dict(enumerate(texts)), 3, 85)
    assert (
        collect_by_doc_id(
            near_duplicate_groups(
                make_documents_df(spark, texts), Similarity(3, 0.85), cell_nodes=4
            )
        )
        == expected
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = find_groups_brute_force(
        {row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir)}, 3, 85
    )
    assert not all(row["kept"] for row in expected.values())
    assert collect_by_doc_id(queries.minhash_near_dedup(spark, sample_dir)) == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 200) for seed in "abcd")
    ids = [1, 1, None, None, None, 2, 2, 2, 3, 4]
    texts = [
        a,
        a,
        apply_random_edits(a, 0, 1),
        b,
        b,
        c,
        apply_random_edits(c, 0, 1),
        d,
        None,
        None,
    ]
    deduplicated_rows = collect_rows(
        drop_near_duplicates(make_documents_df(spark, texts, ids))
    )
    expected_prefixes = [
        (1, a[:9]),
        (None, b[:9]),
        (2, c[:9]),
        (2, d[:9]),
        (3, None),
        (4, None),
    ]
    assert Counter(
        (row["doc_id"], row["text"] and row["text"][:9]) for row in deduplicated_rows
    ) == Counter(expected_prefixes)
