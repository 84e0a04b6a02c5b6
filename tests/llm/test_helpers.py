import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import lower_ascii, split_into_words
from tillcast.llm.arrays import merge_intervals, window_hashes, sliding_window_min
from tillcast.llm.batches import group_batches_by_key, text_slices
from tillcast.llm.boundaries import SPLIT_PATTERN, find_safe_split_offsets
from tillcast.llm.frames import scan_broadcast_blocks
from tillcast.llm.multikey_sort import sort_with_lcp
from tillcast.llm.words import split_words

EDGE_CASE_TEXT_STRATEGY = st.text("aAb1's.é中 \n\t\x00\x1c\x85\xa0 　", max_size=40)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], lower=True)
    expected = [split_into_words(lower_ascii(text)) for text in texts]
    flat_words = [f"{word} ".encode() for text_words in expected for word in text_words]
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes().tolist())))
        == len(set(flat_words))
        == len(set(words.hashes().tolist()))
    )


def test_word_hash_depends_on_every_byte_and_is_batch_independent():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    hashes = split_words(pa.array([" ".join(variants)])).hashes()
    assert len(set(hashes)) == 41
    assert split_words(pa.array([variants[20]])).hashes()[0] == hashes[20]


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_window_min_and_hashes(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values, int), width).tolist()
    assert sliding_window_min(np.array(values, int), width).tolist() == list(
        map(min, windows)
    )
    assert len(hashes) == len(windows) and len(set(zip(windows, hashes))) == len(
        set(windows)
    ) == len(set(hashes))


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(np.array([10, 0, 3, 11]), np.array([20, 3, 5, 12]))
    assert (starts.tolist(), ends.tolist()) == ([0, 10], [5, 20])


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 18), st.sampled_from([0, 1, 200])),
        min_size=1,
        max_size=50,
    )
)
def test_multikey_sort_orders_strings_with_long_common_prefixes(mutations):
    rows = np.ones((len(mutations), 19), np.uint8)
    for row, (position, value) in zip(rows, mutations):
        row[position] = value
    order, lcp_lengths = sort_with_lcp(rows)
    expected = sorted(map(bytes, rows))
    assert list(map(bytes, rows[order])) == expected and sorted(order) == list(
        range(len(rows))
    )
    for previous, current, length in zip(expected, expected[1:], lcp_lengths[1:]):
        assert previous[:length] == current[:length] and (
            length == 19 or previous[length] != current[length]
        )


@settings(no_deadline, max_examples=500)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_safe_split_offsets_preserve_split_pattern_matches(text):
    text_bytes = text.encode()
    offsets = [
        0,
        *find_safe_split_offsets(np.frombuffer(text_bytes, np.uint8)).tolist(),
        len(text_bytes),
    ]
    chunks = [
        text_bytes[start:end].decode() for start, end in zip(offsets, offsets[1:])
    ]
    matches = [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_slices_cover_all_rows_and_groups_span_batches():
    assert list(text_slices(pa.array(["abc", None, "x" * 50, "", "y"]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist() for group in group_batches_by_key(batches, "key")
    ] == [[1, 1], [2, 2, 2], [3]]


def test_broadcast_is_destroyed_before_next_block_is_generated(spark):
    scan_dfs = []

    def scan_block(broadcast):
        single_partition_df = spark.range(1, numPartitions=1)
        scan_dfs.append(
            single_partition_df.mapInArrow(
                lambda _: iter([pa.record_batch({"n": broadcast.value})]), "n long"
            )
        )
        return scan_dfs[-1]

    def generate_blocks():
        yield [1, 2]
        with pytest.raises(Exception, match="destroyed"):
            scan_dfs[0].collect()
        yield [3]

    assert sorted(
        row.n
        for row in scan_broadcast_blocks(
            spark, generate_blocks(), scan_block, "turns"
        ).collect()
    ) == [1, 2, 3]
