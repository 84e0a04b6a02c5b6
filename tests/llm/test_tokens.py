import base64
import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    collect_rows,
    read_parquet_rows,
)
from tillcast.llm import queries
from tillcast.llm.boundaries import SPLIT_PATTERN
from tillcast.llm.byte_bpe import (
    codec_for,
    decode_ids,
    encode_texts,
    round_trip_texts,
    split_into_segments,
)
from tillcast.llm.piece_encoder import encoder_for
from tillcast.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from tillcast.llm.queries import RANK_FILE, TOKENIZER_FILE, vocabulary_path
from tillcast.llm.token_store import read_tokens, write_tokens

EDGE_CASE_TEXT_STRATEGY = st.text("aAb1'sl.,é中🙂 \n\t\x00\x1c\x85\xa0 　", max_size=60)


@pytest.fixture(scope="module")
def rank_lines():
    return Path(vocabulary_path(RANK_FILE)).read_bytes()


@pytest.fixture(scope="module")
def by_ranks(rank_lines):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_reference_encoder(filename):
    tokenizer = Tokenizer.from_file(vocabulary_path(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_encoders(request):
    return encoder_for(
        Path(vocabulary_path(request.param)).read_text("utf-8")
    ), load_reference_encoder(request.param)


@pytest.fixture(scope="module")
def corpus(sample_dir, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000, "fr"),
        *(row["text"] for row in read_parquet_rows(sample_dir)[:150]),
    ]
    reversed_table = corpora.table(texts).sort_by([("doc_id", "descending")])
    return texts, corpora.write_corpus(
        tmp_path_factory.mktemp("tokens"), documents=reversed_table
    )


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(text=EDGE_CASE_TEXT_STRATEGY, size=st.integers(1, 12))
def test_segmentation_preserves_token_ids(rank_lines, by_ranks, text, size):
    assert codec_for(rank_lines).encode(text.encode(), size).tolist() == by_ranks(text)


def test_round_trip_fuses_encode_and_decode_into_one_python_eval(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(0, 20_000)])
    rank_file = vocabulary_path(RANK_FILE)
    round_trip_df = round_trip_texts(docs_df, rank_file)
    assert collect_by_doc_id(round_trip_df) == collect_by_doc_id(
        decode_ids(encode_texts(docs_df, rank_file), rank_file)
    )
    assert (
        round_trip_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_splits_long_text_into_bounded_segments():
    text = generate_text(0, 5000).encode()
    assert (
        b"".join(split_into_segments(text, 100)) == text
        and max(map(len, split_into_segments(text, 100))) <= 100
    )


@pytest.mark.parametrize("character", " a中")
def test_long_character_run_without_safe_boundary_round_trips(rank_lines, character):
    codec = codec_for(rank_lines)
    text = f"x{character * (1_100_000 // len(character.encode()))}y".encode()
    assert codec.decode(codec.encode(text).tolist()) == text


def test_round_trip_query_matches_tiktoken(spark, corpus, by_ranks):
    texts, data_dir = corpus
    result = collect_by_doc_id(queries.byte_bpe_round_trip(spark, data_dir))
    for doc_id, text in enumerate(text or "" for text in texts):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids_to_bytes(by_ranks(text)), text.encode())
        ]
        assert list(result[doc_id].values()) == [doc_id, len(by_ranks(text)), *digests]


def test_decode_returns_raw_bytes(spark, by_ranks):
    first, *rest = by_ranks("𓀀")
    tokens_df = spark.createDataFrame(
        pa.table({"token_ids": [[first], rest, [], None]})
    )
    head, tail, empty, missing = (
        row["decoded"]
        for row in collect_rows(decode_ids(tokens_df, vocabulary_path(RANK_FILE)))
    )
    assert head and tail and (head + tail, empty, missing) == ("𓀀".encode(), b"", None)


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS), max_size=5
    )
)
def test_cached_piece_encoding_matches_reference_encoder(both_encoders, texts):
    encoder, reference_encode = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


@pytest.mark.parametrize(
    "layout",
    [
        PlaneLayout(100, 2, 8),
        PlaneLayout(37, 2, 1),
        PlaneLayout(1000, 3, 1),
        PlaneLayout(5000, 4, 8),
    ],
)
def test_plane_file_supports_range_reads(layout):
    ids = (
        np.random.default_rng(0)
        .integers(256**layout.id_bytes, size=1000)
        .astype(np.uint32)
    )
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for part in np.split(ids, [0, 1, 333]):
        writer.append(part)
    writer.finish()
    buffer = stream.getvalue()
    reader = PlaneReader(pa.BufferReader(buffer))
    for start, count in [(999, 1), (0, 1000), (99, 2), (100, 100), (0, 1)]:
        assert np.array_equal(reader.read(start, count), ids[start : start + count])
    with pytest.raises(IndexError):
        reader.read(999, 2)
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(buffer[:-1]))


def test_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0003])
    assert PlaneLayout(2, 2, 8).to_planes(ids).tolist() == [[2, 3], [1, 0]]
    assert PlaneLayout(2, 2, 1).to_planes(ids).ravel().tolist() == [
        0b10,
        0b11,
        *[0] * 6,
        0b01,
        *[0] * 7,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        PlaneLayout(2, 1, 8).to_planes(ids)


def test_token_store_query_matches_reference_encoder(spark, corpus):
    texts, data_dir = corpus
    sequences = [
        [*ids, 0] for ids in map(load_reference_encoder(TOKENIZER_FILE), texts)
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for doc_id, (ids, start) in enumerate(zip(sequences, offsets))
    ]
    assert (
        sorted(map(tuple, queries.token_plane_store(spark, data_dir).collect()))
        == expected
    )


def test_shards_form_contiguous_stream_in_doc_id_order(spark, tmp_path):
    session = spark.newSession()
    store_dir = str(tmp_path / "a store")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids = [None, 7, 7, *range(40, 0, -1)]
    docs_df = make_documents_df(
        session, [generate_text(doc_id, 30) for doc_id in doc_ids], doc_ids
    ).selectExpr("*", "0 AS id", "0 AS shard")
    write_tokens(
        docs_df,
        store_dir,
        vocabulary_path(TOKENIZER_FILE),
        end_id=70_000,
        plane_bits=1,
        chunk_ids=50,
    )
    (Path(store_dir) / "tokens" / "shard-000000-of-a-lost-attempt.tpl").write_bytes(
        b"cut off"
    )

    stored_rows = sorted(
        collect_rows(read_tokens(session, store_dir)), key=lambda row: row["start"]
    )
    reference_encode = load_reference_encoder(TOKENIZER_FILE)
    assert session.read.parquet(f"{store_dir}/shards").count() > 2
    assert [row["doc_id"] for row in stored_rows] == [*sorted(doc_ids[1:]), None]
    assert [row["start"] for row in stored_rows] == list(
        accumulate((row["n_tokens"] for row in stored_rows[:-1]), initial=0)
    )
    assert all(
        row["token_ids"]
        == [*reference_encode(generate_text(row["doc_id"], 30)), 70_000]
        for row in stored_rows
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store_dir, vocabulary_path(TOKENIZER_FILE), end_id=0)
