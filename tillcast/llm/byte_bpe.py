"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

No shuffle is required. The rank file is read once and broadcast, so executors do not need a local copy, and
each Python worker builds the encoder once.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import sizes_to_offsets
from tillcast.llm.batches import (
    list_array,
    add_package_to_worker_path,
    struct_array,
    make_text_udf,
)
from tillcast.llm.boundaries import SPLIT_PATTERN, find_safe_split_offsets
from tillcast.llm.frames import valid_utf8_or_empty, with_struct_fields

SEGMENT_BYTES = 1 << 16


class RankCodec:
    """BPE encoder and decoder backed by a ``.tiktoken`` rank file, with no special tokens."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = self._with_pattern(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, text: bytes, segment_bytes: int = SEGMENT_BYTES) -> np.ndarray:
        """Encode UTF-8 text as token ids. The result does not depend on ``segment_bytes``."""
        encoded_segments = [
            (
                self._encoding.encode_to_numpy(segment.decode(), disallowed_special=())
                if len(segment) <= segment_bytes
                else self._encode_matches(segment.decode())
            )
            for segment in split_into_segments(text, segment_bytes)
        ]
        return np.concatenate(encoded_segments).astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to raw bytes, which may end mid-character."""
        return self._encoding.decode_bytes(ids)

    def _encode_matches(self, segment: str) -> np.ndarray:
        """Encode an oversized segment match by match, because tiktoken's regex engine overflows on huge matches."""
        self._unsplit = self._unsplit or self._with_pattern(r"(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, segment)
        return np.fromiter(
            (
                rank
                for match in matches
                for rank in self._unsplit.encode_ordinary(match[0])
            ),
            np.uint32,
        )

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=2)
def codec_for(rank_lines: bytes) -> RankCodec:
    """Return the codec for the contents of a rank file, cached per process."""
    return RankCodec(rank_lines)


def split_into_segments(text: bytes, size: int) -> Iterator[bytes]:
    """Split text at safe boundaries into segments of at most ``size`` bytes, or longer if no boundary is found."""
    data = np.frombuffer(text, np.uint8)
    start = 0
    cursor = 0
    while len(text) - cursor > size:
        # Validating a split offset requires the two preceding bytes, so the first offset in a window is unusable.
        offsets = find_safe_split_offsets(data[cursor : cursor + size])
        if len(offsets) and offsets[-1] > 1:
            cursor += int(offsets[-1])
            yield text[start:cursor]
            start = cursor
        else:
            cursor += size
    yield text[start:]


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    text_col: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    Special token strings are encoded as ordinary text. Text longer than ``segment_bytes`` is encoded in
    segments, which does not change the resulting ids.
    """
    return _with_encoding(docs, rank_file, text_col, segment_bytes, decode=False)


def round_trip_texts(
    docs: DataFrame,
    rank_file: str,
    text_col: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Add the output columns of ``encode_texts`` followed by ``decode_ids``, using a single UDF.

    Chaining them requires two Python workers per task, and the executor keeps both for the rest of the session.
    """
    return _with_encoding(docs, rank_file, text_col, segment_bytes, decode=True)


def _with_encoding(
    docs: DataFrame, rank_file: str, text_col: str, segment_bytes: int, decode: bool
) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_for(ranks.value)
        token_ids = [codec.encode(text, segment_bytes) for text in texts.to_pylist()]
        sizes = np.array([len(ids) for ids in token_ids])
        fields = {
            "token_ids": list_array(np.concatenate(token_ids), sizes_to_offsets(sizes)),
            "n_tokens": sizes,
        }
        if decode:
            fields["decoded"] = pa.array(
                [codec.decode(ids.tolist()) for ids in token_ids], pa.binary()
            )
        return struct_array(**fields)

    result_type = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if decode else ""
    )
    encode_udf = make_text_udf(docs.sparkSession, encode, result_type)
    return with_struct_fields(
        docs, encode_udf(valid_utf8_or_empty(text_col).cast("binary"))
    )


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the raw bytes for each list of token ids. Nulls are preserved; unknown ids raise an error."""
    add_package_to_worker_path(df.sparkSession)
    ranks = df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        codec = codec_for(ranks.value)
        texts = (
            codec.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
            for ids in id_lists
        )
        return pa.array(texts, pa.binary(), size=len(id_lists))

    return df.withColumn("decoded", decode(ids_col))
