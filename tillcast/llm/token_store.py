"""Write and read a tokenised corpus as a single token stream split into compressed binary shards.

A token store is a directory with three parts:

- ``tokens/``: one file per shard in the ``plane_files`` format, each covering a range of document ids;
- ``documents/``: a Parquet table with each document's shard, offset and length;
- ``shards/``: a Parquet table with each shard's file name and global offset in the stream.

Each task attempt writes to a unique file name, and only the attempt that Spark commits is recorded in the
tables. A lost executor can therefore leave an orphaned file, but cannot corrupt the store.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import sizes_to_offsets, find_run_starts
from tillcast.llm.batches import (
    binary_array,
    list_array,
    map_batches,
    split_batches_by_size,
)
from tillcast.llm.frames import valid_utf8_or_empty
from tillcast.llm.piece_encoder import encoder_for
from tillcast.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from tillcast.sources.folders import qualify_path
from tillcast.sources.writers import check_paths_absent, write_table

_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 21


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise the texts, append ``end_id`` to each, and write them to a new ``store_dir`` by ascending id.

    A null or empty text is stored as just ``end_id``, and special token strings are encoded as ordinary text.
    Null ids sort last. Rows with duplicate ids are all stored, ordered by text hash. Other columns are not
    stored. ``plane_bits`` is 8 for byte planes or 1 for bit planes.

    The texts are shuffled once, to range-partition them by id. ``store_dir`` may be on any file system
    accessible to both Spark and pyarrow, such as a shared mount, HDFS or an object store.
    """
    spark = docs.sparkSession
    PlaneLayout(chunk_ids, _bytes_per_token(end_id), plane_bits)
    check_paths_absent(spark, store_dir)
    tokens_uri = qualify_path(spark, f"{store_dir}/tokens")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches_by_size(batches, _ENCODE_BATCH_BYTES)
        if (first_batch := next(sub_batches, None)) is None:
            return
        encoder = encoder_for(tokenizer_json.value)
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.tpl"
        file_system, root = fs.FileSystem.from_uri(tokens_uri)
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{file_name}") as stream:
            writer = PlaneWriter(
                stream,
                PlaneLayout(
                    chunk_ids,
                    _bytes_per_token(max(end_id, encoder.largest_id)),
                    plane_bits,
                ),
            )
            for batch in chain([first_batch], sub_batches):
                ids, bounds = encoder.encode(batch["text"])
                sizes = np.diff(bounds) + 1
                offsets = writer.count + sizes_to_offsets(sizes)[:-1]
                writer.append(np.insert(ids, bounds[1:], end_id))
                shard_cols = {
                    "shard": np.full(len(batch), shard_id),
                    "file": pa.repeat(file_name, len(batch)),
                }
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        **shard_cols,
                        "offset": offsets,
                        "n_tokens": sizes,
                    }
                )
            writer.finish()

    texts_df = docs.select(
        F.col(id_col).alias("id"), valid_utf8_or_empty(text_col).alias("text")
    )
    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, shard long, file string, offset long, n_tokens long"
    documents_df = write_table(
        map_batches(sorted_df, write_shard, schema), f"{store_dir}/documents"
    )

    # This unpartitioned window runs over one row per shard, not per document.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards_df = documents_df.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    write_table(
        shards_df.withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
        ),
        f"{store_dir}/shards",
    )


def read_tokens(
    spark: SparkSession, store_dir: str, packed: bool = False, id_col: str = "doc_id"
) -> DataFrame:
    """Read each document's id, global ``start`` offset, ``n_tokens`` and ``token_ids`` from a token store.

    ``token_ids`` includes the end id. With ``packed`` it is binary, four bytes per id, instead of an array.
    """
    tokens_uri = qualify_path(spark, f"{store_dir}/tokens")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(tokens_uri)
        for file_name, file_batches in groupby(
            chain.from_iterable(map(_batch_entries_by_file, batches)), itemgetter(0)
        ):
            with file_system.open_input_file(f"{root}/{file_name}") as file:
                reader = PlaneReader(file)
                for _, batch in file_batches:
                    sizes = batch["n_tokens"].to_numpy()
                    ids = np.concatenate(
                        list(
                            map(
                                reader.read,
                                batch["offset"].to_numpy().tolist(),
                                sizes.tolist(),
                            )
                        )
                    )
                    bounds = sizes_to_offsets(sizes)
                    token_ids = (
                        binary_array(ids, 4 * bounds)
                        if packed
                        else list_array(ids.view(np.int32), bounds)
                    )
                    yield batch.select(["id", "start", "n_tokens"]).append_column(
                        "token_ids", token_ids
                    )

    # The shards table is small enough to broadcast: at most one row per write task.
    shard_starts_df = F.broadcast(
        spark.read.parquet(f"{store_dir}/shards").select("shard", "start")
    )
    documents_df = spark.read.parquet(f"{store_dir}/documents").join(
        shard_starts_df, "shard"
    )
    documents_df = documents_df.withColumn("start", F.col("start") + F.col("offset"))
    id_type = documents_df.schema["id"].dataType.simpleString()
    tokens_type = "binary" if packed else "array<int>"
    schema = f"id {id_type}, start long, n_tokens long, token_ids {tokens_type}"
    return map_batches(documents_df, read_documents, schema).withColumnRenamed(
        "id", id_col
    )


def _bytes_per_token(max_token_id: int) -> int:
    if max_token_id < 0:
        raise ValueError("token ids cannot be negative")
    return max(1, (max_token_id.bit_length() + 7) // 8)


def _batch_entries_by_file(
    entries: pa.RecordBatch,
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split index entries into consecutive batches that each cover one file and a bounded number of tokens."""
    token_offsets = sizes_to_offsets(entries["n_tokens"].to_numpy())[:-1]
    starts = find_run_starts(
        entries["shard"].to_numpy(), token_offsets // _READ_BATCH_TOKENS
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(entries)]):
        yield entries["file"][start].as_py(), entries[start:end]
