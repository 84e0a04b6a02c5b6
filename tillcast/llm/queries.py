"""Queries that run each corpus operator on the tables in a data directory, using production parameters.

Texts and token ids are reported as digests, so that two runs over a corpus are cheap to compare.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import decode_ids, encode_texts
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.language_id import identify_languages, train_identifier
from tillcast.llm.license_scan import scan_licenses
from tillcast.llm.license_templates import COMMON_LICENSE_NAMES
from tillcast.llm.line_dedup import drop_boilerplate
from tillcast.llm.minhash import Similarity
from tillcast.llm.near_dedup import near_duplicate_groups
from tillcast.llm.permutation_index import build_index
from tillcast.llm.substring_dedup import remove_repeated_words
from tillcast.llm.suffix_dedup import remove_repeated_bytes
from tillcast.llm.token_store import read_tokens, write_tokens
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {file_name}"
        )
    return os.path.join(vocab_dir, file_name)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that is duplicated in the corpus and summarise the result per document."""
    deduped_df = remove_repeated_words(read_corpus(spark, data_dir), window=35)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and locate mentions of the four most common licence names."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir))
    name_matches = F.filter(
        "license_matches", lambda match: match["template"] < len(COMMON_LICENSE_NAMES)
    )
    return scanned_df.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that is duplicated in the corpus and summarise the result per document."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines that appear in more than 2% of a source's documents, and in at least three."""
    return drop_boilerplate(read_corpus(spark, data_dir)).select(
        "doc_id", "source", "n_lines", "n_dropped", "text"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity of at least 0.85."""
    groups_df = near_duplicate_groups(
        read_corpus(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )
    return groups_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    rank_file = vocabulary_path(RANK_FILE, tokenizer_dir)
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir), rank_file), rank_file
    ).select(
        "doc_id",
        "n_tokens",
        _ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _ids_sha256(ids_col: str) -> Column:
    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in rows
            ],
            pa.string(),
        )

    return digest(ids_col)


def token_plane_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the tokenised corpus as compressed byte planes, then read it back and checksum each document."""
    store_dir = scratch_folder(spark, "token-store")
    write_tokens(
        read_corpus(spark, data_dir),
        store_dir,
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        end_id=0,
    )
    tokens_df = read_tokens(spark, store_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leaked item ids and the highest match scores."""
    marked_df = mark_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    score_fields = ("bm25", "question_overlap", "answer_overlap")
    return marked_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        *(
            F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in score_fields
        ),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir)
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions_df = identify_languages(
        docs, train_identifier(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )
