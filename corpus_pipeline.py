"""Tokenize raw documents for training: language filter, boilerplate removal, deduplication, decontamination, BPE.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the
last preserve their input columns, including extra columns with any name. Empty input produces empty output,
and texts are never truncated.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import round_trip_texts
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.frames import text_or_empty
from tillcast.llm.language_id import identify_languages, train_identifier
from tillcast.llm.line_dedup import drop_boilerplate
from tillcast.llm.minhash import Similarity
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.queries import RANK_FILE, read_corpus, vocabulary_path
from tillcast.session import create_session
from tillcast.sources.folders import SUCCESS_MARKER, find, scratch_folder
from tillcast.sources.writers import read_output_table, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Texts without letters, including null and empty texts, are also dropped. Unlabelled documents are
    classified by their text like any other.
    """
    identified_df = identify_languages(
        _prefix_extra_columns(docs), train_identifier(docs)
    )
    return _restore_input_columns(docs, identified_df.filter("NOT rejected"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source. Null sources form a single group.

    All rows are kept, even if their text is null or becomes empty. ``n_chars`` is recomputed for modified texts.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _restore_input_columns(
        docs,
        drop_boilerplate(_prefix_extra_columns(docs)).withColumn("n_chars", n_chars),
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (80% similarity on five-word shingles).

    Null IDs sort last and duplicate rows are kept once. Texts without words are never clustered and are kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    flagged_df = mark_contamination(
        _prefix_extra_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(docs, flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode to its exact text. Null text yields no tokens."""
    decoded_df = round_trip_texts(docs, vocabulary_path(RANK_FILE))
    is_lossless = F.col("decoded") == text_or_empty("text").cast("binary")
    return decoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("round_trip_ok"),
    )


def _prefix_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in DOCUMENT_COLUMNS else f"extra_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Drop the columns an operator added to ``_prefix_extra_columns(docs)`` and restore the original names."""
    return result_df.select(result_df.columns[: len(docs.columns)]).toDF(*docs.columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared scratch directory."""
    return resume_pipeline(spark, sf_dir, scratch_folder(spark, "corpus-pipeline"))


def resume_pipeline(spark: SparkSession, sf_dir: str, state_dir: str) -> DataFrame:
    """Run the stages that have no completed output in ``state_dir`` and return the final stage's output.

    Each stage writes to ``<state_dir>/<stage>/attempt-<n>``, so an interrupted stage restarts in a new directory.
    A state directory must only be used for one input dataset, and by one process at a time.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{state_dir}/{name}"
        if success_markers := find(spark, stage_dir, f"attempt-*/{SUCCESS_MARKER}"):
            docs = read_output_table(spark, f"{stage_dir}/{success_markers[0][0]}")
        else:
            attempts = (
                int(parts[0].removeprefix("attempt-"))
                for parts in find(spark, stage_dir, "attempt-*")
            )
            docs = write_table(
                stage(spark, docs, sf_dir),
                f"{stage_dir}/attempt-{max(attempts, default=0) + 1}",
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line and print the output document and token counts."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "state_dir",
        help="gets each stage's result; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    tokens_df = resume_pipeline(
        create_session("tillcast corpus pipeline"), args.data_dir, args.state_dir
    )
    n_documents, n_tokens = tokens_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{n_documents} documents, {n_tokens or 0} tokens")


if __name__ == "__main__":
    main()
