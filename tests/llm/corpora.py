"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er an re on at en nd ti es or ing wh".split(),
    "de": "sch ein ung ich ver ge ä ß keit zu ber".split(),
    "fr": "eau é oi que ch è tre ment ç eux ai".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "\x00",
    "a\x00b \x00",
    "naïve café 🙂 中文 end",
    "<|endoftext|>",
]


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def table(
    texts: Sequence,
    ids: Sequence | None = None,
    langs: Sequence | None = None,
    sources=None,
) -> pa.Table:
    columns = [
        list(range(len(texts)) if ids is None else ids),
        list(texts),
        list(langs or ["en"] * len(texts)),
        list(sources or ["site"] * len(texts)),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, schema=SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None, **columns
) -> DataFrame:
    return spark.createDataFrame(table(texts, ids, **columns)).repartition(3)


def write_corpus(data_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def split_into_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_duplicate_masks(
    sequences: Sequence[Sequence], width: int
) -> dict[Sequence, bytearray]:
    """Return a mask per sequence, set to 1 within each window that occurs more than once across all sequences."""
    counts = Counter(
        seq[start : start + width]
        for seq in sequences
        for start in range(len(seq) - width + 1)
    )
    masks = {seq: bytearray(len(seq)) for seq in sequences}
    for seq, mask in masks.items():
        for start in range(len(seq) - width + 1):
            if counts[seq[start : start + width]] > 1:
                mask[start : start + width] = b"\1" * width
    return masks


def mask_to_spans(mask: bytearray) -> list[dict]:
    return [
        {"start": run.start(), "end": run.end()} for run in re.finditer(b"\1+", mask)
    ]


def generate_overlapping_texts(
    seed: int, n_texts: int, max_substring_length: int
) -> list[str]:
    """Build texts from random substrings of one source text, producing duplicates of varying length and alignment."""
    rng = random.Random(seed)
    source_text = generate_text(seed, 2 * max_substring_length)

    def generate_segment() -> str:
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.randint(1, max_substring_length)
        ] + generate_text(rng.random(), rng.randint(0, 30))

    return [
        "".join(generate_segment() for _ in range(rng.randint(1, 3)))
        for _ in range(n_texts)
    ]
