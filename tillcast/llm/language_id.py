"""Language identification and out-of-distribution rejection with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy, in bits per character. Rejection thresholds are
calibrated by holding out an eighth of the labelled texts and scoring them with trial models fitted on the rest.
Training counts the n-grams of all labelled texts in one pass; prediction is a single pass with no shuffle.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import sizes_to_offsets
from tillcast.llm.batches import struct_array, make_text_udf
from tillcast.llm.frames import (
    materialize_narrow,
    valid_utf8_or_empty,
    with_struct_fields,
)
from tillcast.llm.kneser_ney import (
    MAX_ORDER,
    CharacterModel,
    DistinctNgrams,
    iter_char_ngrams,
    count_ngrams,
    estimate,
)
from tillcast.sources.writers import check_paths_absent, write_table

UNDETERMINED = "und"
MAX_MODEL_GRAMS = 8_000_000

_SLICE_BYTES = 3 << 19
_CALIBRATION_FOLDS = 8
# Sampling noise tolerance: the cross-entropy of n characters may exceed their source's by _CHANCE_BITS / sqrt(n).
_CHANCE_BITS = 8.0
# Always accept texts within this many bits of the median, even if the calibration set has very low variance.
_MIN_MARGIN_BITS = 0.75
_RESULT_TYPE = "lang_pred string, score double, rejected boolean, cross_entropy double, least_entropy double"
_SETTINGS = "order int, typical map<string, double>, limits map<string, double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language ``models`` and, if calibrated, median entropies (``typical``) and rejection ``limits``."""

    order: int
    models: dict[str, CharacterModel]
    typical: dict[str, float] = field(default_factory=dict)
    limits: dict[str, float] = field(default_factory=dict)

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, text) matrix of bits per character, and the text lengths. Texts must be non-empty."""
        bits = np.zeros((len(self.models), len(texts)))
        lengths = np.zeros(len(texts))
        for block, counts in iter_char_ngrams(texts, self.order):
            ngrams = DistinctNgrams(block, self.order)
            text_idx = np.flatnonzero(counts)
            starts = sizes_to_offsets(counts)[text_idx]
            for model_bits, model in zip(bits, self.models.values()):
                model_bits[text_idx] -= np.add.reduceat(
                    np.log2(model.probabilities(ngrams)).take(ngrams.codes), starts
                )
            lengths += counts
        return bits / lengths, lengths

    def identify(self, column: pa.Array) -> pa.Array:
        """Return one struct per text with the fields described in ``identify_languages``."""
        texts = column.to_pylist()
        valid_idx = [
            i
            for i, text in enumerate(texts)
            if self.models and any(map(str.isalpha, text))
        ]
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        entropy, lower_bound, excess = np.full((3, len(texts)), np.nan)
        if valid_idx:
            entropies, lengths = self.cross_entropies([texts[i] for i in valid_idx])
            language[valid_idx] = np.array(list(self.models), object)[
                entropies.argmin(axis=0)
            ]
            entropy[valid_idx] = entropies.min(axis=0)
            lower_bound[valid_idx] = entropy[valid_idx] - _CHANCE_BITS / np.sqrt(
                lengths
            )
            median = np.array(
                [self.typical.get(lang, 0.0) for lang in language[valid_idx]]
            )
            threshold = np.array(
                [self.limits.get(lang, math.inf) for lang in language[valid_idx]]
            )
            excess[valid_idx] = np.maximum(lower_bound[valid_idx] - median, 0) / (
                threshold - median
            )
            confidence = 1 / np.exp2(
                (entropy[valid_idx] - entropies) * np.sqrt(lengths)
            ).sum(axis=0)
            score[valid_idx] = confidence * np.exp2(-np.square(excess[valid_idx]))
        return struct_array(
            lang_pred=pa.array(language, pa.string()),
            score=score,
            rejected=~(excess <= 1),
            cross_entropy=pa.array(entropy, from_pandas=True),
            least_entropy=pa.array(lower_bound, from_pandas=True),
        )


def train_identifier(
    labelled: DataFrame,
    order: int = MAX_ORDER,
    false_rejection_rate: float = 0.01,
    min_share: float = 1e-6,
    lang_col: str = "lang",
    text_col: str = "text",
    folder: str | None = None,
) -> LanguageIdentifier:
    """Train an identifier on all rows that have a language and a text. Rows are not deduplicated.

    At most about ``false_rejection_rate`` of unseen in-distribution texts will be rejected. A language with no
    held-out texts falls back to the most lenient calibration of the others; if no language has any, only texts
    without letters are rejected. ``min_share`` bounds each model's size (see ``kneser_ney.estimate``), and more
    than ``MAX_MODEL_GRAMS`` n-grams in total raises ``ValueError``. If ``folder`` is given, it must not exist yet
    and the identifier is also saved there.
    """
    if not (1 <= order <= MAX_ORDER and 0 <= false_rejection_rate < 1):
        raise ValueError(
            f"order must be 1 to {MAX_ORDER}, and false_rejections a share"
        )
    if folder:
        check_paths_absent(labelled.sparkSession, folder)
    texts = labelled.select(
        F.col(lang_col).cast("string").alias("lang"),
        valid_utf8_or_empty(text_col).alias("text"),
    )
    # Assign folds by text hash so that duplicates cannot leak between the training and calibration sets.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    texts = texts.where("lang IS NOT NULL").withColumn("held_out", is_held_out)

    entries = _estimate_trial_and_final_models(texts, order, min_share)
    identifier = _calibrate(
        *_build_identifiers(entries, order),
        texts.where("held_out"),
        false_rejection_rate,
    )
    if folder:
        write_table(entries.where(F.col("label").startswith("1")), f"{folder}/grams")
        settings = labelled.sparkSession.createDataFrame(
            [(order, identifier.typical, identifier.limits)], _SETTINGS
        )
        write_table(settings, f"{folder}/calibration", num_files=1)
    return identifier


def load_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    """Load the identifier that ``train_identifier`` saved in ``folder``, for use on unlabelled corpora."""
    order, medians, thresholds = spark.read.parquet(f"{folder}/calibration").first()
    _, final = _build_identifiers(spark.read.parquet(f"{folder}/grams"), order)
    return replace(final, typical=medians, limits=thresholds)


def _calibrate(
    trial: LanguageIdentifier,
    final: LanguageIdentifier,
    held_out: DataFrame,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Return ``final`` with median entropies and rejection thresholds from scoring held-out texts with ``trial``."""
    scored = identify_languages(held_out, trial).where(
        "lang_pred = lang AND NOT rejected"
    )
    # Round to bound the number of distinct values that the exact percentile keeps in memory.
    calibration = scored.groupBy("lang").agg(
        F.percentile(F.round("cross_entropy", 2), 0.5),
        F.percentile(F.round("least_entropy", 2), 1 - false_rejection_rate),
    )
    stats = {
        lang: (max(upper, median + _MIN_MARGIN_BITS), median)
        for lang, median, upper in calibration.collect()
    }
    stats = {
        lang: stats.get(lang, max(stats.values())) for lang in final.models if stats
    }
    return replace(
        final,
        typical={lang: median for lang, (_, median) in stats.items()},
        limits={lang: threshold for lang, (threshold, _) in stats.items()},
    )


def _estimate_trial_and_final_models(
    texts: DataFrame, order: int, min_share: float
) -> DataFrame:
    """Estimate models without (trial) and with (final) held-out texts, labelled ``0<lang>`` and ``1<lang>``."""
    label = F.concat(F.col("held_out").cast("int"), "lang").alias("label")
    fold_counts = count_ngrams(texts.select(label, "text"), order)
    model_id = F.explode(
        F.sequence(F.left("label", F.lit(1)).cast("int"), F.lit(1))
    ).alias("model")
    relabelled = fold_counts.select("*", model_id).withColumn(
        "label", F.expr("concat(model, substr(label, 2))")
    )
    counts = materialize_narrow(
        relabelled.groupBy("label", "gram").agg(F.sum("n").alias("n")), "gram-counts"
    )
    return materialize_narrow(estimate(counts, order, min_share), "character-models")


def _build_identifiers(entries: DataFrame, order: int) -> list[LanguageIdentifier]:
    """Build the uncalibrated trial and final identifiers from the output of ``_estimate_trial_and_final_models``."""
    if (num_ngrams := entries.count()) > MAX_MODEL_GRAMS:
        raise ValueError(
            f"{num_ngrams} n-grams are too many to broadcast; raise min_share or lower the order"
        )
    table = entries.toArrow()
    models = [{}, {}]
    for label in sorted(table["label"].unique().to_pylist()):
        models[int(label[0])][label[1:]] = CharacterModel(
            table.filter(pc.field("label") == label), order
        )
    return [LanguageIdentifier(order, models_by_lang) for models_by_lang in models]


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``rejected``, ``cross_entropy`` and ``least_entropy``, using only the text.

    ``lang_pred`` is the best-fitting language even if the text is rejected; ties are broken alphabetically.
    ``least_entropy`` is the cross-entropy minus a length-dependent tolerance for sampling noise; a text is
    rejected if it exceeds the language's threshold. ``score``, from 0 to 1, is the language's softmax confidence
    multiplied by a goodness-of-fit factor that is 1 for typical text and 0.5 at the threshold.

    Null texts and texts without letters are labelled ``und`` and rejected, with a score of 0 and null entropies.
    The same applies to every text if the identifier has no models.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(identifier)
    udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast.value.identify(texts),
        _RESULT_TYPE,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, udf(valid_utf8_or_empty(text_col)))
