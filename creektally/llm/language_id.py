"""Document-level language identification with a byte-level CNN trained at run time."""

from collections import defaultdict
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize, releasing_working_tables
from creektally.llm import byte_cnn
from creektally.llm.columns import transform_texts, utf8, with_struct_fields
from creektally.llm.familiarity import FamiliarityModel, fit_familiarity_model
from creektally.llm.tasks import make_arrow_udf, each
from creektally.operators.aggregates import with_group_aggregates

UNDETERMINED = "und"

_TEXTS_PER_BATCH = 256
_PREDICTION_FIELDS = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "familiarity": pa.float64(),
}
_UNDETERMINED_PREDICTION = UNDETERMINED, 0.0, 0.0


class LanguageModel(NamedTuple):
    """The training languages and, if there are any, the CNN weights and familiarity model."""

    languages: list[str]
    weights: byte_cnn.Weights | None = None
    familiar: FamiliarityModel | None = None


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 8_000,
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of at most ``max_examples`` rows.

    Samples about the same number of texts per language, taking the lowest hashes. Duplicates count
    once, row order does not matter, and a corpus within the limit is used in full. Executors sample
    the training windows at random offsets in those texts. Rows with a null language or no letters
    are ignored. The defaults suit a handful of languages; increase all three for more.
    """
    examples = defaultdict(list)
    with releasing_working_tables():
        for language, windows in _collect_training_windows(
            _sample_training_examples(labelled, max_examples), steps
        ):
            examples[language].append(windows)
    if not examples:
        return LanguageModel([])
    weights = byte_cnn.train(
        list(map(b"".join, examples.values())), filters_per_width, steps
    )
    texts = [
        [text.replace(byte_cnn.PADDING, b" ") for text in samples]
        for samples in examples.values()
    ]
    return LanguageModel(list(examples), weights, fit_familiarity_model(texts))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability averaged over all windows of the text.

    For multilingual text, the score approximates the main language's proportion. Also adds
    ``familiarity``: near 1 for text like the training data, near 0 for other scripts or gibberish.

    Text that is null or has no letters is labelled ``und`` with both scores 0, as is all text if
    the model has no languages. Only ``text`` is read, rows are processed independently, and
    existing columns with any of the three output names are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        batches = batched(each(texts), _TEXTS_PER_BATCH)
        predictions = [
            prediction for batch in batches for prediction in _predict(model, batch)
        ]
        return pa.array(predictions, pa.struct(_PREDICTION_FIELDS))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
    predict_udf = make_arrow_udf(documents.sparkSession, predict, schema)
    return with_struct_fields(documents, predict_udf(utf8("text")))


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Return the documents in a known language that meet both thresholds, unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    is_identified &= F.col("familiarity") >= min_familiarity
    return transform_texts(
        documents, lambda df: identify_languages(df, model).filter(is_identified)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict(
    model: LanguageModel, texts: tuple[bytes, ...]
) -> list[tuple[str, float, float]]:
    def build_prediction(text: bytes, probs: np.ndarray) -> tuple[str, float, float]:
        if not any(map(str.isalpha, text.decode())):
            return _UNDETERMINED_PREDICTION
        label = probs.argmax()
        return (
            model.languages[label],
            round(probs[label], 4),
            model.familiar.of(text, label),
        )

    if not model.languages:
        return [_UNDETERMINED_PREDICTION] * len(texts)
    return list(map(build_prediction, texts, byte_cnn.classify(model.weights, texts)))


def _sample_training_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Return a stratified sample with ``lang``, ``text``, hash ``draw`` and weight ``share``."""
    eligible = labelled.filter(F.isnotnull("lang") & _has_letter()).select(
        F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text"
    )
    hashes = materialize(eligible.select("lang", "draw").distinct())
    with_counts = with_group_aggregates(
        hashes, ["lang"], F.count("*").alias("texts"), spread_by="draw"
    )
    # Hashes are uniformly distributed, so rank within a language can be estimated without a sort.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    top_ranked = with_counts.orderBy(approx_rank, "draw", "lang").limit(max_examples)
    n_examples = F.count("*").over(Window.partitionBy("lang"))
    sampled = materialize(
        top_ranked.select("lang", "draw", n_examples.alias("examples"))
    )
    weight = 1 / (sampled.select("lang").distinct().count() * F.col("examples"))
    sample_weights = F.broadcast(sampled.withColumn("share", weight))
    return eligible.join(sample_weights, ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )


def _collect_training_windows(sample: DataFrame, steps: int) -> list[tuple[str, bytes]]:
    """Collect each text's language and its ``share`` of the windows needed for ``steps`` steps."""

    def sample_windows(*columns: pa.Array) -> pa.Array:
        return pa.array(map(byte_cnn.draw_windows, *map(each, columns)), pa.binary())

    n_windows = F.ceil(F.col("share") * steps * byte_cnn.WINDOWS_PER_STEP)
    sample_udf = make_arrow_udf(sample.sparkSession, sample_windows, "binary")
    windows = sample_udf(utf8("text"), n_windows, F.shiftrightunsigned("draw", 1))
    return sorted(
        (lang, bytes(data)) for lang, data in sample.select("lang", windows).collect()
    )
