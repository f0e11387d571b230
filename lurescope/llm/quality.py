"""A fastText-style quality classifier based on supervised subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): each word
and character n-gram is hashed to a learned embedding, a text's embeddings are averaged, and a softmax
layer converts the mean to probabilities. It is trained with stochastic gradient descent on a bounded
sample. Scoring is a column expression, so filtering a corpus needs no join or shuffle.

A bag of words cannot detect repetition of an unseen word. Word n-grams that start and end with the
same word therefore get a repetition feature, with one embedding per distance shared by all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.batches import (
    TokenizedTexts,
    map_texts,
    offsets_to_parent_indices,
    slice_by_bytes,
    split_words,
)
from lurescope.llm.examples import (
    LabeledExamples,
    SampleLimits,
    sample_examples,
    with_sampling_keys,
)
from lurescope.llm.rows import repartition_texts, select_texts
from lurescope.llm.subwords import (
    FeatureIndex,
    Features,
    WordCharacters,
    sum_word_weights,
)

DEFAULT_THRESHOLD = 0.3

_OUTPUT_LEARNING_RATE = 0.02
# Hashing uses about 50 bytes of memory per character of a slice's distinct words.
_SCORING_SLICE_BYTES = 2**20
_TRAINING_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. Small samples are repeated until training reaches ``min_steps``."""

    sample: SampleLimits = SampleLimits(documents=4_000, text_bytes=16 * 2**20)
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    echo_distance: int = 3
    slot_bits: int = 18
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 3_000
    learning_rate: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier for the labels 0 and 1.

    ``embeddings`` has shape (slots, dimensions), ``output`` (dimensions, 2) and ``bias`` (2,).
    """

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null or blank texts are scored using only the bias."""
        # Averaging and the output layer are both linear, so tasks need only a scalar per slot instead of a vector.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        score_batch = partial(
            _score_texts, self.settings, log_odds, self.bias[1] - self.bias[0]
        )
        return map_texts(score_batch, text, "double", _SCORING_SLICE_BYTES)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. A text with both labels is used as an example of each class.
    If there are no examples, the model scores every text 0.5.
    """
    texts = with_sampling_keys(select_texts(documents), settings.seed)
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .distinct()
    )
    return _train_sgd(
        sample_examples(
            texts.drop("text").join(valid_labels_df, "doc_id"), texts, settings.sample
        ),
        settings,
    )


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates.

    ``predicted`` is 1 when the score is at least ``threshold``. Null or blank texts are scored using only
    the bias. Each text is scored in full by a single task, regardless of its length.
    """
    scored_df = repartition_texts(documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``classify_quality`` predicts to be high quality, preserving all columns."""
    return documents.filter(model.score("text") >= threshold)


def _extract_features(words: pa.Array, settings: QualitySettings) -> Iterator[Features]:
    word_chars = WordCharacters(words, settings.slot_bits)
    yield word_chars.whole_words()
    yield from map(word_chars.grams, settings.gram_sizes)


def _count_word_repeats(words: TokenizedTexts, settings: QualitySettings) -> np.ndarray:
    """Count the words that repeat an earlier word at each distance, as a (texts, distances) array.

    The slots for these features come after the hashed slots.
    """
    text_indices = offsets_to_parent_indices(words.bounds)
    counts = np.zeros((len(words.bounds) - 1, settings.echo_distance), np.int64)
    for distance, column in enumerate(counts.T, start=1):
        is_repeat = (words.ids[distance:] == words.ids[:-distance]) & (
            text_indices[distance:] == text_indices[:-distance]
        )
        column += np.bincount(text_indices[distance:][is_repeat], minlength=len(column))
    return counts


def _score_texts(
    settings: QualitySettings, log_odds: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    words = split_words(texts)
    weights = np.stack([log_odds, np.ones_like(log_odds)])
    word_totals = sum_word_weights(
        _extract_features(words.distinct, settings), weights, len(words.distinct)
    )
    text_indices = offsets_to_parent_indices(words.bounds)
    total, count = (
        np.bincount(text_indices, values[words.ids], len(texts))
        for values in word_totals.T
    )
    repeat_counts = _count_word_repeats(words, settings)
    mean = (total + repeat_counts @ log_odds[2**settings.slot_bits :]) / np.maximum(
        count + repeat_counts.sum(axis=1), 1
    )
    return pa.array(np.exp(-np.logaddexp(0, -(mean + bias))))


def _build_feature_bags(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature slots and their relative frequencies."""
    repeat_slots = 2**settings.slot_bits + np.arange(
        settings.echo_distance, dtype=np.int32
    )
    for row_slice in slice_by_bytes(texts, _TRAINING_SLICE_BYTES):
        words = split_words(texts[row_slice])
        index = FeatureIndex(
            _extract_features(words.distinct, settings), len(words.distinct)
        )
        for (start, stop), repeat_counts in zip(
            pairwise(words.bounds), _count_word_repeats(words, settings), strict=True
        ):
            slots, counts = np.unique(
                index.of(words.ids[start:stop]).slots, return_counts=True
            )
            counts = np.concatenate([counts, repeat_counts], dtype=np.float32)
            yield np.concatenate([slots, repeat_slots]), counts / max(counts.sum(), 1)


def _train_sgd(examples: LabeledExamples, settings: QualitySettings) -> QualityModel:
    """Minimise cross-entropy with per-example SGD and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros(
        (2**settings.slot_bits + settings.echo_distance, settings.dimensions),
        np.float32,
    )
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = list(_build_feature_bags(examples.texts, settings))
    num_steps = max(settings.epochs * len(bags), settings.min_steps) if bags else 0
    for step, example_index in enumerate(
        rng.permutation(np.resize(np.arange(len(bags)), num_steps))
    ):
        slots, frequencies = bags[example_index]
        vectors = embeddings.take(slots, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[examples.labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / num_steps)
        # Scale the update so the change in the mean embedding is independent of the number of features.
        embeddings[slots] = vectors - np.outer(
            frequencies / (frequencies @ frequencies or 1), output_weights @ error
        )
        output_weights -= _OUTPUT_LEARNING_RATE * np.outer(mean, error)
        bias -= _OUTPUT_LEARNING_RATE * error
    return QualityModel(settings, embeddings, output_weights, bias)
