"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, character n-grams and lexicon membership; learned
transitions model dependencies between adjacent words (Lafferty, McCallum and Pereira, 2001). Training
needs only one label per document: runs of words from different documents are spliced into
code-switched sequences, in which every word's language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.batches import (
    TokenizedTexts,
    build_struct_lists,
    map_texts,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_bytes,
    split_words,
)
from lurescope.llm.crf import forward_backward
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
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_scope, stage

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"
# Inference memory scales with words times languages, so more languages means smaller text batches.
_PREDICTION_BYTE_BUDGET = 16 * 2**20
_CHAINS_PER_STEP = 128
_CHAIN_WORDS = 32


@dataclass(frozen=True)
class LanguageSettings:
    """Feature extraction and training settings.

    A language's lexicon contains the words with a relative frequency of at least ``1 / lexicon_one_in``.
    ``run_words`` is the mean length of a spliced run of words from one document.
    """

    sample: SampleLimits = SampleLimits(documents=2_000, text_bytes=4 * 2**20)
    lexicon_one_in: int = 10_000
    gram_sizes: tuple[int, ...] = (1, 2, 3)
    affix_sizes: tuple[int, ...] = (3, 4)
    slot_bits: int = 16
    run_words: int = 24
    steps: int = 120
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF for language identification.

    ``weights`` has shape (languages, slots), with the hashed feature slots followed by one slot per
    lexicon. ``transitions`` is indexed by (previous language, next language).
    """

    settings: LanguageSettings
    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the documents that have a non-null ``lang`` and at least one letter in their text.

    Each language's lexicon of frequent words is built from all of these documents. The weights are
    fitted on a class-balanced sample limited by ``settings.sample``.
    """
    label = F.col("lang").cast("string").alias("label")
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = with_sampling_keys(select_texts(labelled, label), settings.seed)
    examples, lexicons = run_concurrently(
        documents.sparkSession,
        lambda: sample_examples(texts, texts, settings.sample, balanced=True),
        lambda: _build_lexicons(
            repartition_texts(labelled, label), settings.lexicon_one_in
        ),
    )
    return _fit(examples, lexicons, settings)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``spans`` for each row, including duplicates.

    ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that
    fraction; ties go to the first language in sort order. A span covers the zero-based word indices
    ``[start, end)``, with words split on ASCII whitespace. Only words containing a letter are scored.
    Texts with no such words, including nulls, get ``und`` with score 0, as do all texts if the model has
    no languages. Each text is processed as one chain in one task, with time and memory linear in its word count.
    """
    if model.languages:
        slice_bytes = _PREDICTION_BYTE_BUDGET // len(model.languages)
        prediction = map_texts(
            partial(_predict, model), "text", _PREDICTION_SCHEMA, slice_bytes
        )
    else:
        prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    return (
        repartition_texts(documents)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words containing a letter, normalised to lowercase letters and marks, and their positions per text."""
    tokens = split_words(texts)
    words = tokens.respelt(
        pc.utf8_lower(
            pc.replace_substring_regex(tokens.distinct, r"^\PL+|[^\pL\pM]+", "")
        )
    )
    has_letter = words.is_filled()
    lengths = np.diff(words.bounds)
    return (
        words.only(has_letter),
        concat_ranges(np.zeros_like(lengths), lengths)[has_letter],
    )


def _build_lexicons(texts: DataFrame, max_inverse_freq: int) -> dict[str, list[str]]:
    """Return each label's words with a relative frequency of at least ``1 / max_inverse_freq``.

    This limits each lexicon to ``max_inverse_freq`` words.
    """
    with scratch_scope(texts.sparkSession):
        partial_counts = texts.mapInArrow(
            _count_words, "label string, word string, uses bigint"
        )
        counts = stage(
            partial_counts.groupBy("label", "word").agg(F.sum("uses").alias("uses"))
        )
        totals = stage(counts.groupBy("label").agg(F.sum("uses").alias("all_uses")))
        frequent = lookup(counts, ["word"], label=totals).filter(
            F.col("uses") * max_inverse_freq >= F.col("all_uses")
        )
        return dict(
            frequent.groupBy("label")
            .agg(F.sort_array(F.collect_list("word")))
            .collect()
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for row_slice in slice_by_bytes(texts):
                words, _ = _extract_alphabetic_words(texts[row_slice])
                counts = np.bincount(words.ids, minlength=len(words.distinct))
                columns = {
                    "label": pa.repeat(label, len(counts)),
                    "word": words.distinct,
                    "uses": counts,
                }
                yield pa.record_batch(columns).filter(counts > 0)


def _extract_features(words: pa.Array, model: LanguageModel) -> Iterator[Features]:
    characters = WordCharacters(words, model.settings.slot_bits)
    yield from map(characters.grams, model.settings.gram_sizes)
    yield from map(characters.affixes, model.settings.affix_sizes)
    for slot, lexicon in enumerate(model.lexicons, start=2**model.settings.slot_bits):
        matched_indices = np.flatnonzero(pc.is_in(words, lexicon))
        yield Features(matched_indices, np.full(len(matched_indices), slot, np.int32))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words, positions = _extract_alphabetic_words(texts)
    scores = sum_word_weights(
        _extract_features(words.distinct, model), model.weights, len(words.distinct)
    )
    marginals = forward_backward(
        scores[words.ids], words.bounds, model.transitions
    ).marginals
    text_ids = offsets_to_parent_indices(words.bounds)
    lengths = np.diff(words.bounds)
    fractions = np.stack(
        [np.bincount(text_ids, column, len(texts)) for column in marginals.T]
    ) / np.maximum(lengths, 1)
    languages = pa.array([*model.languages, UNDETERMINED])
    predictions = languages.take(
        np.where(lengths > 0, fractions.argmax(axis=0), len(model.languages))
    )

    labels = marginals.argmax(axis=1)
    span_bounds = np.flatnonzero(
        np.diff(text_ids * len(languages) + labels, prepend=-1, append=-1)
    )
    starts, ends = span_bounds[:-1], span_bounds[1:]
    fields = {
        "start": positions[starts],
        "end": positions[ends - 1] + 1,
        "lang": languages.take(labels[starts]),
    }
    columns = [
        predictions,
        fractions.max(axis=0).clip(0, 1),
        build_struct_lists(text_ids[starts], len(texts), **fields),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _fit(
    examples: LabeledExamples,
    lexicons: dict[str, list[str]],
    settings: LanguageSettings,
) -> LanguageModel:
    """Maximise the conditional likelihood of spliced sequences with AdaGrad."""
    languages = sorted(set(examples.labels))
    num_langs = len(languages)
    weights = np.zeros((num_langs, 2**settings.slot_bits + num_langs))
    transitions = np.zeros((num_langs, num_langs))
    lexicon_arrays = [
        pa.array(lexicons.get(language, []), pa.string()) for language in languages
    ]
    model = LanguageModel(settings, languages, lexicon_arrays, weights, transitions)
    words, _ = _extract_alphabetic_words(examples.texts)
    if not len(words.ids):
        return model

    feature_index = FeatureIndex(
        _extract_features(words.distinct, model), len(words.distinct)
    )
    word_labels = np.array([languages.index(label) for label in examples.labels])[
        offsets_to_parent_indices(words.bounds)
    ]
    chain_bounds = np.arange(_CHAINS_PER_STEP + 1) * _CHAIN_WORDS
    rng = np.random.default_rng(settings.seed)
    weight_accum = np.ones_like(weights)
    transition_accum = np.ones_like(transitions)
    for _ in range(settings.steps):
        positions = _sample_spliced_positions(rng, len(words.ids), settings.run_words)
        features = feature_index.of(words.ids[positions])
        posterior = forward_backward(
            sum_word_weights([features], weights, len(positions)),
            chain_bounds,
            transitions,
        )
        one_hot_labels = np.eye(num_langs)[word_labels[positions]]
        chains = one_hot_labels.reshape(_CHAINS_PER_STEP, _CHAIN_WORDS, num_langs)
        observed_counts = np.tensordot(
            chains[:, :-1], chains[:, 1:], axes=([0, 1], [0, 1])
        )
        errors = (one_hot_labels - posterior.marginals).T
        gradient = np.stack(
            [
                np.bincount(features.slots, error[features.words], weights.shape[1])
                for error in errors
            ]
        )
        _adagrad_step(weights, weight_accum, gradient, settings.learning_rate)
        # Each word has dozens of features but only one transition, so transitions use a higher learning rate.
        _adagrad_step(
            transitions,
            transition_accum,
            observed_counts - posterior.transition_counts,
            10 * settings.learning_rate,
        )
    return model


def _adagrad_step(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    parameters += learning_rate * gradient / np.sqrt(accumulator)


def _sample_spliced_positions(
    rng: np.random.Generator, word_count: int, mean_run_length: int
) -> np.ndarray:
    """Sample runs of consecutive word positions that start at random offsets and average ``mean_run_length`` words."""
    length = _CHAINS_PER_STEP * _CHAIN_WORDS
    is_run_start = rng.random(length) < 1 / mean_run_length
    is_run_start[0] = True
    return (
        np.cumsum(np.where(is_run_start, rng.integers(word_count, size=length), 1))
        % word_count
    )
