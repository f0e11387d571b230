"""Clean and normalize raw posts for scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions import signatures
from lurescope.functions.characters import TOKEN_CHARS
from lurescope.functions.links import platform_domain
from lurescope.functions.text import (
    fold,
    extract_words,
    trim_column,
    remove_links_and_tags,
)
from lurescope.functions.times import parse_instant
from lurescope.rulebook import Lexicon
from lurescope.toolkit.frames import ProjectionSteps, with_steps

# Schema of a posts table, excluding the id. Any column may be null or missing.
POST_COLUMNS = {
    "original_text": "string",
    "english_keywords": "string",
    "sentiment": "double",
    "main_emotion": "string",
    "primary_theme": "string",
    "language": "string",
    "url": "string",
    "author_hash": "string",
    "date": "string",
}

_PREVIEW_LENGTH = 350
_DEFAULTS = {
    "original_text": "",
    "english_keywords": "",
    "author_hash": "",
    "primary_theme": "unknown",
}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str] = POST_COLUMNS
) -> DataFrame:
    """Add missing columns as null and cast mismatched types. Values that cannot be cast become null."""
    actual_types = dict(df.dtypes)
    casts = {}
    for name, expected_type in schema.items():
        if name not in actual_types:
            casts[name] = F.lit(None).cast(expected_type)
        elif actual_types[name] == "timestamp":
            casts[name] = F.convert_timezone(None, F.lit("UTC"), name).try_cast(
                expected_type
            )
        elif actual_types[name] != expected_type:
            casts[name] = F.col(name).try_cast(expected_type)
    return df.withColumns(casts) if casts else df


def clean_attributes(posts: DataFrame) -> DataFrame:
    """Fill in defaults, and derive ``platform_domain``, ``date_ts`` and a preview. No text is analysed."""
    return with_steps(conform_to_schema(posts), _attribute_steps)


def text_preview(text: Column | str) -> Column:
    """Truncate untrimmed text to the preview shown in exports."""
    return F.substring(text, 1, _PREVIEW_LENGTH)


def with_text_forms(posts: DataFrame) -> DataFrame:
    """Add the normalized and tokenized forms of ``original_text`` used downstream.

    ``trimmed_text`` and ``folded_text`` hold the full text. ``tokens`` (counted in ``word_count``)
    include links and tags; ``untagged_text`` and its ``words`` (joined in ``normalized_text``) do not.
    """
    return with_steps(posts, _text_form_steps)


def prepare_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Clean the attributes and add the text forms and the three signatures. No row is dropped."""
    return with_steps(
        with_text_forms(clean_attributes(posts)), signature_steps, lexicon
    )


def _attribute_steps() -> ProjectionSteps:
    filled_columns = {
        name: F.coalesce(name, F.lit(default)) for name, default in _DEFAULTS.items()
    }
    derived_columns = {
        "language": F.coalesce(F.lower("language"), F.lit("unknown")),
        "platform_domain": platform_domain(trim_column("url")),
        "date_ts": parse_instant("date"),
        "original_text_preview": text_preview(filled_columns["original_text"]),
    }
    return [filled_columns | derived_columns]


def _text_form_steps() -> ProjectionSteps:
    return [
        {"trimmed_text": trim_column("original_text")},
        {"folded_text": fold("trimmed_text")},
        {
            "untagged_text": remove_links_and_tags("folded_text"),
            "tokens": F.regexp_extract_all(
                F.lower("folded_text"), F.lit(f"[{TOKEN_CHARS}]+"), 0
            ),
        },
        {"words": extract_words("untagged_text"), "word_count": F.size("tokens")},
        {"normalized_text": F.array_join("words", " ")},
    ]


def signature_steps(lexicon: Lexicon) -> ProjectionSteps:
    """Return the projection steps that derive the signatures from the text forms."""
    return [
        {"folded_keywords": fold("english_keywords")},
        {
            "keyword_signature": signatures.keyword_signature(
                "folded_keywords", lexicon.stopword
            ),
            "text_signature": signatures.text_signature(
                "untagged_text", lexicon.stopword
            ),
        },
        {
            "narrative_signature": signatures.narrative_signature(
                F.col("keyword_signature"), F.col("text_signature")
            )
        },
        {"narrative_terms": signatures.signature_terms("narrative_signature")},
        {
            "signature_term_count": F.size("narrative_terms"),
            "is_weak": signatures.is_weak("narrative_terms", lexicon.weak),
        },
    ]
