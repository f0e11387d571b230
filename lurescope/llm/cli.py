"""Run one corpus operator over a Parquet table. Each command writes a table under its own name in the output folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lurescope.llm import (
    embedding_dedup,
    model_store,
    quality,
    recipe,
    simhash,
    substring_dedup,
    vector_codes,
)
from lurescope.llm.exact_dedup import drop_exact_duplicates
from lurescope.llm.language_id import fit_language_model, identify_languages
from lurescope.llm.licenses import read_catalog, scan_licenses, standard_catalog
from lurescope.llm.piece_codec import decode_token_ids, encode_documents
from lurescope.llm.piece_model import PieceModel
from lurescope.llm.spelling import (
    SpellingSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from lurescope.llm.token_counts import UnigramVocabulary, count_tokens
from lurescope.session import build_session
from lurescope.sources.sinks import write_table
from lurescope.toolkit.scratch import scratch_scope

# Commands that fit a model save it themselves and return None.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected subcommand and clean up its scratch tables."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(f"corpus-{options.name}")
    with scratch_scope(spark):
        result = options.run(spark.read.parquet(options.table), options)
        if result is not None:
            write_table(result, options.output, options.name)


def _fit_quality(documents: DataFrame, options: Namespace) -> None:
    spark = documents.sparkSession
    model = quality.fit_quality_model(documents, spark.read.parquet(options.labels))
    model_store.save_quality_model(spark, model, options.output)


def _filter_quality(documents: DataFrame, options: Namespace) -> DataFrame:
    model = model_store.load_quality_model(documents.sparkSession, options.models)
    return quality.drop_low_quality(documents, model, options.threshold)


def _fit_languages(documents: DataFrame, options: Namespace) -> None:
    model_store.save_language_model(
        documents.sparkSession, fit_language_model(documents), options.output
    )


def _identify_languages(documents: DataFrame, options: Namespace) -> DataFrame:
    return identify_languages(
        documents,
        model_store.load_language_model(documents.sparkSession, options.models),
    )


def _near_dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    return simhash.drop_near_duplicates(
        documents, options.shingle_words, options.radius
    )


def _remove_repeated_passages(documents: DataFrame, options: Namespace) -> DataFrame:
    return substring_dedup.remove_repeated_passages(documents, options.window_words)


def _find_similar_vectors(embeddings: DataFrame, options: Namespace) -> DataFrame:
    return embedding_dedup.find_similar_vectors(embeddings, options.threshold)


def _scan_licenses(documents: DataFrame, options: Namespace) -> DataFrame:
    catalog = read_catalog(options.catalog) if options.catalog else standard_catalog()
    if not catalog:
        raise FileNotFoundError(f"{options.catalog} holds no licence texts")
    return scan_licenses(documents, catalog)


def _count_tokens(documents: DataFrame, options: Namespace) -> DataFrame:
    return count_tokens(
        documents, UnigramVocabulary.from_sentencepiece(options.vocabulary)
    )


def _fit_codebooks(embeddings: DataFrame, options: Namespace) -> None:
    settings = vector_codes.QuantizationSettings(
        parts=options.parts, entries=options.entries, rounds=options.rounds
    )
    codebooks = vector_codes.fit_codebooks(embeddings, settings)
    model_store.save_codebooks(embeddings.sparkSession, codebooks, options.output)


def _compress_vectors(embeddings: DataFrame, options: Namespace) -> DataFrame:
    codebooks = model_store.load_codebooks(embeddings.sparkSession, options.models)
    return vector_codes.compress_vectors(embeddings, codebooks)


def _restore_vectors(codes: DataFrame, options: Namespace) -> DataFrame:
    codebooks = model_store.load_codebooks(codes.sparkSession, options.models)
    return codes.select(
        "vec_id", vector_codes.decode_vector("code", codebooks).alias("embedding")
    )


def _group_spelling_variants(documents: DataFrame, options: Namespace) -> DataFrame:
    settings = SpellingSettings(
        options.min_length, options.min_count, options.dominance
    )
    return group_spelling_variants(
        extract_word_occurrences(documents, settings), settings
    )


def _encode(documents: DataFrame, options: Namespace) -> DataFrame:
    return encode_documents(
        documents, PieceModel.from_file(options.vocabulary), add_begin=options.add_begin
    )


def _decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    return encoded.select(
        "doc_id",
        decode_token_ids("token_ids", PieceModel.from_file(options.vocabulary)).alias(
            "text"
        ),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m lurescope.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(name: str, handler: Command, help_text: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument("table", help="the Parquet table to read")
        command.add_argument("output", help="the folder that receives the result")
        command.set_defaults(run=handler)
        return command

    command = add_command(
        "fit-quality",
        _fit_quality,
        "fit the quality classifier and store it as quality_model",
    )
    command.add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and quality"
    )
    command = add_command(
        "filter-quality",
        _filter_quality,
        "keep the documents that the stored classifier accepts",
    )
    command.add_argument(
        "--models", required=True, help="the output folder of fit-quality"
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=quality.DEFAULT_THRESHOLD,
        help="the lowest score kept",
    )
    add_command(
        "fit-languages",
        _fit_languages,
        "learn the languages from the column lang and store them as language_model",
    )
    command = add_command(
        "languages",
        _identify_languages,
        "give each document's language and language spans",
    )
    command.add_argument(
        "--models", required=True, help="the output folder of fit-languages"
    )
    add_command(
        "exact-dedup",
        lambda documents, _: drop_exact_duplicates(documents),
        "keep one of each group of copies",
    )
    command = add_command(
        "near-dedup", _near_dedup, "keep one of each group of near copies"
    )
    command.add_argument(
        "--shingle-words",
        type=int,
        default=simhash.DEFAULT_SHINGLE_WORDS,
        help="the words in a shingle",
    )
    command.add_argument(
        "--radius",
        type=int,
        default=simhash.DEFAULT_HAMMING_RADIUS,
        help="the most bits that may differ",
    )
    command = add_command(
        "cut-passages",
        _remove_repeated_passages,
        "give each text without its repeated passages",
    )
    command.add_argument(
        "--window-words",
        type=int,
        default=substring_dedup.WINDOW_WORDS,
        help="the shortest passage",
    )
    command = add_command(
        "similar-vectors",
        _find_similar_vectors,
        "group the near copies in a table of embeddings",
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=embedding_dedup.DEFAULT_COSINE_THRESHOLD,
        help="the lowest cosine linked",
    )
    command = add_command(
        "licenses", _scan_licenses, "find the known licences in each document"
    )
    command.add_argument(
        "--catalog",
        help="a folder of <licence id>.txt files, in place of the built-in ones",
    )
    command = add_command(
        "count-tokens", _count_tokens, "count each document's unigram tokens"
    )
    command.add_argument(
        "--vocabulary", required=True, help="a SentencePiece model file"
    )
    command = add_command(
        "encode",
        _encode,
        "give each document's SentencePiece ids, followed by the end id",
    )
    command.add_argument(
        "--vocabulary", required=True, help="a SentencePiece BPE model file"
    )
    command.add_argument(
        "--add-begin", action="store_true", help="also put the begin id first"
    )
    command = add_command(
        "decode", _decode, "turn the result of encode back into texts"
    )
    command.add_argument(
        "--vocabulary", required=True, help="a SentencePiece BPE model file"
    )
    command = add_command(
        "spelling-variants",
        _group_spelling_variants,
        "group rare words under frequent ones one edit away",
    )
    command.add_argument(
        "--min-length",
        type=int,
        default=SpellingSettings.min_length,
        help="the shortest word",
    )
    command.add_argument(
        "--min-count",
        type=int,
        default=SpellingSettings.min_count,
        help="the fewest occurrences",
    )
    command.add_argument(
        "--dominance",
        type=int,
        default=SpellingSettings.dominance,
        help="a form's least multiple",
    )
    command = add_command(
        "fit-codebooks",
        _fit_codebooks,
        "learn codebooks from a table of embeddings and store them",
    )
    for setting, help_text in {
        "parts": "bytes per code",
        "entries": "choices per byte",
        "rounds": "passes",
    }.items():
        default = getattr(vector_codes.QuantizationSettings, setting)
        command.add_argument(f"--{setting}", type=int, default=default, help=help_text)
    command = add_command(
        "compress-vectors",
        _compress_vectors,
        "give each embedding's code and squared error",
    )
    command.add_argument(
        "--models", required=True, help="the output folder of fit-codebooks"
    )
    command = add_command(
        "restore-vectors",
        _restore_vectors,
        "turn codes back into approximate embeddings",
    )
    command.add_argument(
        "--models", required=True, help="the output folder of fit-codebooks"
    )
    add_command(
        "mix",
        lambda documents, _: recipe.mix_by_source(documents).documents,
        "mix the sources as the pipeline does",
    )
    add_command(
        "pack",
        lambda documents, _: recipe.build_training_sequences(documents),
        "pack sequences as the pipeline does",
    )
    return parser
