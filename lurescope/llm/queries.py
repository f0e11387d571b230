"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm import recipe
from lurescope.llm.embedding_dedup import find_similar_vectors
from lurescope.llm.exact_dedup import find_exact_duplicates
from lurescope.llm.language_id import fit_language_model, identify_languages
from lurescope.llm.licenses import scan_licenses, standard_catalog
from lurescope.llm.packing import explode_pieces
from lurescope.llm.piece_codec import decode_token_ids, encode_documents
from lurescope.llm.piece_model import PieceModel
from lurescope.llm.quality import classify_quality
from lurescope.llm.simhash import find_near_duplicates
from lurescope.llm.substring_dedup import remove_repeated_passages
from lurescope.llm.token_counts import UnigramVocabulary, count_tokens
from lurescope.llm.tokenizing import tokenizer_file
from lurescope.llm.vector_codes import compress_vectors, fit_codebooks
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import stage

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_preference AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_preference = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_preference AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGE_REMOVALS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
              AS passage
    FROM placed
), counted AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY text_no ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM counted
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM covered WHERE NOT is_removed GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_no)
"""

VECTOR_CODES_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, [floor(x::DOUBLE * 4096)::BIGINT FOR x IN embedding] AS vector,
           row_number() OVER (ORDER BY vec_id NULLS LAST, vector) - 1 AS vector_no
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vector_no, unnest(range(len(vector))) AS dimension, unnest(vector) AS value, len(vector) // 8 AS width
    FROM vectors
), codebooks(step, dimension, entry, centre) AS (
    SELECT 0, dimension, vector_no, value FROM components WHERE vector_no < 16
    UNION ALL
    SELECT step + 1, dimension, entry, coalesce(mean, centre)
    FROM codebooks LEFT JOIN (
        SELECT dimension, entry, floor(sum(value) / count(*))::BIGINT AS mean
        FROM components JOIN (
            SELECT vector_no, dimension // width AS part, entry, sum((value - centre) * (value - centre)) AS distance
            FROM components JOIN codebooks USING (dimension) GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY vector_no, part ORDER BY distance, entry) = 1
        ) USING (vector_no)
        WHERE part = dimension // width GROUP BY 1, 2
    ) USING (dimension, entry)
    WHERE step < 6
), nearest AS (
    SELECT vector_no, dimension // width AS part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks USING (dimension) WHERE step = 6 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY vector_no, part ORDER BY distance, entry) = 1
), codes AS (
    SELECT vector_no, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest GROUP BY vector_no
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error, (
    SELECT sha256(string_agg(centre, ',' ORDER BY dimension // width, entry, dimension))
    FROM codebooks JOIN components USING (dimension) WHERE step = 6 AND vector_no = 0
) AS codebooks_sha256
FROM vectors JOIN codes USING (vector_no)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's location in the training sequences, with a checksum of its token ids."""
    pieces_df = explode_pieces(
        recipe.build_training_sequences(recipe.table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is retained."""
    return find_exact_duplicates(recipe.table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the ``held_out`` documents' labels."""
    documents = recipe.table(spark, data_dir, "documents")
    scored_df = classify_quality(documents, recipe.quality_model(documents, data_dir))
    return scored_df.select(
        "doc_id", recipe.is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of what is left."""
    deduplicated_df = remove_repeated_passages(
        recipe.table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(recipe.COUNTING_VOCABULARY)
    )
    return count_tokens(recipe.table(spark, data_dir, "documents"), vocabulary)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans, excluding ``held_out`` rows from training."""
    documents = recipe.table(spark, data_dir, "documents")
    is_held_out = recipe.is_language_holdout()
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(recipe.table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-neighbour count and the smallest id in its connected component."""
    return find_similar_vectors(recipe.table(spark, data_dir, "embeddings"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built-in licences that each document matches in full or contains as a notice."""
    return scan_licenses(recipe.table(spark, data_dir, "documents"), standard_catalog())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words selected from each document for the mix, with its source's size and target."""
    mix = recipe.mix_by_source(recipe.table(spark, data_dir, "documents"))
    with_quotas_df = mix.choices.join(
        F.broadcast(mix.quotas), F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    return with_quotas_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex-encoded code and quantization error, with the total error for its label."""
    embeddings = recipe.table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = stage(
        compress_vectors(embeddings, codebooks, F.struct("label").alias("label"))
    )
    label_errors_df = stage(
        codes_df.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    return lookup(codes_df, ["vec_id"], label=label_errors_df).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    model = PieceModel.from_file(tokenizer_file(recipe.PIECE_MODEL))
    return encode_documents(recipe.table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_token_ids("token_ids", model), 256).alias("decoded_sha256"),
    )
