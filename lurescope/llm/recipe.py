"""Production settings and inputs shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.batches import configure_arrow_batch_size
from lurescope.llm.mixing import Mix, cyclic_weights, mix_sources
from lurescope.llm.packing import PackingSettings, pack_documents
from lurescope.llm.quality import QualityModel, fit_quality_model
from lurescope.llm.tokenizing import WordEncoder, tokenizer_file

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_quality_holdout() -> Column:
    """Return a predicate for the quality evaluation holdout set (one fifth of the documents)."""
    return _in_fold(0, folds=5)


def is_language_holdout() -> Column:
    """Return a predicate for the language evaluation holdout set (one third of the documents)."""
    return _in_fold(1, folds=3)


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the training labels in ``data_dir``. Sets a small Arrow batch size on the session."""
    configure_arrow_batch_size(documents.sparkSession)
    labels = table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_quality_holdout()))


def mix_by_source(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources cyclically."""
    return mix_sources(documents, F.array("source"), cyclic_weights(*SOURCE_WEIGHTS))


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into token id sequences. Sets a small Arrow batch size on the session."""
    configure_arrow_batch_size(documents.sparkSession)
    encoder = WordEncoder.from_file(tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(
        documents, encoder, PackingSettings(end_id=END_OF_DOCUMENT_ID)
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
