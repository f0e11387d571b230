"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the ``documents`` schema, including extra columns. All columns are nullable, null text is
treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lurescope.llm import recipe
from lurescope.llm.exact_dedup import drop_exact_duplicates
from lurescope.llm.quality import drop_low_quality
from lurescope.llm.simhash import drop_near_duplicates
from lurescope.session import build_session
from lurescope.sources.sinks import write_table
from lurescope.toolkit.files import read_state_file, write_state_file
from lurescope.toolkit.scratch import scratch_path, scratch_scope

PROGRESS_FILE = "progress.json"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, keeping those exactly at the threshold.

    Duplicate rows are kept or dropped together. If there are no training labels, all rows are kept.
    """
    return drop_low_quality(docs, recipe.quality_model(docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that match after whitespace normalization, including fully identical rows."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights. Upsampled rows keep their id; empty texts are dropped."""
    return recipe.mix_by_source(docs).documents


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and document segments.

    Each duplicate of a row gets a ``copy`` number and is packed independently, positioned by a seeded hash.
    """
    return recipe.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_folder: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage's output is written as Parquet under the stage name and read back, in ``output_folder`` or,
    by default, the shared checkpoint folder. Its scratch tables are released before the next stage starts.

    ``progress.json`` in that folder records the completed stages and their row counts. With ``resume``,
    completed stages are skipped; the input and settings must be unchanged since the previous run.
    """
    folder = output_folder or scratch_path(spark)
    progress_path = f"{folder}/{PROGRESS_FILE}"
    progress = (read_state_file(spark, progress_path) if resume else {}) or {
        "input": sf_dir,
        "rows": {},
    }
    if progress["input"] != sf_dir:
        raise ValueError(
            f"{folder} holds a run on {progress['input']}, which cannot be resumed on {sf_dir}"
        )
    write_state_file(spark, progress_path, progress)

    completed = list(progress["rows"])
    docs = (
        spark.read.parquet(f"{folder}/{completed[-1]}")
        if completed
        else recipe.table(spark, sf_dir, "documents")
    )
    for name, apply_stage in STAGES[len(completed) :]:
        with scratch_scope(spark):
            docs = write_table(apply_stage(spark, docs, sf_dir), folder, name)
        progress["rows"][name] = docs.count()
        write_state_file(spark, progress_path, progress)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that receives each stage's table")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an interrupted run has finished",
    )
    options = parser.parse_args()
    run(
        build_session("corpus-pipeline"),
        options.data,
        options.output,
        resume=options.resume,
    )
