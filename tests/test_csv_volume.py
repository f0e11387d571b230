"""Test that the CSV reader materializes each record once and writes only the data the caller needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lurescope.sources.csv_files import read_sheet
from tests.volumes import recorded_writes

CSV_CONTENT = 'id,text\n1,"a, b"\n2,harbour\n3,"two\nlines"\n'


def count_written_occurrences(word, spark, writes):
    return sum(
        str(spark.read.parquet(write.path).collect()).count(word) for write in writes
    )


def test_single_line_record_is_written_once(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(CSV_CONTENT)
    with recorded_writes() as writes:
        read_sheet(spark, str(tmp_path))
    assert count_written_occurrences("harbour", spark, writes) == 1


def test_condense_is_applied_before_writing(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(CSV_CONTENT)
    with recorded_writes() as writes:
        sheet = read_sheet(
            spark,
            str(tmp_path),
            condense=lambda cells: F.array(cells[0], F.right(cells[1], F.lit(4))),
        )
    assert count_written_occurrences("harbour", spark, writes) == 0
    assert sorted(sheet.records.collect()) == [
        (1, ["1", "a, b"]),
        (2, ["2", "bour"]),
        (3, ["3", "ines"]),
    ]
