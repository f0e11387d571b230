"""Test that each CSV part file is either read in full or reported as invalid. The malformed files are synthetic."""

from __future__ import annotations

import pytest

from lurescope.sources.csv_files import read_folder
from tests.helpers import command, records

# Pairs of (part file content, expected error substring or None if valid).
PART_CASES = [
    ('id,text\n0,"never closed\n', "the quote is never closed"),
    ("id,text\n1,a\n2,b\n", None),
    ("3,c\n4,d\n", "does not begin with a header"),
    ('id,text\n5,"closed" early\n', "Broken quoting in record 2"),
    ("id,text,price\n6,e,1,2\n", "more than 3 fields"),
    ("id\n7\n", 'has no column "text"'),
    ("text,id\n", None),
    ('lang,Text,ID\ntr,"f\ng",8\n', None),
]


def write_input_files(tmp_path, *contents):
    (tmp_path / "in").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / "in" / f"part{index}.csv").write_text(content)
    return str(tmp_path / "in")


def test_skips_bad_parts_and_lists_all_parts_in_manifest(spark, tmp_path):
    input_dir = write_input_files(tmp_path, *(content for content, _ in PART_CASES))
    summary = command(
        spark, "score-csv", input_dir, tmp_path, tmp_path / "none", "--max-bad-parts", 5
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores").select(
        "source_row", "test_id", "text"
    )
    assert (
        sorted(scores_df.collect()) == [(1, "1", "a"), (2, "2", "b"), (3, "8", "f\ng")]
        and summary["rows_read"] == 3
    )

    manifest = records(spark.read.parquet(f"{tmp_path}/parts").orderBy("file"))
    for entry, (_, expected_error) in zip(manifest, PART_CASES, strict=True):
        assert (
            (expected_error in entry["fault"] and entry["rows"] == 0)
            if expected_error
            else entry["fault"] is None
        )
    assert [
        (entry["rows"], entry["first_row"], entry["column_names"])
        for entry in manifest
        if not entry["fault"]
    ] == [
        (2, 1, ["id", "text"]),
        (0, None, ["text", "id"]),
        (1, 3, ["lang", "text", "id"]),
    ]


def test_bad_parts_add_no_columns_and_raise_when_over_limit(spark, tmp_path):
    source = read_folder(
        spark, write_input_files(tmp_path, *(content for content, _ in PART_CASES))
    ).requiring(2)
    assert source.column_names == ["id", "text", "lang"]
    with pytest.raises(
        ValueError,
        match="5 bad parts. The first: Broken quoting in record 2 of .*part0.csv",
    ):
        source.sheet(max_bad_parts=4)


def test_header_once_raises_when_header_part_is_malformed(spark, tmp_path):
    with pytest.raises(ValueError, match="never closed"):
        read_folder(
            spark,
            write_input_files(tmp_path, 'id,text\n1,"open\n', "2,b\n3,c\n"),
            header_once=True,
        )
