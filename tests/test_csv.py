"""Tests for parsing CSV uploads and files with one or more input splits. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from lurescope.operators import uploads
from lurescope.operators.batch import BatchOptions, Sheet, extract_sheet_texts
from lurescope.sources.csv_files import read_sheet
from lurescope.sources.sinks import write_csv
from lurescope.sources.tables import UPLOADS_SCHEMA
from tests.helpers import make_df, collect_by_key, records, settings


@pytest.fixture(params=["128m", "700"], ids=["one block", "many blocks"])
def block_size(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def generate_edge_case_rows(num_rows, num_columns, seed):
    rng = random.Random(seed)
    tokens = [
        '""',
        '",',
        ',"',
        "\n\n",
        "\r\n",
        '\\"',
        "null",
        "007",
        "çay",
        *'",;|\t\n\r\\ #\x00🔥',
    ]
    return [
        [
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 12])))
            for _ in range(num_columns)
        ]
        for _ in range(num_rows)
    ]


def format_csv(rows, separator=",", line_end="\r\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=separator, lineterminator=line_end, quoting=quoting
    ).writerows(rows)
    return buffer.getvalue()


def collect_sheet_cells(sheet):
    rows = collect_by_key(sheet.records, "source_row")
    padded = (
        rows[row_number]["cells"] + [""] * len(sheet.column_names)
        for row_number in range(1, len(rows) + 1)
    )
    return [
        [cell or "" for cell in cells[: len(sheet.column_names)]] for cells in padded
    ]


def read(spark, tmp_path, content, **options):
    path = tmp_path / f"input{len(list(tmp_path.iterdir()))}.csv"
    path.write_bytes(content.encode())
    return read_sheet(spark, str(path), **options)


@pytest.mark.parametrize(
    ("separator", "line_end", "quoting"),
    [(",", "\n", csv.QUOTE_MINIMAL), ("|", "\r\n", csv.QUOTE_ALL)],
)
def test_preserves_all_cell_values(
    spark, tmp_path, block_size, separator, line_end, quoting
):
    header = ["a.b", "", "a.b"]
    rows = [*generate_edge_case_rows(300, 3, seed=1), ["many\n" * 500, "x", "lines"]]
    content = "\ufeff" + format_csv([header, *rows], separator, line_end, quoting)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        sheet = read(spark, tmp_path, content, separator="auto")
    assert sheet.column_names == header
    assert collect_sheet_cells(sheet) == rows


def test_part_files_round_trip_in_order(spark, tmp_path, block_size, without_broadcast):
    rows = generate_edge_case_rows(300, 2, seed=2)
    df = make_df(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        "line int, left string, right string",
    )
    path = write_csv(df.orderBy("line").drop("line"), str(tmp_path), "parts")
    assert len(list(tmp_path.glob("parts/*.csv"))) > 1
    assert collect_sheet_cells(read_sheet(spark, path)) == rows


def write_and_read_parts(spark, tmp_path, *contents, **options):
    for index, content in enumerate(contents):
        (tmp_path / f"part{index}.csv").write_bytes(content.encode())
    return read_sheet(spark, str(tmp_path), **options)


def test_aligns_part_file_columns_by_header(spark, tmp_path, block_size):
    sheet = write_and_read_parts(
        spark,
        tmp_path,
        "id,text\n1,a\n",
        "text,id\n" + '"b\nb",2\n' * 200 + "short\n",
        "",
        "\ufeff Text ,ID,lang\nc,3,tr\n",
        "lang,text\n",
        "\nlanguage,message,test_id\nde,d,4\n",
        "text\ne\n",
    )
    assert sheet.column_names == ["id", "text", "lang"]
    assert collect_sheet_cells(sheet) == [
        ["1", "a", ""],
        *[["2", "b\nb", ""]] * 200,
        ["", "short", ""],
        ["3", "c", "tr"],
        ["4", "d", "de"],
        ["", "e", ""],
    ]
    assert (
        collect_by_key(extract_sheet_texts(sheet), "source_row")[204]["language"]
        == "de"
    )


def test_duplicate_and_similar_column_names_are_not_merged(spark, tmp_path):
    parts = (
        "note,note,text,Text,本文,題\n1,2,3,4,5,6\n",
        "題,Text,note,本文,text,note\n6,4,1,5,3,2\n",
    )
    assert (
        collect_sheet_cells(write_and_read_parts(spark, tmp_path, *parts))
        == [list("123456")] * 2
    )


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ("2,b\n3,c\n", "part1.csv does not begin with a header"),
        ("2,text\n3,c\n", "part1.csv does not begin with a header"),
        ("id;text\n2;b\n", "part1.csv does not begin with a header"),
        ("price,stock\n2,3\n", "part1.csv does not begin with a header"),
        ("text\n2,b\n", "part1.csv has more than 1 fields"),
        ("id\n2\n", 'part1.csv has no column "text"'),
    ],
)
def test_rejects_part_file_with_incompatible_schema(spark, tmp_path, second, complaint):
    with pytest.raises(ValueError, match=complaint):
        extract_sheet_texts(
            write_and_read_parts(spark, tmp_path, "id,text\n1,a\n", second)
        )


def test_header_once_accepts_headerless_parts_and_rejects_conflicting_headers(
    spark, tmp_path
):
    parts = ["id,text\n1,a\n", "2,b\n3,c\n", "id,text\n4,d\n", "5,text\n"]
    assert collect_sheet_cells(
        write_and_read_parts(spark, tmp_path, *parts, header_once=True)
    ) == [["1", "a"], ["2", "b"], ["3", "c"], ["4", "d"], ["5", "text"]]
    with pytest.raises(ValueError, match="part4.csv has a header of its own"):
        write_and_read_parts(
            spark, tmp_path, *parts, "text,id\nf,6\n", header_once=True
        )


def test_tolerates_irregular_rows_but_rejects_extra_fields(spark, tmp_path):
    content = 'id,text\n1,a 12" record\n\n   \n2\r\n,\n3,"end"'
    cells = collect_sheet_cells(read(spark, tmp_path, content))
    assert [[cell.strip() for cell in row] for row in cells] == [
        ["1", 'a 12" record'],
        ["2", ""],
        ["", ""],
        ["3", "end"],
    ]
    with pytest.raises(ValueError, match="more than 2 fields"):
        read(spark, tmp_path, "id,text\n1,unquoted, comma\n")


@pytest.mark.parametrize(
    "ends",
    [("\r", "\r", "\r"), ("\r\n", "\n", "\n"), ("\n", "\r\n", "\r\n")],
    ids=ascii,
)
def test_handles_cr_and_mixed_line_endings(spark, tmp_path, ends):
    sheet = read(spark, tmp_path, 'id,text{}1,"a\x00b"{}2,c{}'.format(*ends))
    assert sheet.column_names == ["id", "text"]
    assert [[cell.strip() for cell in row] for row in collect_sheet_cells(sheet)] == [
        ["1", "a\x00b"],
        ["2", "c"],
    ]


def test_rejects_text_after_closing_quote(spark, tmp_path):
    with pytest.raises(ValueError, match="Broken quoting in record 4"):
        read(spark, tmp_path, 'id,text\n1,a\n2,b\n3,"closed" early\n4,"d"\n')


def test_rejects_unterminated_quote(spark, tmp_path, block_size):
    with pytest.raises(ValueError, match="Broken quoting in record 2"):
        read(spark, tmp_path, 'id,text\n1,"never closed\n' + "2,b\n" * 1000)


def test_rejects_oversized_record_caused_by_stray_quote(spark, tmp_path):
    with pytest.raises(ValueError, match="Record 2 .* spans over 1000 bytes"):
        read(
            spark,
            tmp_path,
            'id,text\n1,"stray\n' + "2,b\n" * 1000 + '3,c"\n',
            max_record_bytes=1000,
        )


def parse_csv_strict(content, separator=","):
    reader = csv.reader(
        io.StringIO(content, newline=""), delimiter=separator, strict=True
    )
    return [row for row in reader if len(row) > 1 or "".join(row).strip()]


@pytest.mark.parametrize(
    "content",
    [
        'id,text\r\n1,"a\nb"\n2,c\n3,"d\r\ne"\r\n',
        "   \nid,text\r\n" + "1,a\n2,lone\r" * 500,
        "id,text\r" + '1,a\r2,"b\rc"\r' * 200 + '3,"d\ne"\r\n" \n"\r4,f',
    ],
    ids=["line ends that vary", "blank first line and lone CRs", "mostly CR"],
)
def test_parsing_is_independent_of_split_size(spark, tmp_path, block_size, content):
    sheet = read(spark, tmp_path, content)
    assert [sheet.column_names, *collect_sheet_cells(sheet)] == parse_csv_strict(
        content
    )


@pytest.mark.parametrize("separator", ", ^\\d🔥", ids=ascii)
def test_file_parsing_matches_strict_csv_parser(spark, tmp_path, separator):
    rng = random.Random(separator)
    tokens = [
        '"',
        '"',
        '""',
        separator,
        separator,
        "\n",
        "\r",
        "\r\n",
        " ",
        "\xa0",
        "a",
        "1",
        "\\",
    ]
    valid_csv, malformed_fragments = separator * 15 + "\n", []
    for _ in range(1500):
        fragment = "".join(rng.choices(tokens, k=rng.randrange(14))) + "\n"
        try:
            parse_csv_strict(fragment, separator)
            valid_csv += fragment
        except csv.Error:
            malformed_fragments.append(fragment)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        cells = collect_sheet_cells(
            read(spark, tmp_path, valid_csv, separator=separator, no_header=True)
        )
    assert cells == [
        (row + [""] * 16)[:16] for row in parse_csv_strict(valid_csv, separator)
    ]
    with pytest.raises(ValueError, match="Broken quoting"):
        read(spark, tmp_path, valid_csv + malformed_fragments[0], separator=separator)


def test_reads_gzip_and_rejects_invalid_separators(spark, tmp_path):
    (tmp_path / "two words.csv.gz").write_bytes(gzip.compress(b"id;text\r1;a\r"))
    assert collect_sheet_cells(read_sheet(spark, str(tmp_path), separator="auto")) == [
        ["1", "a"]
    ]
    for separator in ("", ";;", '"', "\n"):
        with pytest.raises(ValueError, match="separator must be"):
            read_sheet(spark, str(tmp_path), separator=separator)


def test_header_detection(spark, tmp_path):
    sentence = "this line is a text"
    assert collect_sheet_cells(read(spark, tmp_path, f"{sentence}\nsecond\n")) == [
        [sentence],
        ["second"],
    ]
    assert collect_sheet_cells(read(spark, tmp_path, "remark\nsecond\n")) == [
        ["second"]
    ]
    headerless = read(spark, tmp_path, "a;b\n", separator=";", no_header=True)
    assert (headerless.column_names, collect_sheet_cells(headerless)) == (
        ["0", "1"],
        [["a", "b"]],
    )
    assert records(extract_sheet_texts(read(spark, tmp_path, ""))) == []


def test_text_column_selection(spark):
    rows = [(20, " 007 ", " ", "second", " tr "), (10, None, " first ", None, "")]
    df = make_df(
        spark,
        rows,
        "line int, `Case ID` string, `note.a` string, reply string, `DİL` string",
    )
    sheet = Sheet.from_table(df, order_by="line")

    def collect_texts(**options):
        texts_df = extract_sheet_texts(
            sheet, BatchOptions(defaults={"language": "en"}, **options)
        )
        return sorted(
            map(
                tuple,
                texts_df.select(
                    "source_row", "source_column", "test_id", "text", "language"
                ).collect(),
            )
        )

    assert collect_texts() == [
        (1, "note.a", None, "first", "en"),
        (2, "reply", "007", "second", "en"),
    ]
    assert collect_texts(text_column="NOTE A") == [
        (1, "note.a", None, "first", "en"),
        (2, "note.a", "007", "", "tr"),
    ]
    with pytest.raises(ValueError, match="the file has: Case ID, note.a, reply, DİL"):
        collect_texts(text_column="story")
    with pytest.raises(ValueError, match="No such metadata: mood"):
        BatchOptions(defaults={"mood": "calm"})


def parse_upload_files(spark, files):
    defaults = {
        "file_name": "upload.csv",
        "sep": ",",
        "no_header": False,
        "all_cells": False,
    }
    return uploads.parse_uploads(
        make_df(
            spark,
            [
                defaults | {"file_id": file_id} | file
                for file_id, file in enumerate(files)
            ],
            UPLOADS_SCHEMA,
        )
    )


def test_upload_parsing_matches_strict_csv_parser(spark):
    rng = random.Random(4)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ";",
        "\t",
        "|",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\xa0",
        "a",
        "bc",
        "\\",
    ]
    files = [
        {
            "sep": rng.choice(",;\t|"),
            "no_header": True,
            "csv_text": "".join(rng.choices(tokens, k=rng.randrange(14))),
        }
        for _ in range(4000)
    ]
    files.append(
        {
            "sep": ";",
            "no_header": True,
            "csv_text": format_csv(
                [*generate_edge_case_rows(500, 4, seed=5), ['x"' * 100_000]], ";"
            ),
        }
    )
    parsed_df = parse_upload_files(spark, files)
    statuses = collect_by_key(parsed_df.select("file_id", "status"), "file_id")
    cells = {
        (row["file_id"], row["source_row"], row["column_no"]): row["cell"]
        for row in records(uploads.extract_upload_cells(parsed_df))
    }

    expected_cells = {}
    for file_id, file in enumerate(files):
        try:
            csv.field_size_limit(10**6)
            rows = parse_csv_strict(file["csv_text"], file["sep"])
            status = (
                "empty"
                if not rows
                else "too_many_fields" if max(map(len, rows)) > len(rows[0]) else "ok"
            )
        except csv.Error:
            status = "bad_quoting"
        assert statuses[file_id]["status"] == status, file
        for row_number, row in enumerate(rows if status == "ok" else [], start=1):
            expected_cells |= {
                (file_id, row_number, column + 1): "".join(row[column : column + 1])
                for column in range(len(rows[0]))
            }
    assert cells == expected_cells


def test_upload_layout_detection_and_rejections(spark):
    files = [
        {"csv_text": "\ufeffNote;note;ID\na;b;c", "sep": "auto", "text_column": "note"},
        {"csv_text": "a|b,c\n1,2", "sep": "auto"},
        {"csv_text": "title,body\n1,2", "text_column": "story"},
        {"csv_text": "four words right here"},
        {"csv_text": "four words right here\nmore"},
        {"csv_text": None},
        {"csv_text": '"a"b'},
    ]
    parsed_df = parse_upload_files(spark, files)
    uploads_by_id = collect_by_key(parsed_df, "file_id")
    assert [uploads_by_id[0][name] for name in ("separator", "text_col", "id_col")] == [
        ";",
        2,
        3,
    ]
    assert (uploads_by_id[1]["separator"], uploads_by_id[1]["read_mode"]) == (
        ",",
        "all_cells",
    )
    assert [
        (uploads_by_id[file_id]["has_header"], uploads_by_id[file_id]["rows_read"])
        for file_id in (3, 4, 5)
    ] == [(True, 0), (False, 2), (None, None)]
    rejected = collect_by_key(uploads.rejections(parsed_df), "file_id")
    assert {file_id: row["status"] for file_id, row in rejected.items()} == {
        2: "missing_column",
        5: "empty",
        6: "bad_quoting",
    }
    assert rejected[2]["reason"] == 'No column "story"; the file has: title, body'
