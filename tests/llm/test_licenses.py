"""Tests that license detection ignores formatting but does not match modified wording."""

from __future__ import annotations

import random
import textwrap
import tomllib
from collections import Counter
from importlib import resources
from itertools import product
from pathlib import Path

import pytest

from lurescope.llm import licenses, queries, recipe
from lurescope.llm.licenses import (
    build_catalog,
    canonicalize_lines,
    read_catalog,
    scan_licenses,
    standard_catalog,
)
from tests.helpers import collect_by_key, physical_plan, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_prose,
    count_rows_by,
)

KNOWN_LICENSES = tomllib.loads(
    resources.files("lurescope.llm").joinpath("known_licenses.toml").read_text()
)["licenses"]
MIT = KNOWN_LICENSES["MIT"]["texts"][0]
BSD = KNOWN_LICENSES["BSD-3-Clause"]["texts"][0]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def canonicalize(text):
    return "".join(canonicalize_lines(text))


# The copyright holders are fictitious.
@pytest.mark.parametrize(
    "variant",
    [
        BSD.upper(),
        BSD.replace("\n", "\r\n").replace('"', "“"),
        BSD.replace("HOLDER OR", "OWNER OR").replace(
            " and the following", " & the following"
        ),
        BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", ""),
        textwrap.indent(
            f"Copyright (c) 2031 Nobody Inc.\nAll rights reserved.\n{BSD}", " * "
        ),
        f"© Nobody\nCopyright 2030-2031, Somebody Else\n{BSD}",
        *(
            textwrap.fill(BSD, width, break_long_words=False)
            for width in (1, 25, 72, 10_000)
        ),
    ],
    ids=lambda _: "",
)
def test_canonicalize_ignores_formatting(variant):
    assert canonicalize(variant) == canonicalize(BSD)


def test_canonicalize_strips_only_copyright_notices():
    # The copyright holders are fictitious.
    titles = ["", "Our Terms\n\n"]
    prefixes = ["Copyright", "Copyright (c)", "COPYRIGHT ©", "©", "(C)"]
    years = ["2031", "2029-2031", "2029, 2031"]
    holders = [
        "Nobody",
        "The Nobody Authors",
        "N. O. Body",
        "Nobody, Inc. and others",
        "Nobody <no@body.example>",
    ]
    suffixes = [
        ". ",
        "\n",
        ".\n\n",
        ". All rights reserved. ",
        "\nAll Rights Reserved.\n",
    ]
    bodies = [
        "Share it freely.",
        "Commercial use is forbidden.\nKeep this copyright notice.",
    ]
    for title, prefix, year, holder, suffix, body in product(
        titles, prefixes, years, holders, suffixes, bodies
    ):
        text = f"{title}{prefix} {year} {holder}{suffix}{body}"
        assert canonicalize(text) == "".join(
            filter(str.isalnum, (title + body).lower())
        ), text


def test_canonicalize_handles_long_punctuation_runs_in_linear_time():
    assert canonicalize(". " * 300_000 + "\n#" * 300_000) == ""


def test_matches_full_texts_paragraphs_and_lines(spark):
    header = textwrap.indent(KNOWN_LICENSES["MPL-2.0"]["texts"][0], "# ")
    cases = [
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2031 Nobody\n\n{MIT}",
            "MIT",
            ["MIT"],
        ),
        (MIT.replace("sublicense", "sub-licence"), "MIT", ["MIT"]),
        (MIT.replace("free of charge", "for a fee"), None, []),
        (f"{MIT.strip()}\nThe Software shall not be used on Sundays.", None, []),
        (f"{MIT}\n\nimport os", None, ["MIT"]),
        ("A paragraph.\n\n" * 300 + f"{BSD}\n\nimport os", None, ["BSD-3-Clause"]),
        (f"Copyright (c) 2031 Nobody {' '.join(MIT.split())}", "MIT", ["MIT"]),
        (
            f"MIT License Copyright 2031 N. O. Body, Inc. and others. {' '.join(MIT.split())}",
            "MIT",
            ["MIT"],
        ),
        (f"Copyright The Nobody Authors\n{MIT}", "MIT", ["MIT"]),
        (
            textwrap.indent(
                f"MIT License\n\nCopyright Nobody\n\n{MIT}", "# ", lambda _: True
            ),
            "MIT",
            ["MIT"],
        ),
        ("Copyright 2031 Nobody. Licensed under the MIT License.", "MIT", ["MIT"]),
        (f"Copyright 2031 Nobody. Commercial use is forbidden.\n{MIT}", None, []),
        (
            f"Copyright 2031 Nobody Inc. Commercial use is forbidden.\n\n{MIT}",
            None,
            ["MIT"],
        ),
        (f"Copyright 2031 Nobody, for private use only\n{MIT}", None, []),
        (
            "Copyright (c) 2031 Nobody. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            [ALL_RIGHTS_RESERVED],
        ),
        (
            "# Copyright (c) 2031 Nobody. All rights reserved.\nimport os",
            None,
            [ALL_RIGHTS_RESERVED],
        ),
        (
            f"Copyright (c) 2031 Nobody. All rights reserved.\n\n{BSD}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            f"{header}\n{generate_prose(1, 20_000)}\n// SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MPL-2.0"],
        ),
        ("This is not released under the MIT License.", None, []),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        (
            "Licensed under the GNU General Public License, version 2.\n",
            "GPL-2.0-only",
            ["GPL-2.0-only"],
        ),
        ("Copyright 2031 Nobody", None, []),
    ]
    result_df = scan_licenses(
        make_corpus_df(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]),
        standard_catalog(),
    )
    assert (
        "BroadcastHashJoin" in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert [
        (row["license_id"], row["licenses"])
        for row in records(result_df.orderBy("doc_id"))
    ] == [case[1:] for case in cases]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_matches_long_licenses_by_digest(spark):
    ids = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    cases = []
    for filename, license_id in ids.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        # The copyright holder is fictitious.
        with_notice = "Copyright 2031 Nobody\n" + text.replace(
            "[yyyy] [name of copyright owner]", "2031 Nobody"
        )
        reformatted = textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "# ")
        cases += [
            (variant, license_id)
            for variant in (
                text,
                with_notice,
                reformatted,
                text.partition("END OF TERMS")[0],
            )
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    result_df = scan_licenses(
        make_corpus_df(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]),
        standard_catalog(),
    )
    assert count_rows_by(result_df, "doc_id", "license_id") == Counter(
        enumerate(license_id for _, license_id in cases)
    )


def test_join_matches_brute_force_over_lines_and_paragraph_spans(
    spark, without_broadcast, monkeypatch
):
    def normalize(*parts):
        return "".join(filter(str.isalnum, "".join(parts).lower()))

    monkeypatch.setattr(licenses, "_BROADCAST_WORDINGS", 3)
    rng = random.Random(5)
    paragraphs = [generate_prose(i, 3 + 2 * i) for i in range(6)]
    license_texts = {
        f"Ours-{i}": " ".join(paragraphs[i : i + 1 + i % 3]) for i in range(5)
    }
    id_by_text = {normalize(text): name for name, text in license_texts.items()}
    rows = []
    expected = []
    for doc_id in range(150):
        starts = rng.choices(range(6), k=rng.randint(1, 3))
        sampled = [
            part
            for start in starts
            for part in paragraphs[start : start + rng.randint(1, 3)]
        ]
        parts = [
            textwrap.indent(textwrap.fill(part.title(), rng.choice([30, 300])), "# ")
            for part in sampled
        ]
        rows.append((doc_id, "\n#\n".join(parts)))
        spans = {
            normalize(*parts[start:stop])
            for stop in range(len(parts) + 1)
            for start in range(stop)
        }
        candidates = spans | set(map(normalize, rows[-1][1].splitlines()))
        expected.append(
            (
                id_by_text.get(normalize(*parts)),
                sorted(id_by_text[text] for text in candidates & id_by_text.keys()),
            )
        )
    rows_by_id = collect_by_key(
        scan_licenses(
            make_corpus_df(spark, rows), build_catalog(license_texts.items())
        ),
        "doc_id",
    )
    assert [
        (rows_by_id[doc_id]["license_id"], rows_by_id[doc_id]["licenses"])
        for doc_id, _ in rows
    ] == expected


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_rows_match_no_license(spark, tiny_batches, rows):
    results = records(scan_licenses(make_corpus_df(spark, rows), standard_catalog()))
    assert Counter(row["doc_id"] for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        (row["license_id"], row["licenses"], len(row["canonical_sha256"]))
        == (None, [], 64)
        for row in results
    )


def test_supports_custom_catalog(spark, tmp_path):
    documents = make_corpus_df(spark, [(1, "SHARE it,\nwhilst you can!"), (2, "")])
    assert count_rows_by(
        scan_licenses(documents, read_catalog(str(tmp_path))), "license_id"
    ) == {(None,): 2}
    # A fictitious license, registered under two IDs.
    for name, text in {
        "Ours-1": "Share it while you can.",
        "Ours-2": "Share it while you can",
        "Blank": "",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    assert count_rows_by(
        scan_licenses(documents, read_catalog(str(tmp_path))), "license_id"
    ) == {("Ours-1",): 1, (None,): 1}


def test_query_finds_all_license_notices(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    markers = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public": "GPL-3.0-only",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    rows_by_id = collect_by_key(queries.license_findings(spark, data_dir), "doc_id")
    assert any(row["licenses"] for row in rows_by_id.values())
    for row in records(recipe.table(spark, data_dir, "documents")):
        assert rows_by_id[row["doc_id"]]["licenses"] == [
            name for marker, name in markers.items() if marker in row["text"]
        ]
