import inspect
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pyspark
import pytest

from courseshelf.llm import queries
from courseshelf.llm.licence_texts import FULL_TEXTS, RESERVED, get_known_texts
from courseshelf.llm.licences import load_builtin_licences, read_licences, scan_licences
from tests.helpers import get_physical_plan
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

MIT, BSD, ISC = (FULL_TEXTS[name][1] for name in ("MIT", "BSD-2-Clause", "ISC"))
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def scan(spark, texts, known_licences=None):
    result = scan_licences(
        with_conflicting_columns(documents(spark, texts)),
        known_licences or load_builtin_licences(spark),
    )
    return [(row.licence, row.licences) for row in result.orderBy("doc_id").collect()]


def test_each_known_text_matches_its_own_licence(spark):
    assert scan(spark, [text for _, text in get_known_texts()]) == [
        (name, [name]) for name, _ in get_known_texts()
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence texts that Debian installs"
)
def test_identifies_long_licences_by_full_text(spark):
    names = "Apache-2.0 CC0-1.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only MPL-2.0".split()
    files = (
        SYSTEM_LICENCES / name.removesuffix(".0-only").removesuffix("-only")
        for name in names
    )
    cases = {file.read_text(): name for file, name in zip(files, names)}
    apache_text = next(iter(cases))
    cases |= {
        textwrap.indent(apache_text.upper(), "# "): "Apache-2.0",
        apache_text.partition("APPENDIX:")[0]: "Apache-2.0",
        apache_text.partition("END OF TERMS")[0]: "Apache-2.0",
        # This change to the licence terms is fictional and only used for testing.
        apache_text.replace("irrevocable", "revocable"): None,
    }
    assert [licence for licence, _ in scan(spark, cases)] == list(cases.values())


def test_matching_ignores_formatting_but_not_wording(spark):
    bsd_variant = BSD.replace("HOLDER", "OWNER").replace("1.", "(a)")
    # The copyright holders are fictional.
    cases = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2021 Ann Example\r\n\r\n{MIT.upper()}\r\n": "MIT",
        textwrap.indent(
            textwrap.fill(
                MIT.replace("sublicense", "sub-licence").replace('"', "”"), 31
            ),
            " * ",
        ): "MIT",
        f"© Example & Sons\nAll rights reserved.\n{bsd_variant}": "BSD-2-Clause",
        f"// Copyright 1999-2004 <name>\n{ISC.replace(' and this', ' & this')}": "ISC",
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT} The Software shall be used for good.": None,
        MIT[:-20]: None,
        "Not released under the MIT License.": None,
    }
    assert scan(spark, cases) == [
        (name, [name] if name else []) for name in cases.values()
    ]


def test_handles_embedded_licences_and_edge_case_rows(spark):
    embedded = f"{generate_text(1, 100_000)}\n\n{ISC}\n\n{generate_text(2, 9)}\nLICENSED under cc by-nc 4.0\n{generate_text(3, 9)}"
    texts = [
        (None, "Copyright 2020 X"),
        (1, embedded),
        (2, None),
        (3, ""),
        *[(4, "All rights reserved.")] * 2,
    ]
    no_match = None, []
    assert scan(spark, texts) == [
        no_match,
        (None, ["CC-BY-NC-4.0", "ISC"]),
        no_match,
        no_match,
        (RESERVED, [RESERVED]),
    ]
    assert scan(spark, []) == []
    assert scan(spark, [MIT], load_builtin_licences(spark).limit(0)) == [no_match]


def test_detects_licence_headers_in_source_files(spark):
    # The C source file and its author are fictional.
    c_source = """/* Copyright (C) 2001 Ann Example
     *
     * This program is free software; you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation; either version 2 of the License, or
     * (at your option) any later version.
     */
    int main() { return 0; }"""
    sources = [inspect.getsource(pyspark), c_source]
    assert scan(spark, sources) == [
        (None, ["Apache-2.0"]),
        (None, ["GPL-2.0-or-later"]),
    ]


def test_reads_licences_from_files(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Do as you\nplease.",
        "Own-1.0-or-later": "do as you please",
        "Blank": "",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    known_licences = read_licences(spark, str(tmp_path))
    assert scan(spark, ["DO AS YOU PLEASE!", ""], known_licences) == [
        ("Own-1.0", ["Own-1.0"]),
        (None, []),
    ]


def test_document_licences_query_detects_generated_notices_without_python_udfs(
    spark, sample_dir
):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            name
            for line, name in notices.items()
            if line in (row["text"] or "").split("\n")
        )
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    result = queries.document_licences(spark, sample_dir)
    assert dict(result.select("doc_id", "licences").collect()) == expected
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
