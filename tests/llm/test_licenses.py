"""Tests for licence detection, using reformatted and modified licence texts."""

import hashlib
import re
import textwrap
from importlib.resources import files

import pytest
import regex

from lakeweir.llm import licenses, queries
from lakeweir.llm.licenses import common_licenses, scan_licenses
from tests.llm.corpus import make_edge_case_documents, make_documents_df
from tests.support import read_rows, collect_tuples

LICENSE_TEXTS = {
    file.name[:-4]: file.read_text("utf-8")
    for file in (files("lakeweir.llm") / "license_texts").iterdir()
}


def test_license_matching_ignores_formatting_but_rejects_changed_wording(spark):
    mit_body = LICENSE_TEXTS["MIT"].partition("\n\n")[2]
    british_variant = mit_body.replace("sublicense", "sub-licence").replace(
        "COPYRIGHT HOLDERS", "Copyright\r\nOwners"
    )
    cases = [
        *((text, license_id) for license_id, text in LICENSE_TEXTS.items()),
        (
            "MIT License\n\nCopyright © 2020 Ana Exemplo\nCopyright 2021 B\nAll rights reserved.\n"
            + mit_body,
            "MIT",
        ),
        (
            textwrap.indent(
                "(c) 1999 Someone\n" + textwrap.fill(mit_body.upper(), 21), " * "
            ),
            "MIT",
        ),
        (british_variant.replace('"', "”").replace(" and ", " & "), "MIT"),
        (re.sub(r"(?m)^\d\.", " -", LICENSE_TEXTS["BSD-3-Clause"]), "BSD-3-Clause"),
        (
            LICENSE_TEXTS["Apache-2.0"]
            .replace("http:", "https:")
            .replace("License", "Licence")
            .partition("APPENDIX")[0],
            "Apache-2.0",
        ),
        (mit_body.replace("free of charge", "for a fee"), None),
        (mit_body + "The Software shall be used for good.", None),
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = dict(
        collect_tuples(
            scan_licenses(documents_df, common_licenses(spark)), "doc_id", "license_id"
        )
    )
    assert actual == {
        doc_id: license_id for doc_id, (_, license_id) in enumerate(cases)
    }


@pytest.mark.parametrize("broadcast_digests", [licenses.BROADCAST_DIGESTS, 0])
def test_handles_edge_case_rows_and_duplicate_catalogue_digests(
    spark, cluster_like, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(licenses, "BROADCAST_DIGESTS", broadcast_digests)
    catalogue_rows = [
        ("B", "One!"),
        ("A", "one"),
        (None, "one"),
        ("empty", "..."),
        ("null", None),
        (None, "two"),
    ]
    catalogue_df = spark.createDataFrame(
        catalogue_rows, "license_id string, text string"
    )
    rows = [*make_edge_case_documents(), (11, "two"), (12, "two\n * ONE *\none")]

    def build_expected_row(doc_id, text):
        normalised_text = " ".join(
            regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        )
        license_id = "A" if normalised_text == "one" else None
        return (
            doc_id,
            hashlib.sha256(normalised_text.encode()).hexdigest(),
            license_id,
            ["A"] * normalised_text.endswith("one"),
        )

    assert collect_tuples(
        scan_licenses(make_documents_df(spark, rows), catalogue_df)
    ) == sorted((build_expected_row(*row) for row in rows), key=repr)
    assert scan_licenses(make_documents_df(spark, []), catalogue_df.limit(0)).isEmpty()


def test_detects_license_notices_without_python_udfs(spark, data_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        row["doc_id"]: ",".join(
            license_id
            for license_id, notice in notices.items()
            if notice in row["text"].split("\n")
        )
        for row in read_rows(data_dir, "documents")
    }
    result_df = queries.document_licenses(spark, data_dir)
    assert dict(collect_tuples(result_df, "doc_id", "notices")) == expected and any(
        expected.values()
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
