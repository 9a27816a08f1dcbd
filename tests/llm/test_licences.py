import random
import textwrap
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, size

from tests.llm.texts import documents, random_text
from tests.support import bag, create_df, run_sql
from tillbook.llm.licence_texts import APACHE_HEADER, MIT, LICENCE_TEXTS
from tillbook.llm.licences import build_licence_catalog, scan_licences
from tillbook.llm.queries import document_licences

# The copyright holders are fictional.
BSD_VARIANT = "Copyright (c) 2011-2020, Example Works\nAll rights reserved.\n" + (
    LICENCE_TEXTS["BSD-3-Clause"]
    .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    .replace("1. ", " * ")
    .replace("2. ", "(ii) ")
    .replace("source and binary", "source & binary")
)
COMMENTED_APACHE_HEADER = "\n".join(
    f"# {line}" for line in APACHE_HEADER.replace("http:", "https:").splitlines()
)

CASES = [
    (None, (), False),
    ("", (), False),
    ("?!", (), False),
    (MIT, ("MIT",), True),
    (f"The MIT Licence\r\n\r\n© Jo Example\r\n{MIT.upper()}", ("MIT",), True),
    (MIT.replace("sublicense", "sub-licence").replace('"', "“"), ("MIT",), True),
    (MIT.replace("is hereby", "is not hereby"), (), False),
    (MIT.replace("conditions:", "conditions: For Good, not Evil."), (), False),
    (BSD_VARIANT, ("BSD-3-Clause",), True),
    (LICENCE_TEXTS["BSD-2-Clause"], ("BSD-2-Clause",), True),
    (
        f"# Copyright 2020 Example Works\n{COMMENTED_APACHE_HEADER}",
        ("Apache-2.0",),
        True,
    ),
    (f"int x;\n{LICENCE_TEXTS['MPL-2.0']}\nint y;", ("MPL-2.0",), False),
    (
        f"{random_text(40_000, 'long')}\nLicenced under CC BY-NC 4.0",
        ("CC-BY-NC-4.0",),
        False,
    ),
    (f"{MIT}import os", ("MIT",), False),
    (f"#!/bin/sh\n{COMMENTED_APACHE_HEADER}\necho ready", ("Apache-2.0",), False),
    ("Copyright 2020 X. Licensed under the MIT License.", ("MIT",), True),
    ("Not released under the MIT License.", (), False),
    (
        "// SPDX-License-Identifier: MIT\nReleased under GPLv3.\nx",
        ("GPL-3.0-only", "MIT"),
        False,
    ),
]


def collect_licence_matches(result_df):
    return bag(
        (row.doc_id, tuple(row.licences), row.is_licence_text)
        for row in result_df.collect()
    )


@pytest.mark.parametrize(("session", "limit"), [("spark", 100_000), ("harsh_spark", 0)])
def test_matches_formatting_variants_but_not_modified_terms(request, session, limit):
    cases = [*enumerate(CASES), (3, CASES[3]), (None, CASES[3]), (None, CASES[6])]
    docs = documents(
        request.getfixturevalue(session), [(doc_id, case[0]) for doc_id, case in cases]
    )
    conflicting_df = docs.withColumns({"licences": lit(1), "digest": lit(2)})
    result_df = scan_licences(conflicting_df, max_broadcast_digests=limit)
    assert collect_licence_matches(result_df) == bag(
        (doc_id, *case[1:]) for doc_id, case in cases
    )


def test_custom_catalog_with_duplicate_blank_and_null_entries(spark):
    rows = [("B", "Do as you like."), ("A", "DO AS YOU LIKE")]
    rows += [("C", "..."), (None, "x"), ("D", None)]
    catalog = build_licence_catalog(
        create_df(spark, "licence string, text string", rows)
    )
    docs = documents(spark, [(1, "do as\nyou like!"), (2, "x\n\n"), (3, MIT)])
    expected = [(1, ("A", "B"), True), (2, (), False), (3, (), False)]
    assert collect_licence_matches(scan_licences(docs, catalog)) == bag(expected)


def test_empty_table(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_job_finds_every_notice_line(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    notice_prefixes = (
        "Licensed under|Released under|This work is licensed|All rights reserved"
    )
    has_notice = rf"regexp_matches(text, '(?m)^({notice_prefixes}).{{0,60}}\.$')"
    _, expected = run_sql(data_dir, f"SELECT doc_id FROM documents WHERE {has_notice}")
    licensed_df = document_licences(spark, data_dir).filter(size("licences") > 0)
    assert expected and bag(licensed_df.select("doc_id")) == bag(expected)


def test_matches_full_licence_texts_and_ignores_embedded_sample_notices(spark):
    licence_dir = Path("/usr/share/common-licenses")
    spdx_ids = {name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")}
    spdx_ids |= {name: f"{name}.0-only" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    if not all((licence_dir / name).exists() for name in spdx_ids):
        pytest.skip("this system has no folder of common licences")
    cases = []
    for name, licence in spdx_ids.items():
        text = (licence_dir / name).read_text()
        commented = textwrap.indent(text.replace("icense", "icence"), " * ")
        cases += [
            (text, (licence,), True),
            (f"/*\n{commented}*/\nint x;", (licence,), False),
        ]
    terms = (licence_dir / "Apache-2.0").read_text().partition("APPENDIX")[0]
    rewrapped = "\n\n".join(
        textwrap.fill(paragraph, 51) for paragraph in terms.split("\n\n")
    )
    cases.append((rewrapped, ("Apache-2.0",), True))
    result_df = scan_licences(documents(spark, enumerate(case[0] for case in cases)))
    assert collect_licence_matches(result_df) == bag(
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    )


def test_scan_matches_brute_force_over_all_line_ranges(spark):
    def normalize(lines):
        alphanumeric = "".join(
            filter(str.isalnum, "".join(lines).replace("&", "and"))
        ).lower()
        return alphanumeric.replace("licence", "license")

    rng = random.Random(9)
    fragments = [
        "Use it,",
        "USE  IT",
        "& share",
        "and share!",
        "",
        "under licence",
        "Under License",
    ]
    fragments += ["# né", "with a sentence that is longer than any opening"]
    templates = [(f"L{n}", rng.choices(fragments, k=1 + n % 4)) for n in range(25)]
    texts = [rng.choices(fragments, k=n % 12) for n in range(200)]
    expected = []
    for doc_id, lines in enumerate(texts):
        matches = {
            (len(normalize(lines[:a])), len(normalize(lines[:b])), name)
            for a, b in combinations(range(len(lines) + 1), 2)
            for name, template in templates
            if normalize(lines[a:b]) == normalize(template) != ""
        }
        spans = {match[:2] for match in matches}
        outermost = {
            n
            for a, b, n in matches
            if not any(c <= a and b <= d for c, d in spans - {(a, b)})
        }
        expected.append(
            (doc_id, tuple(sorted(outermost)), (0, len(normalize(lines))) in spans)
        )
    rows = [(name, " ".join(template)) for name, template in templates]
    catalog = build_licence_catalog(
        create_df(spark, "licence string, text string", rows)
    )
    docs = documents(spark, enumerate(map("\n".join, texts)))
    assert collect_licence_matches(scan_licences(docs, catalog)) == bag(expected)
