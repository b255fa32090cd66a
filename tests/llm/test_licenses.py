"""Test license detection on a small file tree, and check cosine similarity against a pure Python reference.

The copyright holders and custom license terms are fictional.
"""

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.llm import licenses
from tillhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    TEMPLATES,
    SHORT_TEXTS,
)
from tillhouse.llm.licenses import scan_licenses
from tillhouse.sources.scratch import materialize

CODE = "\nimport os\n\ndef main():\n    return os.getcwd()\n"


def make_files_df(spark, rows):
    columns = list(zip(*rows)) or [(), ()]
    return spark.createDataFrame(
        pa.table(
            [pa.array(values, pa.string()) for values in columns], ["path", "text"]
        )
    )


def format_license_header(text: str) -> str:
    return "# Copyright 2020 Example Ltd. All rights reserved.\n#\n" + textwrap.indent(
        textwrap.fill(text, 60), "# "
    )


@pytest.mark.parametrize("threshold", [10 << 20, -1])
def test_resolves_license_from_notice_or_nearest_license_file(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    cases = {
        "a/LICENSE": (
            f"Copyright (c) Example Ltd\n{SHORT_TEXTS['MIT']}",
            "MIT",
            "license_file",
            "MIT",
        ),
        "a/main.py": (CODE, "MIT", "inherited", "MIT"),
        "a/license.py": (CODE, "MIT", "inherited", "MIT"),
        "a/x/y/z/deep.py": (
            "Mit der Zeit. The mit. Of the.",
            "MIT",
            "inherited",
            "MIT",
        ),
        "a/x/own.py": (
            format_license_header(SHORT_TEXTS["Apache-2.0"]) + CODE,
            "Apache-2.0",
            "notice",
            "MIT",
        ),
        "a/x/old.c": (
            format_license_header(SHORT_TEXTS["GPL-2.0"]) + CODE,
            "GPL-2.0",
            "notice",
            "MIT",
        ),
        "a/lib/Copying.txt": (
            SHORT_TEXTS["BSD-2-Clause"],
            "BSD-2-Clause",
            "license_file",
            "BSD-2-Clause",
        ),
        "a/lib//sub/f.c": (None, "BSD-2-Clause", "inherited", "BSD-2-Clause"),
        "a/library/f.c": ("", "MIT", "inherited", "MIT"),
        "a/secret/LICENCE.md": (
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "NOASSERTION",
        ),
        "a/secret/f.c": (CODE, "NOASSERTION", "inherited", "NOASSERTION"),
        "b/post.txt": (
            "We walked far. Licensed under CC BY-NC 4.0. Then it rained.",
            "CC-BY-NC-4.0",
            "notice",
            None,
        ),
        "b/tag.rs": (
            f"// SPDX-License-Identifier: MPL-2.0{CODE}",
            "MPL-2.0",
            "notice",
            None,
        ),
        "b/closed.txt": (
            format_license_header("") + CODE,
            ALL_RIGHTS_RESERVED,
            "notice",
            None,
        ),
        "top.txt": (CODE, None, None, None),
    }
    scanned_df = scan_licenses(
        make_files_df(spark, [(path, text) for path, (text, *_) in cases.items()])
    )
    actual = collect_sorted_rows(
        scanned_df, "path", "license", "basis", "directory_license"
    )
    assert actual == sorted((path, *expected) for path, (_, *expected) in cases.items())


def test_each_template_matches_its_own_license(spark):
    scanned_df = scan_licenses(
        make_files_df(
            spark, [(f"{i:03}", text) for i, (_, text) in enumerate(TEMPLATES)]
        )
    )
    actual = collect_sorted_rows(scanned_df, "path", "license", "similarity")
    assert [row[1:] for row in actual] == [(name, 1) for name, _ in TEMPLATES]


def test_detects_full_license_texts_and_embedded_notices(spark):
    names = (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    )
    cases = [(name, FULL_TEXTS[name]) for name in names]
    for name in names:
        terms = FULL_TEXTS[name].partition("END OF TERMS AND CONDITIONS")[0]
        cases.append((name, f"Copyright 2020 Example Ltd\n{textwrap.fill(terms, 50)}"))
    # The contributor list and the retitled license are synthetic test data.
    contributors = "\n".join(f"Helper {i}" for i in range(1000, 1300))
    cases.append(("MIT", f"{contributors}\n{SHORT_TEXTS['MIT']}"))
    cases.append(
        (
            "AGPL-3.0",
            FULL_TEXTS["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1),
        )
    )
    rows = [(f"{i:02}/COPYING", text) for i, (_, text) in enumerate(cases)]
    rows += [(f"{i:02}/src/main.py", CODE) for i in range(len(cases))]
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, rows)), "path", "license"
    )
    assert actual == sorted(
        (path, name) for (path, _), (name, _) in zip(rows, cases * 2)
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    templates = [
        ("one", "use it as you like like"),
        ("two", "use it not at all"),
        ("two", "never use"),
    ]
    notice = "You like it? Use it as you wish"

    def compute_tfidf(text: str) -> dict[str, float]:
        counts = Counter(re.findall("[a-z]+", text.lower()))
        doc_freq = {
            term: len(
                {name for name, template in templates if term in template.split()}
            )
            for term in counts
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(notice).get(term, 0)
        for term, weight in compute_tfidf(templates[0][1]).items()
    )
    scanned_df = scan_licenses(
        make_files_df(spark, [("LICENSE", notice), ("x/y", "")]),
        templates,
        min_similarity=0.5,
    )
    assert (
        collect_sorted_rows(scanned_df, "license", "similarity", "declared_in")
        == [("one", pytest.approx(cosine), "LICENSE")] * 2
    )


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    rows = [
        ("long", make_edge_case_rows()[3][1] + "\nReleased under the MIT License."),
        *[("twice", "ISC License")] * 2,
        ("twice", None),
        (None, "ISC License"),
        (None, None),
        ("LICENSE-B", SHORT_TEXTS["MIT"]),
        *[("LICENSE-A", SHORT_TEXTS["GPL-3.0"])] * 2,
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(make_files_df(spark, rows)).withColumnRenamed(
            "Score", "License"
        )
    )
    expected_with_path = [("LICENSE-A", "GPL-3.0")] * 2 + [
        ("LICENSE-B", "MIT"),
        ("long", "MIT"),
        ("twice", "GPL-3.0"),
    ]
    assert collect_sorted_rows(scanned_df, "path", "license") == [
        (None, None),
        (None, "ISC"),
        *expected_with_path,
        *[("twice", "ISC")] * 2,
    ]
    assert_clashing_columns_kept(scanned_df, "Score")
    assert not re.search(
        "Python|Pandas|MapInArrow|CartesianProduct|NestedLoop",
        "".join([*plans, get_query_plan(scanned_df)]),
    )


def test_handles_empty_tables(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
