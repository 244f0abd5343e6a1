import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from flatledger.llm import queries
from flatledger.llm.license_texts import (
    CATEGORIES,
    FULL_TEXTS,
    HEADERS,
    NON_COMMERCIAL,
    RESERVED,
    iter_catalogue,
    read_long_license_digests,
)
from flatledger.llm.licenses import (
    SPELLINGS,
    load_known_licenses,
    compute_license_digests,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows

LICENSE_TEXT_SCHEMA = "license string, category string, text string"
COMMON_LICENSES = Path("/usr/share/common-licenses")
# Maps each long license file in COMMON_LICENSES to its license ID and category.
LONG_TEXTS = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "Artistic": ("Artistic-1.0-Perl", "copyleft"),
    "CC0-1.0": ("CC0-1.0", "public_domain"),
    "GFDL-1.2": ("GFDL-1.2-only", "copyleft"),
    "GFDL-1.3": ("GFDL-1.3-only", "copyleft"),
    "GPL-1": ("GPL-1.0-only", "copyleft"),
    "GPL-2": ("GPL-2.0-only", "copyleft"),
    "GPL-3": ("GPL-3.0-only", "copyleft"),
    "LGPL-2": ("LGPL-2.0-only", "copyleft"),
    "LGPL-2.1": ("LGPL-2.1-only", "copyleft"),
    "LGPL-3": ("LGPL-3.0-only", "copyleft"),
    "MPL-1.1": ("MPL-1.1", "copyleft"),
    "MPL-2.0": ("MPL-2.0", "copyleft"),
}
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": RESERVED,
}


def format_as_comment(text, width):
    return "\n".join(f" * {line}" for line in textwrap.wrap(text, width))


def expected_license_match(license_id):
    return license_id, [license_id]


def load_long_license_texts():
    """Yield the (license, category, text) rows used to generate ``long_licenses.csv``."""
    for file_name, entry in LONG_TEXTS.items():
        text = (COMMON_LICENSES / file_name).read_text()
        for variant in {
            text,
            "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]),
        }:
            yield *entry, variant


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictional.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    filler = " ".join(prose(0, 100_000))
    british_mit = (
        mit.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & ")
    )
    bulleted_bsd = bsd.replace("1.", "*").replace("2.", "*").replace("3.", "*")
    cases = [
        (
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2001 A. Nobody\r\n\r\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (f"© 1999 Example Ltd\n{british_mit}", "MIT", ["MIT"]),
        *(
            (format_as_comment(FULL_TEXTS["ISC"], width), "ISC", ["ISC"])
            for width in range(20, 40)
        ),
        (
            bulleted_bsd.replace("HOLDER OR", "OWNER OR"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            f"Copyright 2001 X\nAll rights reserved.\n\n{bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        ("This is not released under the MIT License.", None, []),
        (
            f"{format_as_comment(HEADERS['Apache-2.0'], 60)}\n *\nimport os",
            None,
            ["Apache-2.0"],
        ),
        (f"{filler}\nSPDX-License-Identifier: MPL-2.0\n{filler}", None, ["MPL-2.0"]),
        ("© 2020 Acme. Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        ("Copyright 2020 Acme Inc. All rights reserved.", RESERVED, [RESERVED]),
        (
            "(c) 2020 Acme Co. Ltd, not for commercial use",
            NON_COMMERCIAL,
            [NON_COMMERCIAL],
        ),
        (" ".join(f"Copyright (c) 2020 Acme {mit}".split()), "MIT", ["MIT"]),
        (" ".join(f"MIT License Copyright 2020 J. Doe. {mit}".split()), "MIT", ["MIT"]),
        (
            " ".join(bsd.replace("the copyright holder", "Acme").split()),
            *expected_license_match("BSD-3-Clause"),
        ),
        (
            f"© 2020 Acme. Commercial use is forbidden.\n{mit}",
            None,
            [NON_COMMERCIAL, "MIT"],
        ),
        (f"Copyright 2020 Acme. Ask us first.\n{mit}", None, ["MIT"]),
        (
            f"Copyright 2001 X\nAll rights reserved.\n\n{bsd}\n\nimport os",
            None,
            ["BSD-3-Clause"],
        ),
        (
            f"{FULL_TEXTS['0BSD']}\nx\n{FULL_TEXTS['ISC']}\nimport os",
            None,
            ["0BSD", "ISC"],
        ),
        (f"{bsd.replace('binary form must', 'binary form need')}\nimport os", None, []),
        *((notice, license_id, [license_id]) for notice, license_id in NOTICES.items()),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    docs = table(spark, ((doc_id, case[0]) for doc_id, case in enumerate(cases)))
    scanned = scan_licenses(docs, load_known_licenses(spark))
    actual = collect_sorted_tuples(scanned, "doc_id", "whole_license", "licenses")
    assert actual == sort_rows((doc_id, *case[1:]) for doc_id, case in enumerate(cases))


@pytest.mark.skipif(
    not COMMON_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_detects_standalone_and_embedded_system_licenses(spark):
    digests = compute_license_digests(
        table(spark, load_long_license_texts(), LICENSE_TEXT_SCHEMA)
    )
    assert (
        sorted([*map(str, row)] for row in digests.collect())
        == read_long_license_digests()
    )

    license_ids = {name: entry[0] for name, entry in LONG_TEXTS.items()} | {
        "BSD": "BSD-3-Clause"
    }
    texts = {
        license_ids[name]: (COMMON_LICENSES / name).read_text() for name in license_ids
    }
    rows = [
        *texts.items(),
        *(
            (f"in {license_id}", f"Notes\n{texts[license_id]}\nimport os")
            for license_id in texts
        ),
    ]
    scanned = scan_licenses(
        table(spark, rows, "doc_id string, text string"), load_known_licenses(spark)
    )
    actual = {
        doc_id: values
        for doc_id, *values in collect_sorted_tuples(
            scanned, "doc_id", "whole_license", "licenses"
        )
    }
    for license_id in texts:
        whole_license, embedded_licenses = actual[f"in {license_id}"]
        assert actual[license_id] == [license_id, [license_id]]
        assert (
            whole_license is None
            and license_id in embedded_licenses
            and RESERVED not in embedded_licenses
        )


def test_handles_custom_catalogue_and_duplicate_rows(spark):
    entries = [
        ("A", "permissive", "Take it."),
        ("B", "restricted", "Ask first!"),
        ("C", "x", None),
    ]
    known_licenses = compute_license_digests(table(spark, entries, LICENSE_TEXT_SCHEMA))
    rows = [
        (1, "take it\nask first"),
        (1, "take it\nask first"),
        (1, "TAKE IT"),
        (None, None),
    ]
    scanned = scan_licenses(table(spark, rows), known_licenses)
    assert collect_sorted_tuples(
        scanned, "doc_id", "licenses", "category", "canonical_sha256"
    ) == [
        (1, ["A", "B"], "restricted", sha256(b"takeitaskfirst").hexdigest()),
        (1, ["A"], "permissive", sha256(b"takeit").hexdigest()),
        (None, [], None, sha256(b"").hexdigest()),
    ]
    assert scan_licenses(table(spark, []), known_licenses).isEmpty()


def test_query_finds_every_notice_line(spark, data_dir):
    actual = dict(
        collect_sorted_tuples(
            queries.document_licenses(spark, data_dir), "doc_id", "licenses"
        )
    )
    expected = {
        doc["doc_id"]: sorted(
            map(NOTICES.get, NOTICES.keys() & doc["text"].split("\n"))
        )
        for doc in load_rows(data_dir, "documents")
    }
    assert any(expected.values()) and actual == expected


def test_query_matches_python_reference(spark, data_dir):
    def canonicalize(text):
        text = text.lower()
        for variant, standard in SPELLINGS.items():
            text = text.replace(variant, standard)
        return "".join(filter(str.isalnum, text))

    known_licenses = {
        canonicalize(text): (CATEGORIES.index(category), category, license_id)
        for license_id, category, text in iter_catalogue()
    }

    def scan_document(doc):
        canonical_text = re.sub("allrightsreserved(?=.)", "", canonicalize(doc["text"]))
        segments = [
            *re.split(r"\n\s*\n", doc["text"]),
            *re.split(r"\n|[.!?] +(?=\D)", doc["text"]),
        ]
        matches = {
            known_licenses[segment]
            for segment in map(canonicalize, segments)
            if segment in known_licenses
        }
        whole_license = (
            known_licenses[canonical_text][2]
            if canonical_text in known_licenses
            else None
        )
        license_ids = sorted(license_id for *_, license_id in matches)
        category = max(matches)[1] if matches else None
        return (
            doc["doc_id"],
            sha256(canonical_text.encode()).hexdigest(),
            whole_license,
            license_ids,
            category,
        )

    expected = sort_rows(map(scan_document, load_rows(data_dir, "documents")))
    assert (
        collect_sorted_tuples(queries.document_licenses(spark, data_dir), "*")
        == expected
    )
