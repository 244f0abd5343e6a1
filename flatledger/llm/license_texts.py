"""A starter catalogue of licences by SPDX id: short full texts, standard headers and notices.

The wording comes from the published licences. Long licences are stored only as digests in
``long_licenses.csv``, generated by running ``compute_license_digests`` on Debian's common
licences, both in full and truncated at the end of their terms. Other texts, such as the full
SPDX list, can be hashed and used in the same way.
"""

import csv
from collections.abc import Iterator
from itertools import product
from pathlib import Path

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")
RESERVED = "LicenseRef-All-Rights-Reserved"
NON_COMMERCIAL = "LicenseRef-Non-Commercial"

# Maps each SPDX id to its category and the aliases used in licence notices.
_LICENSE_NAMES = {
    "Unlicense": ("public_domain", ["Unlicense"]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "0BSD": ("permissive", ["Zero-Clause BSD", "BSD Zero Clause"]),
    "MIT": ("permissive", ["MIT"]),
    "ISC": ("permissive", ["ISC"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    ),
    "GPL-2.0-only": ("copyleft", ["GPLv2", "GNU General Public License, version 2"]),
    "GPL-3.0-only": ("copyleft", ["GPLv3", "GNU General Public License, version 3"]),
    "GPL-2.0-or-later": (
        "copyleft",
        ["GNU General Public License, version 2 or later"],
    ),
    "GPL-3.0-or-later": (
        "copyleft",
        ["GNU General Public License, version 3 or later"],
    ),
    "LGPL-3.0-only": (
        "copyleft",
        ["LGPLv3", "GNU Lesser General Public License, version 3"],
    ),
    "AGPL-3.0-only": (
        "copyleft",
        ["AGPLv3", "GNU Affero General Public License, version 3"],
    ),
}
# Creative Commons variants (abbreviation to category and full name), followed by their versions.
_CC_VARIANTS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Notices are generated from every combination of subject, verb, article, licence name and ending.
_SUBJECTS = ("", "This work is", "This software is", "This project is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "a", "the", "the terms of the")
_ENDINGS = ("", "license")
# Sentences that restrict use without naming a licence.
_RESTRICTIONS = (
    "Commercial use is forbidden.",
    "Commercial use is prohibited.",
    "Commercial use is not permitted.",
    "Commercial use is not allowed.",
    "No commercial use.",
    "Not for commercial use.",
    "For non-commercial use only.",
    "For personal use only.",
)

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

FULL_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "MIT": _MIT,
}

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""
# Header paragraphs that identify a licence at the top of a longer file.
HEADERS = {
    "MIT": _MIT.partition("\n\n")[0],
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain
        one at http://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
}


def iter_catalogue() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, category, text)`` for every known text variant."""
    licenses = dict(_LICENSE_NAMES)
    for (abbreviation, (category, full_name)), (version, jurisdiction) in product(
        _CC_VARIANTS.items(), _CC_VERSIONS.items()
    ):
        title = f"Creative Commons {full_name} {version}"
        licenses[f"CC-{abbreviation}-{version}"] = category, [
            title,
            f"{title} {jurisdiction}",
        ]

    yield RESERVED, "reserved", "All rights reserved."
    yield from ((NON_COMMERCIAL, "restricted", text) for text in _RESTRICTIONS)
    for spdx_id, (category, names) in licenses.items():
        for text in _generate_text_variants(spdx_id, sorted({spdx_id, *names})):
            yield spdx_id, category, text


def read_long_license_digests() -> list[list[str]]:
    """Read the rows of ``long_licenses.csv``, skipping the header."""
    with Path(__file__).with_name("long_licenses.csv").open(
        encoding="utf-8", newline=""
    ) as file:
        return list(csv.reader(file))[1:]


def _generate_text_variants(spdx_id: str, names: list[str]) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {spdx_id}"
    yield from map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES, names, _ENDINGS))
    if spdx_id in HEADERS:
        yield HEADERS[spdx_id]
    if spdx_id in FULL_TEXTS:
        titles = product(("", "The"), names, ("License", f"License ({spdx_id})"))
        for title in ["", *map(" ".join, titles)]:
            yield f"{title}\n\n{FULL_TEXTS[spdx_id]}"
