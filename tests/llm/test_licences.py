from pathlib import Path

import pytest

from forecourt.llm.licence_rules import RULES, SENTENCES, UNKNOWN_GRANT
from forecourt.llm.licences import scan_licences
from tests.llm import plain_licences
from tests.llm.corpus import sort_rows, documents, with_clashing_columns

# Shortened licence notices with fictitious copyright holders.
BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n *    notice.",
    "3. All advertising materials mentioning features or use of this software must say so.",
    "4. No name may be used to endorse or promote products derived from this software without written permission.",
]
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in\n# all copies.\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
GNU = "Modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"


def bsd(*clauses: int) -> str:
    return "/* Copyright Example Ltd. All rights reserved.\n * " + "\n * ".join(
        BSD[clause] for clause in clauses
    )


CASES = {
    "Some prose.\nReleased under the MIT License.\nMore prose.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "a line without a stop\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Available under a Creative Commons Attribution-ShareAlike licence.": ["CC-BY-SA"],
    "LICENCED   UNDER cc-by 4.0": ["CC-BY"],
    "Licensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND"],
    "All rights reserved.": ["all-rights-reserved"],
    "// SPDX-License-Identifier: GPL-2.0+ OR MIT": ["GPL-2.0-or-later", "MIT"],
    "Licensed under the MIT License or the Apache License 2.0.": ["Apache-2.0", "MIT"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. See it.": [
        "MPL-2.0"
    ],
    GNU.format("")
    + "; either version 2 of the License, or (at your option) any later version.": [
        "GPL-2.0-or-later"
    ],
    GNU.format("Lesser ") + ", version 2.1.": ["LGPL-2.1"],
    "Distributed under the GPL.": ["GPL"],
    bsd(0, 1, 2): ["BSD-2-Clause"],
    bsd(0, 1, 2, 4): ["BSD-3-Clause"],
    bsd(0, 1, 2, 3, 4): ["BSD-4-Clause"],
    bsd(2, 1, 0): ["unknown"],
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    ISC_GRANT
    + " is granted, provided that this permission notice appear in all copies.": [
        "ISC"
    ],
    ISC_GRANT + " is hereby granted.": ["0BSD"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Licensed under the Example Community License.": ["unknown"],
    "CC BY-SA 4.0": ["CC-BY-SA"],
    "a caption without a stop\nCC0 1.0 Universal": ["CC0-1.0"],
    "Creative Commons Attribution-NonCommercial 4.0 International": ["CC-BY-NC"],
    "a title\n# MIT License\nCopyright Example Ltd": ["MIT"],
    "Name: example\r\nLicense: ISC": ["ISC"],
    "It is licensed under the \r\n * MIT License.": ["MIT"],
    "SPDX-License-Identifier: Apache-2.0 AND MIT": ["Apache-2.0", "MIT"],
    **{
        f"SPDX-License-Identifier: {name}": [name]
        for name in ("MIT-0", "0BSD", "BSD-4-Clause", "Zlib", "Unlicense")
    },
    "Licensed under the MIT License, not licensed under the GPL.": ["MIT"],
    "This is no longer released under the GPL but under the MIT License.": ["MIT"],
    "Contents"
    + "." * 200_000
    + "3\n\nAll rights reserved!!! Really.": ["all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "We compared the\nApache License 2.0 with others.": [],
    "CC by Friday, please. Unlicensed drivers are fined.": [],
    "The MIT License is short. We compared the Apache License 2.0 with others.": [],
    "Er kam mit der Lizenz. She lost her driving licence under the seat.": [],
    "GPLv3": ["GPL-3.0"],
    "BSD 3-Clause": ["BSD-3-Clause"],
    "SPDX-License-Identifier: MIT AND SSPL-1.0": ["unknown", "MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT-CMU */ int x": [
        "unknown",
        "GPL-2.0",
    ],
    "This code isn't licensed under the MIT License.": [],
    "The student is under review at Harvard and MIT.": [],
    "It was released under the care of Harvard and MIT.": [],
    "Mit 0 Punkten ist das kein Wunder.": [],
    "Photo by Jo, CC BY-SA 4.0": ["CC-BY-SA"],
    "This project is MIT licensed.": ["MIT"],
    "This project is not MIT licensed.": [],
}
# Full licence texts installed on Debian-based systems, keyed by file name.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_CASES = {
    **{
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    **{
        "Artistic": "Artistic-1.0",
        "BSD": "BSD-3-Clause",
        "GFDL-1.2": "GFDL",
        "GFDL-1.3": "GFDL",
    },
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.doc_id: row
        for row in scan_licences(documents(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize(("doc_id", "expected"), list(enumerate(CASES.values())))
def test_detects_licences_in_notices(scanned, doc_id, expected):
    assert scanned[doc_id].licences == expected


def test_matches_brute_force_pattern_scan(scanned):
    for doc_id, text in enumerate(CASES):
        ids = plain_licences.sentence_ids(text)
        assert (scanned[doc_id].sentence_ids, scanned[doc_id].licences) == (
            ids,
            plain_licences.licences(ids),
        )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="no licence texts are installed"
)
def test_full_licence_text_matches_only_that_licence(spark):
    texts = [(SYSTEM_LICENCES_DIR / name).read_text() for name in FULL_TEXT_CASES]
    bundle = "\n\n".join([texts[0], texts[6], "Licensed under CC BY-NC 4.0.", texts[4]])
    *results, bundle_result = (
        scan_licences(documents(spark, enumerate([*texts, bundle])))
        .sort("doc_id")
        .collect()
    )
    assert [row.licences for row in results] == [
        [name] for name in FULL_TEXT_CASES.values()
    ]
    assert [row.sentence_ids for row in results] == list(
        map(plain_licences.sentence_ids, texts)
    )
    assert bundle_result.licences == ["CC-BY-NC", "GPL-2.0", "MPL-2.0", "Apache-2.0"]


def test_handles_edge_case_rows_and_selects_most_restrictive_licence(spark):
    long_text = (
        "Released under the MIT License. "
        + "Filler under way. " * 20_000
        + "Licensed under CC BY-NC 4.0."
    )
    docs_df = with_clashing_columns(
        documents(spark, [(1, None), (2, ""), (2, ""), (None, long_text)])
    )
    assert sort_rows(scan_licences(docs_df)) == [
        (1, "none", "none", [], []),
        (2, "none", "none", [], []),
        (2, "none", "none", [], []),
        (None, "CC-BY-NC", "non-commercial", ["CC-BY-NC", "MIT"], ["MIT", "CC-BY-NC"]),
    ]
    assert scan_licences(docs_df.limit(0)).count() == 0


def test_rules_reference_only_known_sentences():
    steps = {
        step for rule in RULES for step in f"{rule.sentences} {rule.appendix}".split()
    }
    assert {step.removeprefix("...") for step in steps} <= {*SENTENCES, UNKNOWN_GRANT}
