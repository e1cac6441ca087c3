"""Licence notices in free wording, against a plain search sentence by sentence."""

from __future__ import annotations

import random
import re

import pytest

from cooplens.llm import licences

NOTICES = {
    "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
    "This project is released under the MIT License.": ["MIT"],
    "This software is licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR MIT\n": ["GPL-2.0-or-later", "MIT"],
    "The code is available under the terms of the GNU General Public License version 3 or later.":
        ["GPL-3.0-or-later"],
    "Released under the GNU AGPL v3.": ["AGPL-3.0-only"],
    "Distributed under the ISC licence.": ["ISC"],
    "To the extent possible under law, Some One has waived all copyright and related or neighboring rights "
    "to Some Thing.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""": ["LGPL-2.1-or-later"],
    """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""": ["MPL-2.0"],
    "This project is not licensed under the MIT License.": [],
    "It isn't released under the MIT License.": [],
    "We no longer ship code licensed under the MIT License.": [],
    "People like the MIT License.": [],
}


def found_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licences"] for r in sorted(licences.scan_licences(docs).collect())]


def test_notices_in_free_wording(spark):
    assert found_in(spark, NOTICES) == list(NOTICES.values())


def test_mixed_notices_equal_a_search_sentence_by_sentence(spark):
    """Texts of single-line notices and prose, in which a plain version looks up each line's words."""
    rng = random.Random(4)
    plain = lambda line: " ".join(re.findall(r"[a-z0-9]+", line.lower()))
    known = {plain(f"{start} {name} License"): licence
             for start in ("released under the", "this file is licensed under the")
             for licence, names in licences.NAMES.items() for name in names}
    lines = sorted(known) + ["nothing is said here", "the license is a text", "he is not released under the mit license"]
    texts = ["\n".join(f"# {line.capitalize()}." for line in rng.sample(lines, rng.randint(0, 5))) for _ in range(150)]
    expected = [sorted({known[plain(line)] for line in t.split("\n") if plain(line) in known}) for t in texts]
    assert found_in(spark, texts) == expected


@pytest.mark.parametrize("name", sorted(licences.NAMES))
def test_every_licence_has_a_rule(name):
    assert any(licence == name for licence, _ in licences.RULES)
