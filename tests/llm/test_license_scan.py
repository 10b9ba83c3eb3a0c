import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.llm import license_scan, license_texts


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from("abcdefghij"), max_size=25), st.lists(st.sampled_from("abcdefghij"), max_size=15))
def test_alignment_is_a_common_subsequence(text, notice):
    pairs = license_scan.align(text, notice)
    assert all(text[i] == notice[j] for i, j in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert len(pairs) <= longest_common(text, notice)


def test_alignment_of_distinct_words_is_the_longest():
    rng = random.Random(2)
    for _ in range(50):
        notice = rng.sample(range(60), 30)
        text = rng.sample(range(60), 40)
        assert len(license_scan.align(text, notice)) == longest_common(text, notice)


@pytest.mark.parametrize("name, notice", license_texts.notices())
def test_every_notice_is_found_in_place(name, notice):
    finder = license_scan.NoticeFinder(license_texts.notices(), 0.85)
    before, after = "Some words about rights of way, under the bridge.\n", "\nMore words " * 50
    (found,) = finder.find(before + notice + after)
    assert found["license"] == name
    assert (before + notice + after)[found["start"]:found["end"]] in notice
    assert found["coverage"] > 0.95


PUBLISHED = {
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "LGPL-2.1": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
#
# This library is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
# Lesser General Public License for more details.""",
    "LGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published
    by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "GPL-2.0": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty.""",
    "BSL-1.0": """// Distributed under the Boost Software License, Version 1.0.
// (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)""",
    "Zlib": """  This software is provided 'as-is', without any express or implied
  warranty.  In no event will the authors be held liable for any damages
  arising from the use of this software.

  Permission is granted to anyone to use this software for any purpose,
  including commercial applications, and to alter it and redistribute it
  freely, subject to the following restrictions:

  1. The origin of this software must not be misrepresented; you must not
     claim that you wrote the original software.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0
which is available at http://www.eclipse.org/legal/epl-2.0.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-SA-3.0": "Available under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported license.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "GPL-3.0": "// SPDX-License-Identifier: GPL-3.0-or-later",
}


@pytest.mark.parametrize("name", PUBLISHED)
def test_published_wordings_are_found(name):
    finder = license_scan.NoticeFinder(license_texts.notices(), 0.85)
    assert [n["license"] for n in finder.find(f"Some words.\n{PUBLISHED[name]}\nOther words.")] == [name]


def test_edited_repeated_and_absent_notices(documents):
    rng = random.Random(6)
    words = license_texts.MIT.split()
    for at in rng.sample(range(len(words)), 6):
        words[at] = "changed"
    twice = "Released under the MIT License.\nReleased under the MIT License."
    rows = [(0, " ".join(words)), (1, twice), (2, None), (3, ""), (4, "A driving license gives you rights and permission."), (5, "filler " * 40_000 + twice[:31] + " filler" * 40_000),
            (6, "Licensed under CC BY-NC 4.0. All rights reserved."), (6, "Licensed under CC BY-NC 4.0. All rights reserved.")]
    found = license_scan.find_licenses(documents(*rows).withColumn("notices", F.lit(1))).collect()
    assert len(found) == len(rows)
    names = {r.doc_id: [n.license for n in r.notices] for r in found}
    assert names == {0: ["MIT"], 1: ["MIT", "MIT"], 2: [], 3: [], 4: [], 5: ["MIT"], 6: ["CC-BY-NC-4.0", "LicenseRef-Proprietary"]}
    assert license_scan.find_licenses(documents((1, "x")).limit(0)).count() == 0
