"""Licenses named or granted in made-up files."""

from __future__ import annotations

import pytest

from roadtally.llm.licenses import WORDINGS, Licenses, least_changes

GPL_HEADER = """/*
 * A made-up program.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{}}"""
MPL_HEADER = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at the address below."""


@pytest.fixture(scope="module")
def licenses():
    return Licenses(WORDINGS)


@pytest.mark.parametrize("text, want", [
    (GPL_HEADER.format(3), ["GPL-3.0"]),
    (GPL_HEADER.format(2), ["GPL-2.0"]),
    (GPL_HEADER.format(3).replace("GNU General", "GNU Lesser General"), ["LGPL-3.0"]),
    (MPL_HEADER, ["MPL-2.0"]),
    ("// SPDX-License-Identifier: GPL-3.0-or-later\nint x;", ["GPL-3.0"]),
    ("Use it under the Apache License, Version 2.0 or MIT license.", ["Apache-2.0", "MIT"]),
    ("This tool is GPLv3.", ["GPL-3.0"]),
    ("MIT License\n\nCopyright (c) 2020 Someone\n\n" + WORDINGS["MIT"][-1].replace("associated", "related"), ["MIT"]),
    ("Copyright someone.\n\n" + WORDINGS["BSD-3-Clause"][-1].replace(" 2. ", "\n\n2. ").replace(" 3. ", "\n\n3. "), ["BSD-3-Clause"]),
    ("Copyright someone.\n\n" + WORDINGS["BSD-2-Clause"][-1], ["BSD-2-Clause"]),
    ("Er fuhr mit Lizenz. I have a driving license, version 2.", []),
    ("", []),
    ("word " * 30_000 + "\nReleased under the MIT License.\n" + "more " * 30_000, ["MIT"]),
])
def test_licenses_of_a_text(licenses, text, want):
    assert [n.license for n in licenses.find(text)] == want


def test_places_are_those_of_the_wording(licenses):
    text = "é first\n\nprose\n\nCode: Released under the MIT License.\n\nprose again"
    notice, = licenses.find(text)
    assert text[notice.start:notice.end] == "MIT License" and notice.saved > 0 and notice.words_changed == 0


def test_changed_words_are_counted():
    assert least_changes("a b c d".split(), "x a b d y".split()) == (1, 1, 4)
    assert least_changes("a b c".split(), []) == (3, 0, 0)
