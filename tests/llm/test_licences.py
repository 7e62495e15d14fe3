"""Licence notices planted in made-up texts."""

from __future__ import annotations

import textwrap

from rfmstore.llm.licences import TEMPLATES, LicenceMatcher, find_licences


def test_finds_notices_and_their_differences(spark):
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose."),
        (2, "Some prose. This work is licensed under the GNU General Public License, version 3. More."),
        (3, "This work is licensed under the GNU General Public License, version 2."),
        (4, "Licensed under CC BY-NC 4.0."), (5, "Licensed under the Apache License, Version 2.0."),
        (6, "He lost his driving licence on the way to the coast and went home by train."),
        (7, None), (8, ""), (None, "license " * 20_000), (9, "Published under the MIT License."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 licences")
    found = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    names = {doc: [x.licence for x in found[doc]] for doc in found}
    assert names == {1: ["MIT"], 2: ["GPL-3.0"], 3: ["GPL-2.0"], 4: ["CC-BY-NC-4.0"], 5: ["Apache-2.0"],
                     6: [], 7: [], 8: [], None: [], 9: names[9]}
    assert rows[0][1][found[1][0].start : found[1][0].stop] == "Released under the MIT License."
    assert not found[1][0].missing and not found[1][0].extra


def test_standard_wordings_and_their_relatives():
    """Licences' own wording, on one line as in many file headers."""
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    redistribution = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met:")
    expected = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:": "MIT",
        gnu.format("", 3): "GPL-3.0", gnu.format("", 2): "GPL-2.0",
        gnu.format("Lesser ", 3): "LGPL-3.0", gnu.format("Affero ", 3): "AGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC0 1.0.": "CC0-1.0",
        redistribution: "BSD-2-Clause",
        redistribution + "\nNeither the name of the author may be used.": "BSD-3-Clause",
    }
    matcher = LicenceMatcher(TEMPLATES)
    assert {text: [x["licence"] for x in matcher.find(text)] for text in expected} == {
        text: [name] for text, name in expected.items()}
    assert matcher.find("This work is licensed under the GNU General Public License, version 7.") == []


GNU_HEADER = """\
    This {work} is free software: you can redistribute it and/or modify
    it under the terms of the GNU {kind}General Public License as published by
    the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version.

    This {work} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {kind}General Public License for more details.

    You should have received a copy of the GNU {kind}General Public License
    along with this {work}.  If not, see <https://www.gnu.org/licenses/>.
"""
APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""


def test_notices_with_line_breaks_are_one_finding():
    """Whole notices as they stand in file headers, between made-up lines of code."""
    headers = {
        GNU_HEADER.format(work="program", kind="", version=3): "GPL-3.0",
        GNU_HEADER.format(work="program", kind="", version=2): "GPL-2.0",
        GNU_HEADER.format(work="program", kind="Affero ", version=3): "AGPL-3.0",
        GNU_HEADER.format(work="program", kind="Lesser ", version=3): "LGPL-3.0",
        GNU_HEADER.format(work="library", kind="Lesser ", version=2.1): "LGPL-2.1",
        APACHE_HEADER: "Apache-2.0",
    }
    for name, heading in {"MIT": "MIT License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}.items():
        body = TEMPLATES[name].split("License. ", 1)[1]
        headers[f"{heading}\n\nCopyright (c) 2024, A. Nobody\nAll rights reserved.\n\n{textwrap.fill(body, 72)}\n"] = name
    matcher = LicenceMatcher(TEMPLATES)
    for header, name in headers.items():
        comment = "".join(f"# {line}".rstrip() + "\n" for line in header.splitlines())
        for text in (header, f"import os\n{comment}\nprint(os.name)\n", f"One thing first. {' '.join(header.split())} And on it goes."):
            found = matcher.find(text)
            assert [x["licence"] for x in found] == [name], (name, text, found)
            assert found[0]["stop"] - found[0]["start"] > 0.9 * len(" ".join(header.split()))


def test_neighbouring_and_unclear_notices():
    matcher = LicenceMatcher(TEMPLATES)
    names = lambda text: [x["licence"] for x in matcher.find(text)]
    assert names("Released under the MIT License.\nReleased under the BSD 3-Clause License.") == ["MIT", "BSD-3-Clause"]
    assert names("Licensed under CC BY-NC 4.0.\n" * 50) == ["CC-BY-NC-4.0"] * 50
    unclear = matcher.find("This work is licensed under the GNU General Public License.")
    assert {unclear[0]["licence"], *unclear[0]["alternatives"]} == {"GPL-2.0", "GPL-3.0"}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
