"""Licence notices in texts, recognised by how well a licence's wording compresses them."""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS ")
REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE. ")


def gnu_notice(kind: str, version: str, work: str = "program") -> str:
    """The notice that the GNU licences ask for, and a short one."""
    name = f"GNU {kind}General Public License"
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have "
        f"received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>. "
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {name}, version "
        f"{version}. This work is licensed under the {name}, version {version}.")


def commons_notice(kind: str, short: str) -> str:
    return (f"This work is licensed under a Creative Commons {kind} 4.0 International License. "
            f"Licensed under CC {short} 4.0.")


# Texts of the short licences and notices of the long ones, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": gnu_notice("Affero ", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
    "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
    "specific language governing permissions and limitations under the License. "
    "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License. " + REDISTRIBUTION + DISCLAIMER,
    "BSD-3-Clause": "Released under the BSD 3-Clause License. " + REDISTRIBUTION + "3. Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written permission. "
    + DISCLAIMER,
    "CC-BY-4.0": commons_notice("Attribution", "BY"),
    "CC-BY-NC-4.0": commons_notice("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": commons_notice("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC-BY-NC-SA-4.0": commons_notice("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-ND-4.0": commons_notice("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": commons_notice("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
    "this work. This work is licensed under the Creative Commons CC0 1.0 Universal License. Licensed under CC0 1.0.",
    "GPL-2.0": gnu_notice("", "2"),
    "GPL-3.0": gnu_notice("", "3"),
    "ISC": "Released under the ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose "
    "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in "
    "all copies.",
    "LGPL-2.1": gnu_notice("Lesser ", "2.1", "library"),
    "LGPL-3.0": gnu_notice("Lesser ", "3"),
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of "
    "this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software. " + WARRANTY + "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
    "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
    "OR OTHER DEALINGS IN THE SOFTWARE.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
    "purpose, commercial or non-commercial, and by any means. Released under the Unlicense.",
}
CUE = re.compile(
    r"licen[cs]e|permission is hereby|permission to use|redistribut|public domain|all rights reserved|waived all", re.I)
# Words that tell licences apart: one that only the notice or only the wording has rules the licence out.
DECISIVE = frozenset(
    "affero apache bsd isc lesser mit mozilla nc nd noncommercial noderivatives sa sharealike".split())
VERSION = re.compile(r"v?([0-9]{1,2}(?:\.[0-9]+)*?)(?:\.0)?")
BSD = {"BSD-2-Clause", "BSD-3-Clause"}  # alike but for this clause:
NAME_CLAUSE = re.compile(r"neither\s+the\s+names?\s+of", re.I)
CLAUSE_REACH = 2000  # characters after a notice in which that clause is looked for
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
PIECE_END = re.compile(r"\n|[.!?;:](?=\s)")
LONGEST_PIECE = 300  # characters; more without a line break or punctuation is cut between words
OWNER = re.compile(r"copyright|\(c\)|©|all rights reserved", re.I)  # lines that may stand within a notice
OWNER_PIECES = 12  # so many pieces in a row may be blank or name an owner
FINDING = ("struct<start: long, stop: long, licence: string, alternatives: array<string>, saved: double, "
           "missing: array<string>, extra: array<string>>")


class Match(NamedTuple):
    """A recognised block: its licence, others that fit as well, and how block and wording differ."""

    licence: str
    alternatives: list[str]
    saved: float
    missing: list[str]
    extra: list[str]


class LicenceMatcher:
    """Ranks templates by conditional compression and confirms the best by its exact words."""

    def __init__(self, templates: Mapping[str, str], least_saved: float = 0.4, most_different: float = 0.2):
        self.least_saved, self.most_different = least_saved, most_different
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.given = {}
        self.words = {name: WORD.findall(text.lower()) for name, text in templates.items()}
        self.triples = {name: set(triples(words)) for name, words in self.words.items()}
        self.longest = 2 * max(map(len, templates.values()), default=0)  # no longer block can match
        for name, text in templates.items():
            wording = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.given[name] = zstandard.ZstdCompressor(level=3, dict_data=wording, write_content_size=False, write_dict_id=False)
        self.seen: dict[str, Match | None] = {}

    def identify(self, block: str) -> Match | None:
        """The licence whose wording the block is, or None."""
        if block not in self.seen:
            if len(self.seen) > 10_000:
                self.seen.clear()
            self.seen[block] = self._identify(block)
        return self.seen[block]

    def _identify(self, block: str) -> Match | None:
        data = block.encode(errors="replace")
        size = len(self.alone.compress(data))
        saved = {name: 1 - len(packer.compress(data)) / size for name, packer in self.given.items()}
        words = WORD.findall(block.lower())
        best = []
        for name in sorted(saved, key=lambda n: (-saved[n], n)):
            if saved[name] < self.least_saved:
                break
            missing, extra = self.differences(name, words)
            if contradict(set(missing) - set(words), set(extra) - set(self.words[name])):
                continue
            if len(missing) + len(extra) <= self.most_different * len(words):
                best.append((len(missing) + len(extra), -saved[name], name, missing, extra))
        if not best:
            return None
        different, less, name, missing, extra = min(best)
        alternatives = sorted(other[2] for other in best if other[0] == different and other[2] != name)
        return Match(name, alternatives, -less, missing, extra)

    def differences(self, name: str, words: list[str]) -> tuple[list[str], list[str]]:
        """Words that the matched stretch of the template has and the block lacks, and the reverse."""
        wording = self.words[name]
        same = [m for m in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if m.size]
        if not same:
            return wording, words
        longest = max(same, key=lambda m: m.size)
        start, spare = longest.a - longest.b, len(words) // 5
        stretch = wording[max(0, start - spare) : max(0, start + len(words) + spare)]
        missing, extra = [], []
        for kind, a, b, c, d in SequenceMatcher(None, stretch, words, autojunk=False).get_opcodes():
            around = kind == "delete" and c in (0, len(words))  # wording before or after the block
            if kind != "equal" and not around:
                missing += stretch[a:b]
                extra += words[c:d]
        return missing, extra

    def blocks_around(self, text: str, ends: Sequence[int], at: int, floor: int) -> list[tuple[int, int]]:
        """Stretches of text that may be one notice, longest first.

        Beside the piece ``at`` and its line, these are the neighbouring pieces, across line breaks,
        that continue a template's wording, up to the template's length.
        """
        start_of = lambda piece: max(floor, ends[piece - 1] if piece else 0)
        words: dict[int, list[str]] = {}

        def words_of(piece: int) -> list[str]:
            if piece not in words:
                words[piece] = WORD.findall(text[start_of(piece) : ends[piece]].lower())
            return words[piece]

        def reach(template: str, step: int) -> int:
            known, room = self.triples[template], 1.25 * len(self.words[template])
            edge, beside, piece = at, words_of(at), at + step
            while 0 <= piece < len(ends) and ends[piece] > floor and abs(piece - edge) <= OWNER_PIECES and room > 0:
                here = words_of(piece)
                joined = beside[-2:] + here if step > 0 else here + beside[:2]
                if here and explained(joined, known):
                    edge, beside, room = piece, joined, room - len(here)
                elif here and not names_owner(text, start_of(piece), ends[piece]):
                    break
                piece += step
            return edge

        line = max(floor, text.rfind("\n", 0, ends[at] - 1) + 1), text.find("\n", ends[at] - 1)
        spans = {(start_of(at), ends[at]), (line[0], line[1] if line[1] >= 0 else len(text))}
        for template, known in self.triples.items():
            if len(words_of(at)) < 3 or explained(words_of(at), known):
                spans.add((start_of(reach(template, -1)), ends[reach(template, 1)]))
        trimmed = {trim(text, *span) for span in spans if span[1] - span[0] <= self.longest}
        return sorted(trimmed, key=lambda span: (span[0] - span[1], span))

    def find(self, text: str | None) -> list[dict]:
        """Every notice of a text: stretches around a cue that a licence's wording explains."""
        found, done, ends = [], 0, None
        for cue in CUE.finditer(text or ""):
            if cue.start() < done:
                continue
            ends = piece_ends(text) if ends is None else ends
            at = bisect_right(ends, cue.start())
            floor = found[-1]["stop"] if found else 0
            done = ends[at]
            for start, stop in self.blocks_around(text, ends, at, floor):
                if match := self.identify(text[start:stop]):
                    if match.licence in BSD and BSD <= self.words.keys() and "clause" not in text[start:stop].lower():
                        named = NAME_CLAUSE.search(text, start, stop + CLAUSE_REACH)
                        match = match._replace(licence="BSD-3-Clause" if named else "BSD-2-Clause", alternatives=[])
                    found.append({"start": start, "stop": stop} | match._asdict())
                    done = stop
                    break
        return found


def triples(words: list[str]) -> Iterator[tuple[str, str, str]]:
    return zip(words, words[1:], words[2:])


def explained(words: list[str], known: set[tuple[str, str, str]]) -> bool:
    """Whether most three-word sequences are known."""
    return len(words) > 2 and sum(t in known for t in triples(words)) >= 0.6 * (len(words) - 2)


def contradict(missing: set[str], extra: set[str]) -> bool:
    """Whether differing words mean another licence, or another version of it."""
    versions = lambda words: {m[1] for m in map(VERSION.fullmatch, words) if m}
    ours, theirs = versions(missing), versions(extra)
    return not DECISIVE.isdisjoint(missing | extra) or bool(ours and theirs and ours != theirs)


def names_owner(text: str, start: int, stop: int) -> bool:
    """Whether a piece, or its line before it, names who owns the work."""
    nearest = max(0, start - LONGEST_PIECE)
    line = text.rfind("\n", nearest, start) + 1
    return OWNER.search(text, line or nearest, stop) is not None


def piece_ends(text: str) -> array:
    """Where each piece of a text ends: at line breaks and punctuation, else between words."""
    ends, last = array("q"), 0
    for stop in chain((m.end() for m in PIECE_END.finditer(text)), [len(text)]):
        while stop - last > LONGEST_PIECE and (cut := text.find(" ", last + LONGEST_PIECE, stop)) >= 0:
            ends.append(cut)
            last = cut
        if stop > last:
            ends.append(stop)
            last = stop
    return ends


def trim(text: str, start: int, stop: int) -> tuple[int, int]:
    block = text[start:stop]
    return start + len(block) - len(block.lstrip()), stop - len(block) + len(block.rstrip())


def find_licences(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licence notices of every document: doc_id and licences, a list that is often empty.

    Each finding has its place in characters, the licence, others that the notice's words fit as
    well (such as other versions, if it names none), the share of compressed bytes that the
    licence's wording saves, and the words by which notice and wording differ. Null texts
    have none; other columns are ignored.
    """
    templates = dict(templates)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates)
        kind = pa.list_(pa.struct([
            ("start", pa.int64()), ("stop", pa.int64()), ("licence", pa.string()),
            ("alternatives", pa.list_(pa.string())), ("saved", pa.float64()), ("missing", pa.list_(pa.string())), ("extra", pa.list_(pa.string()))]))
        for batch in batches:
            rows = [matcher.find(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "licences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, licences array<{FINDING}>")
