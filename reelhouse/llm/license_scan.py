"""Licence statements in texts by conditional compression.

A statement takes fewer bytes if the compressor has seen the same wording before. Every sentence or line is
compressed with all templates as its dictionary, and those that gain enough are candidates. Lines that continue
the text of a licence join into one statement. Its licence is the one it names or, if it names none, the one whose
text saves most. The wording then decides: word by word against the nearest template, a statement must share words that
grant something and must not deny them. What it words differently is reported with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more "
    "details. You should have received a copy of the GNU {0}General Public License along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.")
# The texts of short licences, and the notices by which works refer to long ones.
TEXTS = {
    "AGPL": GNU_NOTICE.format("Affero "),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY "
        'THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
        "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
        "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
        "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
        "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE."),
    "CC0": (
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this "
        "work to the public domain worldwide and waived them."),
    "GPL": GNU_NOTICE.format(""),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        'provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS '
        'IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "LGPL": GNU_NOTICE.format("Lesser "),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software. " + WARRANTY),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}
# Short statements, which name their licence.
STATEMENTS = (
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike-NoDerivatives 4.0 International License. "
    "Licensed under CC BY-NC-SA 4.0. Licensed under CC BY-NC 4.0. Dedicated to the public domain under CC0 1.0. "
    "Use of this source code is governed by a BSD-style license. Distributed under the terms of the BSD License. "
    "This file is available under GPLv3. Licensed under the Apache License, Version 2.0. Released under the ISC License. Released under the MIT License. "
    "This work is licensed under the GNU Lesser General Public License, version 3. "
    "This work is licensed under the GNU General Public License, version 3.")
NAMES = {
    "AGPL": r"affero general public|\bagpl",
    "Apache-2.0": r"\bapache(?: software)? licen[sc]e|\bapache[- ](?=v?2)",
    "BSD": r"\bbsd\b(?=.{0,20}\blicen[sc]e)",
    "CC0": r"\bcc0\b",
    "GPL": r"(?<!affero )(?<!lesser )(?<!library )general public licen[sc]e|\b(?:gnu )?gpl",
    "ISC": r"\bisc licen[sc]e",
    "LGPL": r"(?:lesser|library) general public|\blgpl",
    "MIT": r"\bmit(?:/x11)? licen[sc]e",
    "MPL-2.0": r"mozilla public licen[sc]e|\bmpl\b",
}
NAME = re.compile("|".join(f"(?P<n{i}>{pattern})" for i, pattern in enumerate(NAMES.values()))
                  + r"|\b(?:cc|creative commons)[ -]+(?P<cc>(?:by|attribution)(?:[ -]*(?:nc|sa|nd|non-?commercial|share-?alike|no-?deriv\w*)\b)*)")
PARTS = {"NC": r"\bnc|non-?comm", "SA": r"\bsa|share", "ND": r"\bnd|deriv"}
PIECE = re.compile(r"\S.*?(?:[.!?](?=\s)|(?=\n)|\Z)", re.S)
VERSION = re.compile(r"(?<![0-9])(?<![0-9]\.)([0-9]{1,2}(?:\.[0-9]+)*)(?![0-9a-z])")
WORD = re.compile(r"[^\W_]+(?:[.'-][^\W_]+)*")
# Words that put a work under a licence, and words that take it back if they stand shortly before.
GRANTS = {"under", "licensed", "released", "distributed", "governed", "available", "terms", "dedicated", "permission", "permitted",
          "redistribute", "redistribution", "waived"}
DENIALS = {"not", "no", "never", "neither", "nor", "cannot", "isn't", "aren't", "wasn't", "without", "unlike"}
DENIAL_REACH = 3
# Shares of its bytes that a statement with a name, and one that names nothing, must save.
NAMED_SAVES, TEXT_SAVES = 0.2, 0.5
# Shorter pieces, such as the numbers of a list and the ends of wrapped lines, do not end a stretch.
SHORT_PIECE = 24


def _compressor(wording: str) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=dictionary)


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def named_licenses(plain: str) -> dict[str, str | None]:
    """The licences that a lower-case text names, with the version that follows the name."""
    found: dict[str, str | None] = {}
    names = [*NAME.finditer(plain)]
    for name, following in zip(names, [*(n.start() for n in names[1:]), len(plain)]):
        if name["cc"]:
            licence = "-".join(["CC-BY", *(part for part, pattern in PARTS.items() if re.search(pattern, name["cc"]))])
        else:
            licence = [*NAMES][int(name.lastgroup[1:])]
        version = VERSION.search(plain, name.end(), following)
        found[licence] = found.get(licence) or (version and version[1])
    return found


def _family(licence: str) -> str:
    """The licences whose statements have the same wording."""
    return "CC-BY" if licence.startswith("CC-BY") else licence


class LicenseMatcher:
    """Finds licence statements and names their licences."""

    def __init__(self) -> None:
        self._alone = zstandard.ZstdCompressor(level=3)
        self._all = _compressor(" ".join([*TEXTS.values(), STATEMENTS]))
        self._texts = _compressor(" ".join(TEXTS.values()))
        self._wording = _plain(" ".join(TEXTS.values()))
        self._each = {name: _compressor(text) for name, text in TEXTS.items()}
        self._templates = {name: [WORD.findall(_plain(text))] for name, text in TEXTS.items()}
        for sentence in PIECE.findall(STATEMENTS):
            for name in named_licenses(_plain(sentence)):
                self._templates.setdefault(_family(name), []).append(WORD.findall(_plain(sentence)))
        self.differences = lru_cache(10_000)(self._differences)

    def _saved(self, plain: str, compressor: zstandard.ZstdCompressor) -> float:
        data = plain.encode()
        return 1 - len(compressor.compress(data)) / len(self._alone.compress(data))

    def _differences(self, plain: str, licence: str) -> tuple[str, ...] | None:
        """What a statement words differently from the licence's nearest template; none if it does not grant the licence.

        A difference is written as the template's words, ``>`` and the statement's. Words before the first and after the last
        common one are no differences, as a statement may quote a part or stand within a sentence. A name on its own, such as
        a heading, grants the licence.
        """
        words = WORD.findall(plain)
        if not set(WORD.findall(VERSION.sub(" ", NAME.sub(" ", plain)))) - {"the", "version", "license", "licence"}:
            return ()
        aligned = [(template, SequenceMatcher(None, template, words, autojunk=False)) for template in self._templates[_family(licence)]]
        template, nearest = max(aligned, key=lambda t: (sum(b.size for b in t[1].get_matching_blocks()), -len(t[0])))
        common = {b.b + i for b in nearest.get_matching_blocks() for i in range(b.size)}
        grants = [i for i in common if words[i] in GRANTS]
        denied = any(words[j] in DENIALS and j not in common for i in grants for j in range(max(0, i - DENIAL_REACH), i))
        if not grants or denied:
            return None
        codes = nearest.get_opcodes()
        equal = [i for i, code in enumerate(codes) if code[0] == "equal"]
        return tuple(f"{' '.join(template[a:b])} > {' '.join(words[c:d])}".strip()
                     for kind, a, b, c, d in codes[equal[0]:equal[-1]] if kind != "equal")

    def matches(self, statement: str) -> list[tuple[str, float, str | None]]:
        """Each licence granted, the share of bytes that the templates save, and the version stated."""
        plain = _plain(statement)
        return [found for found in self._candidates(plain) if self.differences(plain, found[0]) is not None]

    def _candidates(self, plain: str) -> list[tuple[str, float, str | None]]:
        """The licences that a statement names or, without a name, the one whose text saves most."""
        saved = self._saved(plain, self._all)
        if saved < NAMED_SAVES:
            return []
        if named := named_licenses(plain):
            return [(name, saved, version) for name, version in named.items()]
        if len(plain) < 40 or saved < TEXT_SAVES:
            return []
        saved, name = max((self._saved(plain, compressor), name) for name, compressor in self._each.items())
        return [(name, saved, None)] if saved >= TEXT_SAVES else []

    def match(self, statement: str) -> tuple[str, float, str | None] | None:
        """The first licence of ``matches``."""
        return next(iter(self.matches(statement)), None)

    def statements(self, text: str) -> Iterator[str]:
        """The candidates of a text: sentences and lines, and stretches of a licence's text as a whole."""
        start, end, seen = 0, 0, set()

        def named_already(own: dict[str, str | None]) -> bool:
            return not own or own.keys() == named_licenses(_plain(text[start:end])).keys()

        for piece in PIECE.finditer(text):
            plain = _plain(piece[0])
            unfinished = end and text[end - 1] not in ".!?"
            if end and plain in self._wording:
                if unfinished or plain not in seen and named_already(named_licenses(plain)):
                    end = piece.end()
                    seen.add(plain)
                    continue
            saves = self._saved(plain, self._all)
            if saves < NAMED_SAVES:
                if len(plain) < SHORT_PIECE:
                    continue
                if end:
                    yield text[start:end]
                end = 0
                continue
            continues = (end and saves >= TEXT_SAVES and plain not in seen and (unfinished or named_already(named_licenses(plain)))
                         and self._saved(plain, self._texts) >= TEXT_SAVES)
            if not continues:
                if end:
                    yield text[start:end]
                start, seen = piece.start(), set()
            end = piece.end()
            seen.add(plain)
        if end:
            yield text[start:end]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row for each licence statement: ``doc_id``, ``license``, ``version``, ``statement``, ``saved`` and ``differences``.

    Whole texts are read. A statement of several licences has a row for each. Null and empty texts have no statements;
    repeated rows and repeated statements each count. Other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for statement in matcher.statements(text):
                    found += [(doc_id, name, version, statement.strip(), saved, [*matcher.differences(_plain(statement), name)])
                              for name, saved, version in matcher.matches(statement)]
            yield pd.DataFrame(found, columns=["doc_id", "license", "version", "statement", "saved", "differences"]).astype({"doc_id": "Int64"})

    return (documents.where(F.col("text").isNotNull()).select("doc_id", "text")
            .mapInPandas(scan, "doc_id long, license string, version string, statement string, saved double, differences array<string>"))
