"""License notices in texts: found by how well a license's wording compresses them, and confirmed word by word.

Texts are cut into short blocks of words that overlap, whatever their lines.
Every block is compressed by itself and with each wording as a dictionary; where
a wording makes it smaller, the block is a candidate for that license.  From the
largest reduction on, text and wording are then compared around the pieces that
they share.  A notice may differ from a wording in a few words, so if the wording
is cut into one piece more than that, at least one piece stands in the text
unchanged.  Of notices that overlap, the one that shares most words with its
wording counts.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation; either version {1} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} "
    "along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission. "
)
_BSD_REST = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: Short wordings by which works name their license, and the standard notices in full.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-2-Clause", _BSD + _BSD_REST),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_REST),
    *[(spdx, _GNU.format(name, version)) for spdx, name, version in _GNU_LICENSES],
    *[(spdx, (_GNU + _GNU_REST).format(name, version)) for spdx, name, version in _GNU_LICENSES],
]
#: What every wording says somewhere; the words may stand on two lines.
_SPEAKS = r"(?i)licen[sc]e|permission\W+is\W+hereby|redistribution\W+and\W+use|public\W+domain"
#: Differing words allowed per word of the wording.
DIFFERENCE = 0.2
#: Words of a text held at once.
PART = 10_000
#: Words per block that is compressed; every second half of one starts the next.
BLOCK = 32

_WORDS = re.compile(r"\w+(?:[.-]+\w+)*")
_STOP = re.compile(r"[^\w\s]?")
#: Names, versions and variants such as BY-NC are the license itself; where one is missing, it's no slip.
_NAMES = re.compile(r"\d[\d.]*$|cc|mit$|apache$|mozilla$|gnu$|library$|lesser$|affero$")


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _compare(wording: list[str], words: list[str]) -> tuple[int, int, list[str], int] | None:
    """(first word, end, missing words, number of added words) of the part of ``words`` that is closest to ``wording``."""
    same = SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks()[:-1]
    best, score, first = (0, 0, 0), 0, 0
    for i, run in enumerate(same):
        between = run.b - same[i - 1].b - same[i - 1].size if i else 0
        score, first = (score - between, first) if score > between else (0, i)
        score += run.size
        best = max(best, (score, first, i + 1), key=lambda b: b[0])
    runs = same[best[1] : best[2]]
    if not runs:
        return None
    missing, a = [], 0
    for run in runs:
        missing += wording[a : run.a]
        a = run.a + run.size
    first, end = runs[0].b, runs[-1].b + runs[-1].size
    return first, end, missing + wording[a:], end - first - sum(run.size for run in runs)


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """Compresses text that has ``words`` before it; lower levels overlook short matches."""
    wording = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if words else None
    return zstandard.ZstdCompressor(level=12, dict_data=wording, write_content_size=False)


class Matcher:
    """Finds WORDINGS in texts."""

    def __init__(self):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.primed = [
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(w.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for _, w in WORDINGS
        ]
        self.wordings = [_words(w) for _, w in WORDINGS]
        every = [word for wording in self.wordings for word in wording]
        #: Compress words by themselves, by all wordings, and by each.
        self.alone, self.by_all, *self.by_each = (_compressor(words) for words in ([], every, *self.wordings))
        self.names = [{w for w in ws if _NAMES.match(w) or ("cc" in ws and w.startswith("by"))} for ws in self.wordings]
        self.slips = [int(DIFFERENCE * len(w)) for w in self.wordings]
        self.pieces = [defaultdict(list) for _ in WORDINGS]  # by their first two words: (piece, place in the wording)
        for i, (wording, slips) in enumerate(zip(self.wordings, self.slips)):
            edges = [len(wording) * k // (slips + 1) for k in range(slips + 2)]
            for low, high in zip(edges, edges[1:]):
                self.pieces[i][tuple(wording[low : low + 2])].append((wording[low:high], low))
        #: Words that two parts share: as many as the longest notice can have, with its surroundings.
        self.overlap = max(len(w) + 2 * s for w, s in zip(self.wordings, self.slips))

    def _parts(self, text: str) -> Iterator[tuple[list[str], list[tuple[int, int]]]]:
        """The words of each part, and their places in ``text``."""
        words, places = [], []
        for m in _WORDS.finditer(text):
            if len(words) == PART:
                yield words, places
                words, places = words[-self.overlap :], places[-self.overlap :]
            words.append(m[0].lower())
            places.append(m.span())
        yield words, places

    def _candidates(self, words: list[str]) -> list[tuple[int, int, int]]:
        """(bytes saved, first word, wording) of every block that a wording compresses, the largest reduction first."""
        found = []
        for start in range(0, max(len(words) - BLOCK // 2, 1), BLOCK // 2):
            block = " ".join(words[start : start + BLOCK]).encode("utf-8", "replace")
            size = len(self.alone.compress(block))
            if len(self.by_all.compress(block)) < size:
                found += [(size - len(c.compress(block)), start, i) for i, c in enumerate(self.by_each)]
        return sorted((f for f in found if f[0] > 0), key=lambda f: (-f[0], f[1:]))

    def _confirmed(self, text: str) -> Iterator[tuple[int, int, int, int, int]]:
        """(shared words less differing ones, start, end, wording, differing words) of all candidates that are close to their wording."""
        for words, places in self._parts(text):
            tried, done = set(), defaultdict(list)
            for _, start, i in self._candidates(words):
                wording, slips, pieces = self.wordings[i], self.slips[i], self.pieces[i]
                for at in range(start, min(start + BLOCK, len(words) - 1)):
                    for piece, low in pieces.get((words[at], words[at + 1]), ()):
                        if (i, at - low) in tried or words[at : at + len(piece)] != piece or any(a <= at < b for a, b in done[i]):
                            continue
                        tried.add((i, at - low))
                        begin = max(0, at - low - slips)
                        found = _compare(wording, words[begin : at - low + len(wording) + slips])
                        if not found or len(found[2]) + found[3] > slips or not self.names[i].isdisjoint(found[2]):
                            continue
                        first, end, missing, added = found
                        different = len(missing) + added
                        done[i].append((begin + first, begin + end))
                        last = places[begin + end - 1][1]
                        yield len(wording) - different, places[begin + first][0], _STOP.match(text, last).end(), i, different

    def notices(self, text: str) -> list[tuple[int, int, str, float, int]]:
        """(start, end, license, part of the size saved, differing words) of every notice in ``text``, in order."""
        kept: list[tuple[int, int, int, int]] = []
        for _, start, end, i, n in sorted(set(self._confirmed(text)), key=lambda c: (-c[0], c[1:])):
            at = bisect(kept, (start, end, i, n))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, i, n))
        return [(start, end, WORDINGS[i][0], self._saved(text[start:end], i), n) for start, end, i, n in kept]

    def _saved(self, notice: str, i: int) -> float:
        data = notice.encode("utf-8", "replace")
        return 1 - len(self.primed[i].compress(data)) / len(self.plain.compress(data))


def _notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = Matcher()
    for batch in batches:
        rows = [(doc_id, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for found in matcher.notices(text.as_py())]
        types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64()
        columns = zip(*rows) if rows else ((),) * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "end", "license", "saved", "n_different"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices in ``docs`` (doc_id, text), one row each.

    Returns doc_id, start and end of the notice (code points, end exclusive),
    license (SPDX name), saved (part of the compressed size) and n_different
    (words that differ from the wording; 0 is an exact notice).  Null, empty
    and other texts without a notice give no row; a notice that stands twice
    gives two.
    """
    return docs.select("doc_id", "text").filter(F.col("text").rlike(_SPEAKS)).mapInArrow(
        _notices, "doc_id long, start long, end long, license string, saved double, n_different long"
    )
