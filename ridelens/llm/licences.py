"""Licence texts and notices inside documents, by the Dice coefficient of their word pairs.

A licence can stand anywhere in a document. Some pairs of each template, of which every
similar passage holds at least one, show where it may begin and end; the words between
are compared with the template. Texts without any of a few telling words of the
templates are passed over. Everything is column expressions.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.9

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the License."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_header(name: str, version: str, later: bool) -> str:
    """The usual notice at the top of a source file."""
    terms = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    return (
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
        f"Free Software Foundation; {terms}. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        f"without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )


def _full_text(name: str) -> str:
    return (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")


#: Templates by SPDX identifier: full texts, the usual file headers, and the notices that name a licence.
TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    *[
        (f"{short}-{version}{'.0' if len(version) == 1 else ''}-{'or-later' if later else 'only'}", _gnu_header(name, version, later))
        for short, name, versions in (
            ("GPL", "General Public License", "23"), ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", "3")
        )
        for version in versions for later in (True, False)
    ],
    ("Apache-2.0", _full_text("Apache-2.0")),
    ("GPL-2.0-only", _full_text("GPL-2")),
    ("GPL-3.0-only", _full_text("GPL-3")),
    ("LGPL-2.1-only", _full_text("LGPL-2.1")),
    ("LGPL-3.0-only", _full_text("LGPL-3")),
    ("MPL-2.0", _full_text("MPL-2.0")),
)
#: A place where a template may begin is one number: the template's, times this, plus the position shifted to stay positive.
_PLACES, _SHIFT = 1 << 40, 1 << 24


def word_pairs(text: str) -> list[str]:
    """Pairs of neighbouring words in order, lower-cased and without punctuation."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def anchors(templates: list[list[str]], similarity: float) -> dict[str, list[int]]:
    """Pairs that show where a template may begin, with the number of that place for a pair at position 0.

    Of each template more pairs are taken than a similar passage can lack, rare and long ones first.
    """
    found: dict[str, list[int]] = {}
    for k, pairs in enumerate(templates):
        often = Counter(pairs)
        n = int(len(often) * (1 - similarity / (2 - similarity)) + 1e-9) + 1
        chosen = set(sorted(often, key=lambda pair: (often[pair], -len(pair), pair))[:n])
        for at, pair in enumerate(pairs):
            if pair in chosen:
                found.setdefault(pair, []).append(k * _PLACES + _SHIFT - at)
    return found


def telling_words(templates: list[list[str]], similarity: float) -> list[str]:
    """Words of which every passage holds at least one that is similar enough to any of the templates.

    A similar passage shares the share s / (2 - s) of a template's pairs at least. Words
    are chosen, long ones first, until more than the rest of each template's pairs hold one.
    """
    left = [set(pairs) for pairs in templates]
    spare = [len(pairs) * (1 - similarity / (2 - similarity)) + 1e-9 for pairs in templates]
    chosen: list[str] = []
    while uncovered := [pairs for pairs, n, all_pairs in zip(left, spare, templates) if len(all_pairs) - len(pairs) <= n]:
        gain = Counter(word for pairs in uncovered for pair in pairs for word in set(pair.split()))
        word = max(gain, key=lambda w: (len(w) > 5, gain[w], w))
        chosen.append(word)
        left = [{pair for pair in pairs if word not in pair.split()} for pairs in left]
    return chosen


def _apart(found: Column) -> Column:
    """The passages without those that overlap one with more in common with its template."""
    best_first = F.reverse(F.array_sort(found))
    none = F.slice(best_first, 1, 0)
    overlaps = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    return F.aggregate(best_first, none, lambda kept, x: F.when(F.exists(kept, lambda y: overlaps(x, y)), kept).otherwise(F.concat(kept, F.array(x))))


def licence_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY
) -> DataFrame:
    """Licences that passages of each document state: ``doc_id``, ``licence``, ``similarity`` and ``n_passages``.

    A passage is any run of words about as long as a template, wherever it stands. It
    counts if the Dice coefficient of their different word pairs is at least
    ``similarity``. Of passages that overlap, the one with most pairs in common with its
    template counts, then the closest, then the identifier last in the alphabet. Null
    and empty texts state nothing, and repeated rows add up.
    """
    known = [(licence, word_pairs(words)) for licence, words in templates]
    places = anchors([pairs for _, pairs in known], similarity)
    marks = telling_words([sorted(set(pairs)) for _, pairs in known], similarity)
    column = F.col(text)
    marked = reduce(or_, [F.contains(F.lower(column), F.lit(mark)) for mark in marks])
    # Words put in or left out move the end of a passage against its beginning, by so much at most.
    slack = [int(-(-len(pairs) * (2 - 2 * similarity) // similarity)) for _, pairs in known]
    table = [{"licence": name, "size": len(pairs), "slack": n, "pairs": sorted(set(pairs))} for (name, pairs), n in zip(known, slack)]
    table = F.from_json(F.lit(json.dumps(table)), "array<struct<licence:string,size:int,slack:int,pairs:array<string>>>")
    begins = F.from_json(F.lit(json.dumps(places)), "map<string,array<bigint>>")
    words = F.split(F.trim(F.regexp_replace(F.lower(column), "[^\\p{L}\\p{N}]+", " ")), " ")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    hits = F.filter(F.transform("pairs", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))), lambda x: x["pair"].isin(list(places)))
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform("hits", lambda x: F.transform(F.element_at(begins, x["pair"]), lambda place: place + x["at"])))))

    def template(start: Column) -> Column:
        return F.get(table, F.floor(start / _PLACES).cast("int"))

    def spans(start: Column, nth: Column) -> Column:
        """Where a passage that begins here can end. Starts are in order and differ, so the near ones are neighbours."""
        reach = template(start)["slack"]
        first = F.greatest(nth + 1 - reach, F.lit(1))
        near = F.filter(F.slice("starts", first, 2 * reach + 1), lambda x: F.abs(x - start) <= reach)
        return F.transform(F.array_distinct(F.array(start, F.array_min(near), F.array_max(near))), lambda end: F.struct(
            start.alias("start"),
            F.greatest(start % _PLACES - _SHIFT, F.lit(0)).cast("int").alias("first"),
            (F.least(end % _PLACES - _SHIFT + template(start)["size"], F.size("pairs")) - 1).cast("int").alias("last"),
        ))

    def scored(span: Column) -> Column:
        passage = F.array_distinct(F.slice("pairs", span["first"] + 1, span["last"] - span["first"] + 1))
        # One struct holds what both figures need, so that a passage is compared once.
        sizes = F.struct(F.size(F.array_intersect(passage, template(span["start"])["pairs"])).alias("common"), F.size(passage).alias("size"))
        return F.struct(sizes.alias("sizes"), span.alias("span"))

    def rated(x: Column) -> Column:
        fits = template(x["span"]["start"])
        dice = 2 * x["sizes"]["common"] / (x["sizes"]["size"] + F.size(fits["pairs"]))
        return F.struct(
            x["sizes"]["common"].alias("common"), dice.alias("similarity"), fits["licence"].alias("licence"),
            x["span"]["first"].alias("first"), x["span"]["last"].alias("last"),
        )

    # A document's words stay in its one row: only the passages that are similar enough leave it.
    passages = F.filter(F.flatten(F.transform("starts", spans)), lambda x: x["last"] >= x["first"])
    return (
        docs.where(marked)
        .select(F.col(doc_id).alias("doc_id"), words.alias("words"))
        .select("doc_id", pairs.alias("pairs"))
        .withColumn("pairs", F.filter("pairs", lambda pair: pair.isNotNull()))
        .withColumn("hits", hits).where(F.size("hits") > 0)
        .select("doc_id", "pairs", starts.alias("starts"))
        .select("doc_id", "pairs", passages.alias("passages"))
        .select("doc_id", F.transform("passages", scored).alias("passages"))
        .select("doc_id", F.filter(F.transform("passages", rated), lambda x: x["similarity"] >= similarity).alias("found"))
        .select("doc_id", F.explode(_apart(F.col("found"))).alias("best"))
        .groupBy("doc_id", F.col("best.licence").alias("licence"))
        .agg(F.max("best.similarity").alias("similarity"), F.count("*").alias("n_passages"))
    )
