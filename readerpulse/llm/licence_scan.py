"""Licence texts and notices, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line, not in wording. `canonical` removes those differences, so
that a text can be looked up as a whole among the digests of known licences,
with a hash join. Looked up are each document, each of its lines, because most
documents carry a one-line notice only, and each block of comment lines, where
source code carries its licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: SPDX identifier and the names by which notices refer to a licence.
NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}
#: Wordings of a notice around a licence's name.
NOTICES = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This file is licensed under {}",
    "This software is released under {}",
    "This project is licensed under {}",
    "SPDX-License-Identifier: {}",
)
#: What may follow the SPDX identifier of a GNU licence.
GNU_RANGES = ("-only", "-or-later")
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
#: Whole texts of short licences, which often stand below a heading. Those of long ones are files in `licences`.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER,
    "Unlicense": """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors
of this software dedicate any and all copyright interest in the
software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this
software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org/>
""",
}
#: What wordings are told by before any digest is taken, in lower case. None spans a separator or a spelling that varies.
ANCHORS = ("licen", "permission", "redistribution", "released", "distributed", "apache", "mozilla", "creative", "gnu", "mpl", "cc0", "cc")
#: Anchors that many words hold, and how they look as words of their own.
WORDS = {"cc": "cc(?![a-z0-9])(?<![a-z0-9]cc)"}
#: How a comment line begins in common programming languages, or goes on within a block comment.
COMMENT = r"^\s*(?:#|//|/?\*|;|--|%)"
#: Spellings that count as equal, as pattern and replacement, on lower-case text with single spaces.
SPELLINGS = (
    (r"\blicence", "license"),
    (r"\b(?:version|v) ?(?=\d)", ""),
    (r"\b(\d+) 0\b", "$1"),
    (r"\b(?:the|a|an) ", ""),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bsub license", "sublicense"),
    (r"\bcopyright (?:owner|holder)s?\b", "copyright holder"),
    (r"\bneither name of (?:(?!neither name of ).)+? nor names of (?:its )?contributors\b", "neither name of copyright holder nor names of its contributors"),
    (r"\bhttps\b", "http"),
)


def canonical(text: Column | str) -> Column:
    """Lower case, copyright lines removed, equal spellings unified, only letters and digits with single spaces. Empty for null."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    column = F.regexp_replace(F.lower(column), r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\p{L}\n]*(?:\(c\)|©|\d)[^\n]*$|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\n]*$", " ")
    column = F.trim(F.regexp_replace(column, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in SPELLINGS:
        column = F.regexp_replace(column, pattern, replacement)
    return column


def _holds(small: Column | str, word: str) -> Column:
    held = F.contains(small, F.lit(word))
    return held & F.regexp_like(small, F.lit(WORDS[word])) if word in WORDS else held


def anchor(known: Column | str) -> Column:
    """The first of `ANCHORS` in a canonical wording. Without one it is the empty string, which every text holds."""
    return F.coalesce(*(F.when(_holds(known, word), word) for word in ANCHORS), F.lit(""))


def holds_any(text: Column | str, anchors: Iterable[str]) -> Column:
    """Whether the text holds one of the anchors, in any case."""
    small = F.lower(text)
    held = F.lit(False)
    for word in anchors:
        held |= _holds(small, word)
    return held


def long_texts() -> list[tuple[str, str]]:
    """Licence and whole text of each file in `licences`, in all its printings.

    Those are the text as published, the same without its notes on how to apply
    it, and with the copyright line of those notes filled in.
    """
    found = []
    for file in (resources.files("readerpulse.llm") / "licences").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        filled = re.sub(r"(?m)^.*\[yyyy\].*$", "", text)
        found += [(file.name.removesuffix(".txt").split("_")[0], printing) for printing in dict.fromkeys((text, terms, terms + end, filled))]
    return found


def known_licences(spark: SparkSession, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Columns `licence`, `digest` and `anchor`, one row per known wording: notices, and whole texts with and without a heading."""
    notices = [(spdx, notice.format(name)) for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    notices += [(spdx, f"SPDX-License-Identifier: {spdx}{end}") for spdx in NAMES for end in ("", *(GNU_RANGES if "GPL" in spdx else ()))]
    headings = [(spdx, f"{heading}\n{text}") for spdx, text in texts.items() for heading in ("", *NAMES.get(spdx, ()), f"{spdx} License ({spdx})")]
    # The conditions of short licences are numbered or have bullets.
    headings += [(spdx, re.sub(r"(?m)^\d\. ", "", wording)) for spdx, wording in headings]
    known = spark.createDataFrame(notices + headings + long_texts(), "licence string, wording string").select("licence", canonical("wording").alias("known"))
    return known.select("licence", F.sha2("known", 256).alias("digest"), anchor(F.col("known")).alias("anchor")).distinct()


def comment_blocks(lines: Column) -> Column:
    """Array of (`line`, `unit`): the number of its first line, from 1, and the text of each run of two or more comment lines that leaves other lines over."""
    marked = F.transform(lines, lambda line: F.regexp_like(line, F.lit(COMMENT)))
    numbers = F.sequence(F.lit(1), F.size(lines))

    def is_comment(number: Column) -> Column:
        return F.coalesce(F.get(marked, number - 1), F.lit(False))

    firsts = F.filter(numbers, lambda n: is_comment(n) & ~is_comment(n - 1))
    lasts = F.filter(numbers, lambda n: is_comment(n) & ~is_comment(n + 1))
    lengths = F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), (last - first + 1).alias("length")))
    blocks = F.filter(lengths, lambda b: (b["length"] > 1) & (b["length"] < F.size(lines)))
    return F.transform(blocks, lambda b: F.struct(b["first"].alias("line"), F.array_join(F.slice(lines, b["first"], b["length"]), "\n").alias("unit")))


def find_licences(documents: DataFrame, licences: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document, line or comment block that is a known licence wording: id, `line` (from 1, the first of a block; 0 for the whole document) and `licence`.

    A document of one line is reported as a document. Null and empty texts have
    no licence. Repeated rows are reported once each. Only what has an anchor of
    some licence is digested.
    """
    anchors = [row.anchor for row in licences.select("anchor").distinct().collect()]
    likely = documents.where(holds_any(text, anchors)).select(F.col(id_column), F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"), F.split(text, "\n").alias("_lines"))

    def unit(line: Column, of: Column) -> Column:
        return F.struct(line.cast("int").alias("line"), of.alias("unit"))

    whole = F.array(unit(F.lit(0), F.col("_text")))
    lines = F.transform("_lines", lambda line, at: unit(at + 1, line))
    units = F.when(F.size("_lines") > 1, F.concat(whole, lines, comment_blocks(F.col("_lines")))).otherwise(whole)
    candidates = likely.select(id_column, "_row", F.inline(units)).where(holds_any("unit", anchors))
    digests = candidates.select(id_column, "_row", "line", F.sha2(canonical("unit"), 256).alias("digest"))
    # A block and its first line may both name the licence.
    return digests.join(licences.select("licence", "digest"), "digest").dropDuplicates(["_row", "line", "licence"]).select(id_column, "line", "licence")
