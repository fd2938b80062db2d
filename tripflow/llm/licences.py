"""Find documents and lines that are a known licence text, word for word.

Texts are brought to a canonical form in which case, punctuation, white space,
copyright notices and equivalent spellings make no difference.  The digest of
the whole canonical text is then looked up among those of known licences.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small

#: Spellings that licence matching treats as equal: found, replaced by.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("sublicence", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"), ("authorisation", "authorization"), ("authorised", "authorized"),
    ("favour", "favor"), ("https", "http"), ("initialise", "initialize"), ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"), ("organisation", "organization"), ("per cent", "percent"),
    ("sub license", "sublicense"), ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
]

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Full texts, one file each, named by SPDX identifier and, after "~", the wording.
TEXT_FOLDER = Path(__file__).with_name("licence_texts")

#: Titles that often stand above a text which does not begin with one.
TITLES = {
    "MIT": ["The MIT License", "MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License", "The zlib License"],
}

#: The usual one-line notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"),
]


def full_texts() -> list[tuple[str, str]]:
    """The full texts that ship with the library, by SPDX identifier."""
    files = sorted(TEXT_FOLDER.glob("*.txt"))
    return [("MIT", MIT_TEXT), ("ISC", ISC_TEXT), *((file.stem.split("~")[0], file.read_text("utf-8")) for file in files)]


def known_licences() -> list[tuple[str, str]]:
    """Full texts in their usual forms, and one-line notices, by SPDX identifier.

    A text may have a title, lack what follows its terms, have its items
    numbered or not, and stand on one line.
    """
    known = list(NOTICES)
    for licence, text in full_texts():
        forms = [text]
        if terms := re.match(r"(?s)(.*)\n *END OF TERMS AND CONDITIONS|(.*)\nADDENDUM: How to use", text):
            forms += [terms[0].removesuffix("ADDENDUM: How to use"), terms[1] or terms[2]]
        if licence.startswith("BSD"):
            forms.append(re.sub(r"(?m)^[ *]*[0-9]\.", "", text))
        forms += [f"{title}\n{form}" for title in TITLES.get(licence, []) for form in forms]
        known += [(licence, form) for form in forms] + [(licence, " ".join(form.split())) for form in forms]
        suffixes = ["", "-only", "-or-later"] if "GPL" in licence or "GFDL" in licence else [""]
        known += [(licence, f"SPDX-License-Identifier: {licence}{suffix}") for suffix in suffixes]
    return known


#: Words after "copyright" in running licence text, where a wrapped line can begin with it.
_NO_HOLDER = (r"(?:and|are|as|disclaimer|doctrines|for|holders?|if|in|interests?|is|laws?|licen[cs]es?|notices?|of|on|or|owners?|ownership|"
              r"permission|protection|resulting|statements?|to|treaty|treaties|the (?:library|program|software|work))\b")
#: A line that is a copyright notice: the word with a sign, a year or a holder, or a sign.
_NOTICE = (r"(?m)^[\t\x20]*(?:copyright(?:[\t\x20:,]*(?:\(c\)|[©0-9\[<])|[\t\x20:]+(?!" + _NO_HOLDER + r")\p{L})|©|"
           r"all rights reserved\.?[\t\x20]*$|\(c\)%s).*$")


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text's canonical form, which is empty for null and wordless texts.

    Copyright notices on lines of their own are dropped.  In a text with an
    item (b), a line that begins with (c) is a notice only if a year follows.
    """
    form = F.lower(F.coalesce(text, F.lit("")))
    form = (F.when(F.contains(form, F.lit("(b)")), F.regexp_replace(form, _NOTICE % r"[\t\x20]*(?:copyright|[0-9\[<])", " "))
            .otherwise(F.regexp_replace(form, _NOTICE % "", " ")))
    form = F.concat(F.lit(" "), F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for found, kept in EQUIVALENT_SPELLINGS:
        form = F.replace(form, F.lit(f" {found} "), F.lit(f" {kept} "))
    return F.coalesce(F.sha2(F.trim(form), 256), F.lit(""))


def known_digests(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct digests of ``(licence, text)`` pairs, the built-in list by default.

    Texts without words are left out, so no document without words matches.
    """
    texts = spark.createDataFrame(known_licences() if licences is None else licences, "licence string, text string")
    return (texts.select("licence", canonical_digest(F.col("text")).alias("digest")).filter(F.col("digest") != canonical_digest(F.lit("")))
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def licence_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document or line that is a known licence text in full.

    Columns: the id, ``line`` (0 for the whole document, else the line's
    number from 1), ``licence`` and ``digest``.  A document of one line is
    reported as a document and as a line.  Null and empty texts match nothing.
    """
    units = F.concat(F.array(F.col(text_col)), F.split(text_col, "\n"))
    return (docs.select(F.col(id_col), F.posexplode(units).alias("line", "_unit"))
            .withColumn("digest", canonical_digest(F.col("_unit"))).drop("_unit")
            .join(broadcast_if_small(known.select("digest", "licence")), "digest")
            .select(id_col, "line", "licence", "digest"))
