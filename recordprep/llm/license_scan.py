"""Recognising licences by a digest of their canonical text.

A text becomes canonical when claims of copyright are dropped, ASCII letters lower-cased,
equivalent spellings made one, and everything but letters and digits reduced to single
spaces.  Known licences go the same way, so one hash join on the digests finds
every text that is a licence from its first word to its last, however it is punctuated or wrapped.

Documents are looked up whole and line by line: a notice such as ``Released under
the MIT License.`` is a whole text of its own at the foot of many documents.
Null texts have no digest; texts without letters or digits have that of the empty text and match nothing.
"""

from __future__ import annotations

import functools
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.sources import read_table

#: Spellings that mean the same in licences, the one that is kept second.
SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("sub licence", "sublicense"), ("sub license", "sublicense"),
             ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"), ("https", "http"), ("merchantibility", "merchantability"),
             ("version 2 0", "version 2"), ("gnu gpl", "gnu general public license"))

#: Words with which a licence or notice begins; no holder's name goes on past them.
_OPENING = r"(?:permission\s+(?:is|to)\b|redistribution\s+and\b|everyone\s+is\b|(?:dual\s+)?licen[sc]ed\b|released\b|distributed\b|this\b|all\s+rights\b|spdx-)"
#: Words for a group of holders, and words that join names when another follows.
_GROUP = r"(?:contributors?|authors?|others|developers|team|project|members)\b\S*"
_LINK = rf"(?:and|the|of|by|for|its|other|individual|de|van|von)\s+(?=(?-i:\p{{Lu}})|{_GROUP}|(?:the|of|its|other|individual)\s)"
#: A word of a name: capitalised, a number, bracketed, or a lone one in small letters.
_NAME = rf"(?:(?-i:\p{{Lu}})\S*|[\d<(\[&\"'@]\S*|{_GROUP}|[\p{{L}}\d_-]+[.,]?(?=\s*(?:$|[<(]|all\s+rights)))"
#: A claim of copyright, with years, holder and "all rights reserved", but not what follows it. A holder ends with the sentence.
#: What repeats never gives back what it has matched, so the longest list of years and holders needs no deep stack.
COPYRIGHT_CLAIM = (r"(?i)(?<![\p{L}\d])(?:(?:copyright\s*(?:\(c\)|©|(?=\d{4}))|\(c\)\s*(?=\d{4})|©)[\s,]*(?:\d{4}[\s,–-]*(?:present\b[\s,]*)?)*+"
                   rf"(?:(?!(?<=\p{{L}}{{3}}[.;!?]\s)(?-i:\p{{Lu}}))(?!{_OPENING})(?:{_LINK}|{_NAME}(?:\s|$))\s*+)*+(?:all\s+rights\s+reserved\b)?|all\s+rights\s+reserved\b)")

#: Short notices that name a licence, with its SPDX identifier.
NOTICES = """
SELECT * FROM VALUES
  ('MIT', 'Released under the MIT License.'),
  ('MIT', 'Licensed under the MIT License.'),
  ('MIT', 'SPDX-License-Identifier: MIT'),
  ('Apache-2.0', 'Licensed under the Apache License, Version 2.0.'),
  ('Apache-2.0', 'Released under the Apache License, Version 2.0.'),
  ('Apache-2.0', 'SPDX-License-Identifier: Apache-2.0'),
  ('GPL-3.0-only', 'This work is licensed under the GNU General Public License, version 3.'),
  ('GPL-3.0-only', 'Licensed under the GNU GPL, version 3.'),
  ('GPL-3.0-only', 'SPDX-License-Identifier: GPL-3.0-only'),
  ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0.'),
  ('CC-BY-NC-4.0', 'This work is licensed under CC BY-NC 4.0.'),
  ('CC-BY-4.0', 'Licensed under CC BY 4.0.'),
  ('CC0-1.0', 'SPDX-License-Identifier: CC0-1.0')
AS notices(license, text)
"""

#: Licences in full by SPDX identifier; ``.regents`` marks the wording of the University of California.
LICENSES = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in (resources.files("recordprep.llm") / "licenses").iterdir() if file.name.endswith(".txt")}

#: The lines that usually stand above a licence, without which it is stored.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License"),
    "Apache-2.0": ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"),
    "CC0-1.0": ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0 1.0 Universal"),
    "GPL-1.0-only": ("GNU General Public License\nVersion 1, February 1989",),
    "GPL-2.0-only": ("GNU General Public License\nVersion 2, June 1991",),
    "GPL-3.0-only": ("GNU General Public License\nVersion 3, 29 June 2007",),
    "LGPL-2.0-only": ("GNU Library General Public License\nVersion 2, June 1991",),
    "LGPL-2.1-only": ("GNU Lesser General Public License\nVersion 2.1, February 1999",),
    "LGPL-3.0-only": ("GNU Lesser General Public License\nVersion 3, 29 June 2007",),
    "GFDL-1.2-only": ("GNU Free Documentation License\nVersion 1.2, November 2002",),
    "GFDL-1.3-only": ("GNU Free Documentation License\nVersion 1.3, 3 November 2008",),
    "MPL-1.1": ("Mozilla Public License\nVersion 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"),
    "Artistic-1.0-Perl": ('The "Artistic License"',),
}

#: The last line of a licence that advice on its use may follow.
LAST_LINE = "END OF TERMS AND CONDITIONS"


def canonical(line: Column) -> Column:
    """The words of one line in one spelling; without claims of copyright."""
    line = F.regexp_replace(line, COPYRIGHT_CLAIM, " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    return F.trim(functools.reduce(lambda t, s: F.replace(t, F.lit(f" {s[0]} "), F.lit(f" {s[1]} ")), SPELLINGS, words))


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, "\n"), canonical), lambda line: line != "")


def _digest(words: Column) -> Column:
    return F.sha2(words.cast("binary"), 256)


def _wordings() -> list[tuple[str, str]]:
    """Each licence with and without its usual titles, and with and without the advice behind its last line."""
    found = []
    for file, text in LICENSES.items():
        name = file.removesuffix(".regents")
        terms, last, _ = text.partition(LAST_LINE)
        for body in {text, terms, terms + last}:
            found += [(name, body), *((name, f"{title}\n{body}") for title in TITLES[name])]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, digest`` of the licences and notices above."""
    names, texts = zip(*_wordings())
    texts = spark.createDataFrame(pa.table({"license": names, "text": texts})).unionByName(spark.sql(NOTICES))
    return texts.select("license", _digest(F.array_join(_lines(F.col("text")), " ")).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, text_license, notices`` for each row of ``docs`` (``doc_id``, ``text``).

    ``text_sha256`` is the canonical digest of the whole text and ``text_license`` the licence that it is, else null;
    ``notices`` lists the licences that its single lines are or name, sorted.
    ``known`` has ``license`` and ``digest``; of several licences with one digest the first in order counts.
    """
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    docs = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _lines(F.col("text").cast("string")).alias("lines"))
    docs = docs.select("doc_id", "row", _digest(F.array_join("lines", " ")).alias("text_sha256"), F.explode_outer("lines").alias("line"))
    named = docs.withColumn("digest", _digest(F.col("line"))).join(known, "digest", "left")
    # the lines of a document are in one task, so that each sends a single row
    found = named.groupBy("doc_id", "row", "text_sha256").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = known.select(F.col("digest").alias("text_sha256"), F.col("license").alias("text_license"))
    return found.join(whole, "text_sha256", "left").select("doc_id", "text_sha256", "text_license", "notices")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents are or name."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
