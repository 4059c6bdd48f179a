"""Recognising licence texts by the digest of their canonical form.

Two copies of a licence differ in case, line breaks, punctuation, spelling and
the line naming the copyright holder. :func:`canonical` removes those
differences, so that a copy has the digest of the known text.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.llm.frames import whole_text

#: Full texts, one file for each licence, named by its SPDX identifier. They are
#: 0BSD, Apache 2.0, Artistic 1.0 (Perl), BSD with two and three clauses, CC0, GFDL
#: 1.2 and 1.3, GPL 1 to 3, ISC, LGPL 2 to 3, MIT, and MPL 1.1 and 2.0. A text alone
#: doesn't say whether later versions may be used, so the GNU ones are named "only".
TEXTS = Path(__file__).with_name("license_texts")
#: What follows this line tells how to apply a licence, and many copies leave it out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Sentences that put a work under a licence, and its SPDX identifier.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}

#: The largest catalogue of known licences that is sent to every task.
MAX_KNOWN = 5000

#: Spellings that count as the same, after lower-casing.
SAME_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "organisations": "organizations",
    "authorised": "authorized",
    "noninfringement": "non infringement",
}


def canonical(text: Column) -> Column:
    """A text without copyright lines, case, punctuation and spelling variants.

    A copyright line starts with "copyright" or its sign and names a year, a
    holder in angle brackets or the sign ``(c)``. Words end up separated by
    single spaces.
    """
    plain = F.lower(text)
    plain = F.regexp_replace(plain, r"(?m)^[^\p{L}\n©]*(copyright|©)[^\n]*(\(c\)|©|<|\d{4})[^\n]*$", " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    return F.btrim(reduce(lambda t, pair: F.regexp_replace(t, rf"\b{pair[0]}\b", pair[1]), SAME_WORDS.items(), plain))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _editions(text: str) -> set[str]:
    """A full text as it is copied: with or without what follows the terms, with new or old web addresses."""
    terms, end, _ = text.partition(END_OF_TERMS)
    return {x for whole in (text, terms + end) for x in (whole, whole.replace("https://", "http://"))}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences this package knows: license, digest. One row for each edition of a text in ``TEXTS`` and each notice.

    Other licences, and editions with other words such as a former postal
    address, are not known; a catalogue with more can be given to
    :func:`scan_licenses`.
    """
    rows = [(path.stem, text) for path in sorted(TEXTS.glob("*.txt")) for text in sorted(_editions(path.read_text(encoding="utf-8")))]
    rows += [(name, notice) for notice, name in NOTICES.items()]
    return spark.createDataFrame(rows, "license string, text string").select("license", digest(F.col("text")).alias("digest"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``license_digest``, ``license`` and ``license_notices``.

    ``license`` names the known licence that the entire text is a copy of, else
    null. ``license_notices`` lists, sorted and without repeats, the licences
    that single lines of a text state in full. Missing, empty and
    punctuation-only texts match nothing. If two known texts have one digest,
    the first name counts. Repeated rows get equal answers, and other columns
    stay, except earlier ones with these three names.

    ``known`` (license, digest) is a catalogue of at most ``MAX_KNOWN`` rows,
    which is checked. So it can be sent to every task for the join on digests,
    and the texts are never shuffled.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    rows = known.where("digest IS NOT NULL").groupBy("digest").agg(F.min("license").alias("license")).limit(MAX_KNOWN + 1).collect()
    if len(rows) > MAX_KNOWN:
        raise ValueError(f"more than {MAX_KNOWN} known licences")
    catalogue = docs.sparkSession.createDataFrame(rows, "license_digest string, license string")
    pairs = [F.lit(value) for row in rows for value in row]
    names = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    body = whole_text(text)
    notices = F.transform(
        F.filter(F.split(body, "\n"), lambda line: line.rlike("(?i)licen[cs]e")),
        lambda line: F.try_element_at(names, digest(line)),
    )
    found = docs.drop("license").withColumns(
        {"license_digest": digest(body), "license_notices": F.array_sort(F.array_distinct(F.array_compact(notices)))}
    )
    return found.join(F.broadcast(catalogue), "license_digest", "left")
