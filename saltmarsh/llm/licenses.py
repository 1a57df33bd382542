"""Recognise licence texts by the digest of a canonical form.

The canonical form has no case, punctuation or copyright lines, and one spelling for words that
licences spell in several ways; who may not be named in advertisements doesn't count. Texts whose digests are equal are the same licence, however they
are wrapped and whoever holds the copyright, so one hash join finds them all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.license_texts import LICENSE_TEXTS

# Spellings that count as equal: each left one becomes the right one.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("merchantibility", "merchantability"),
    ("favour", "favor"), ("organisation", "organization"), ("authoris", "authoriz"), ("whilst", "while"), ("https", "http"),
)
# Words that follow "copyright" or "(c)" where a sentence of a licence goes on in a new line.
_GOES_ON = (
    r"also|and|are|disclaimers?|doctrines|holders?|if|in|including|interests?|is|laws?|licen[cs]es?|like|lines?|more|notices?|of|on|or|owners?|ownership"
    r"|patents?|permission|resulting|statements?|the (?:library|licen[cs]es|program|software|work)|then|those|to|treaty|under|you must|representations"
)
COPYRIGHT_LINE = rf"""^\W*(?:(?:copyright(?!\w|\s*[,;.)"”'’])|\(c\))(?!\W+(?:{_GOES_ON})\b)|©|all rights reserved(?!\w))"""
# The clause that keeps the names of an organisation and its contributors out of advertisements.
_NAMED = r"neither the names? of (?:\S+ ){1,30}?nor the names? of (?:its|their|other|any) contributors"
_UNNAMED = "neither the name of the copyright holder nor the names of its contributors"


def _line(line: Column) -> Column:
    """Canonical form of one line: its words with single spaces, empty for a copyright line."""
    low = F.lower(line)
    plain = F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", " "))
    for one, other in SPELLINGS:
        plain = F.replace(plain, F.lit(one), F.lit(other))
    return F.when(low.rlike(COPYRIGHT_LINE), "").otherwise(plain)


def _digests(text: Column) -> Column:
    """Digests of the whole text and of each of its lines."""
    lines = F.filter(F.transform(F.split(text, r"\R"), _line), lambda line: line != "")
    # Spellings may be split by a line break, so they are made equal in the joined text as well.
    whole = F.array_join(lines, " ")
    for one, other in SPELLINGS:
        whole = F.replace(whole, F.lit(one), F.lit(other))
    whole = F.when(whole.contains("neither the name"), F.regexp_replace(whole, _NAMED, _UNNAMED)).otherwise(whole)
    entry = lambda form, is_whole: F.struct(F.unhex(F.sha2(form, 256)).alias("digest"), F.lit(is_whole).alias("whole"))
    return F.concat(F.array(entry(whole, True)), F.transform(lines, lambda line: entry(line, False)))


def find_licenses(
    docs: DataFrame, known: Iterable[tuple[str, str]] = LICENSE_TEXTS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The known licences that a document consists of, or states in a line of its own.

    Returns ``doc_id, license_id, whole_text, places``: whether the entire text is the licence, and
    how many lines are. ``known`` is a list of identifiers with texts, short enough for every task.
    A NULL or blank text states nothing. Rows that repeat an id are taken together, and so are
    those with a NULL id. Other columns are not read.
    """
    listed = docs.sparkSession.createDataFrame(list(known), "license_id string, text string")
    listed = listed.select("license_id", F.element_at(_digests(F.col("text")), 1)["digest"].alias("digest")).distinct()
    found = docs.select(F.col(doc_id).alias("doc_id"), F.explode(_digests(F.col(text))).alias("part"))
    found = found.select("doc_id", "part.digest", "part.whole").join(F.broadcast(listed), "digest")
    places = F.sum(F.when(F.col("whole"), 0).otherwise(1))
    return found.groupBy("doc_id", "license_id").agg(F.max("whole").alias("whole_text"), places.alias("places"))
