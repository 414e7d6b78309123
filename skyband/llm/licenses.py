"""Documents that are the text of a known licence.

Copies of a licence differ in case, punctuation, line breaks, copyright lines
and a few spellings. After these are made alike, equal licences have equal
digests, so a join on the digest of the whole text finds them. Single lines
and paragraphs, such as the notice under an article or at the head of a source
file, are looked up in the same way. The known texts lie in ``license_texts``.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, same

#: Spellings that count as equal; the first is replaced by the second.
SPELLINGS = (
    ("&", " and "), ("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
    ("merchantibility", "merchantability"), ("holder", "owner"), ("https://", "http://"),
)

#: Lines that only name the owner or claim rights: the sign or word, then a year, a sign or a name in capitals.
#: Terms of a licence that a line break puts first, such as "copyright notice", are no names.
COPYRIGHT_LINES = (
    r"(?m)^[^\p{L}\p{N}(©\n]*(?:(?i:copyright\s*(?:\(c\)|©)?|\(c\)|©)\s*(?:[\d<\[{]|(?i:\(c\))|©).*"
    r"|(?i:copyright)[ \t]+(?!(?i:notices?|holders?|owners?|licen[sc]es?|laws?|and|or|in|on|of|is|as|for|to|by|treaty|status"
    r"|interests?|statements?|disclaimers?|permission|protection|rights?)\b)\p{Lu}.*|(?i:all rights reserved)\W*)$")

#: Lines without words stand between paragraphs, comment signs or not.
PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*\n)+"

#: How a notice may lead to the name of its licence; all of these count as equal.
GRANT = (r"^(?:(?:this|the|all) (?:\p{L}+ ){1,4}(?:is|are) )?(?:made )?(?:licensed|released|distributed|available|published|provided)"
         r" under (?:the terms of )?(?:the |an? )?")

#: Where the Free Software Foundation has been; its licences differ in this only.
FSF_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
FSF_FORMER = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
              "675 Mass Ave, Cambridge, MA 02139, USA")


def _versions(text: str) -> list[str]:
    """A licence as it is passed on: whole or without its appendix, with any address, with or without item numbers."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    cut = [text, terms + end, terms] if end else [text]
    moved = [re.sub(FSF_ADDRESS, a, t) for t in cut for a in FSF_FORMER]
    plain = [re.sub(r"(?m)^\s*\d\. ", "", t) for t in cut]
    return list(dict.fromkeys([*cut, *moved, *plain]))


def _known_texts() -> tuple[tuple[str, str], ...]:
    """The texts in ``license_texts``, bare and under their titles.

    A file is named after its licence; what follows a ``~`` tells editions of it apart.
    """
    folder = files("skyband.llm") / "license_texts"
    titles = {}
    for row in (folder / "names.tsv").read_text("utf-8").splitlines():
        name, *known = row.split("\t")
        titles.setdefault(name, []).extend(known)
    found = {}
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            found.setdefault(file.name[:-4].split("~")[0], []).append(file.read_text("utf-8"))
    out = []
    for name in titles:
        for text in (v for t in found.get(name, []) for v in _versions(t)):
            out.append((name, text))
            if len(text) < 5000:
                out += [(name, f"{the}{title}\n{text}") for title in titles[name] for the in ("", "The ")]
    return tuple(out)


def _known_notices() -> tuple[tuple[str, str], ...]:
    """Standard notices, and the grant under every name of a licence."""
    folder = files("skyband.llm") / "license_texts"
    out = [tuple(row.split("\t")) for row in (folder / "notices.tsv").read_text("utf-8").splitlines()]
    for row in (folder / "names.tsv").read_text("utf-8").splitlines():
        name, *known = row.split("\t")
        out.append((name, f"SPDX-License-Identifier: {name}"))
        out += [(name, f"Licensed under {k}") for k in known]
    return tuple(out)


#: Known texts by SPDX name: whole licences, then notices.
KNOWN_TEXTS = _known_texts() + _known_notices()


def _alike(text: Column) -> Column:
    """A text in lower case with one spelling and without copyright lines; its lines stay apart."""
    bare = F.lower(F.regexp_replace(text, COPYRIGHT_LINES, ""))
    return reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), SPELLINGS, bare)


def _words(alike: Column) -> Column:
    """The words of a text, whatever stands between them."""
    return F.trim(F.regexp_replace(alike, r"[^\p{L}\p{N}]+", " "))


def _digest(words: Column) -> Column:
    """SHA-256 under which a text is looked up; a notice has the same for every way to say "licensed under"."""
    return F.sha2(F.regexp_replace(words, GRANT, "licensed under "), 256)


def known_digests(spark: SparkSession, texts: tuple = KNOWN_TEXTS) -> DataFrame:
    """``digest`` and ``license`` of the known texts."""
    rows = spark.createDataFrame(pa.table({"license": [n for n, _ in texts], "text": [t for _, t in texts]}))
    return rows.groupBy(_digest(_words(_alike(F.col("text")))).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``digest``, ``license`` and ``notices`` of every row of ``docs``.

    ``license`` names the known licence that the whole text is, else null.
    ``notices`` lists, sorted and once each, the licences that a single line or
    paragraph of the text names. A null text has a null digest and no notices. Repeated rows
    are all returned, and other columns are ignored. ``known`` (``digest``,
    ``license``) replaces the built-in licences.
    """
    stage = Stage(docs.sparkSession, "licenses")
    known = F.broadcast(known if known is not None else known_digests(docs.sparkSession))
    alike = docs.select("doc_id", F.xxhash64("text").alias("version"), _alike(F.col("text")).alias("alike"))
    whole = alike.select("doc_id", "version", _words(F.col("alike")).alias("words")) \
        .select("doc_id", "version", F.sha2("words", 256).alias("digest"), _digest(F.col("words")).alias("key")) \
        .join(known.withColumnRenamed("digest", "key"), "key", "left")
    paragraphs = F.filter(F.split("alike", PARAGRAPH_BREAK), lambda p: F.contains(p, F.lit("\n")))
    passages = alike.select("doc_id", "version", F.explode(F.concat(F.split("alike", "\n"), paragraphs)).alias("passage")) \
        .where("passage <> ''")
    notices = passages.select("doc_id", "version", _digest(_words(F.col("passage"))).alias("digest")).join(known, "digest") \
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    notices = stage(notices, "notices").withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return whole.join(notices, same(F.col("doc_id"), F.col("_id")) & (F.col("version") == F.col("_version")), "left") \
        .select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
