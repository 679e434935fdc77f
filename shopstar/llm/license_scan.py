"""Licence scan by digests of canonical texts.

A text is brought to one form: lower case, no punctuation, no copyright lines, one spelling
of words that licences spell in several ways. The digest of the whole form is then looked
up among the digests of known licences, so a match is exact up to those differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.license_texts import known_texts
from shopstar.sources.tables import read_table

COPYRIGHT_LINES = r"^(copyright (copyright|[0-9]|yyyy|year|by )|all rights reserved$)"
#: Spellings that licence texts use for the same word, without punctuation.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("non infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("honour", "honor"), ("authoris", "authoriz"), ("organis", "organiz"),
    ("merchantibility", "merchantability"), ("per cent", "percent"), ("https ", "http "),
)


def plain_lines(text: Column) -> Column:
    """Lines in lower case, with single spaces for punctuation, without copyright lines and empty ones."""
    marked = F.replace(F.replace(F.lower(text), F.lit("(c)"), F.lit("copyright ")), F.lit("©"), F.lit("copyright "))
    lines = F.split(F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " "), "\n", -1)
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINES))


def digest(plain: Column) -> Column:
    """Digest of a plain text after words of several spellings are brought to one."""
    for spelling, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.sha2(plain, 256)


def scan_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, license, notices)`` of every row: the licence that the whole text is, and those its lines name.

    ``known`` has ``license`` and ``text``, a fixed list small enough for every worker; if two
    licences have the same canonical text, the first by name counts. ``notices`` lists, in
    order, the licences whose known text is a whole line. A null or empty text has neither.
    A null id stays null with no notices; rows with the same id share their notices. Other
    columns are ignored, whatever their names.
    """
    listed = known.select("license", F.array_join(plain_lines(F.col("text")), " ").alias("plain")).where("plain <> ''")
    longest = 2 * listed.agg(F.coalesce(F.max(F.length("plain")), F.lit(0))).first()[0]  # other spellings are never so much longer
    digests = listed.groupBy(digest(F.col("plain")).alias("digest")).agg(F.min("license").alias("license"))
    rows = docs.select(F.col(id_column).alias("id"), plain_lines(F.col(text_column)).alias("lines"))
    parts = rows.select("id", F.posexplode_outer(F.concat(F.array(F.array_join("lines", " ")), "lines")).alias("place", "plain"))
    named = parts.where(F.length("plain").between(1, longest)).select("id", "place", digest(F.col("plain")).alias("digest"))
    matched = named.join(F.broadcast(digests), "digest").groupBy("id").agg(
        F.min(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.col("license")))).alias("notices"),
    )
    found = docs.select(F.col(id_column).alias("id")).join(matched, "id", "left")
    return found.select(F.col("id").alias(id_column), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents consist of or name in a line of their own."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    return scan_licenses(read_table(spark, sf_dir, "documents"), known)
