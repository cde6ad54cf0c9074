"""Texts that are a known licence from beginning to end.

Licence files differ in case, punctuation, line breaks, spelling and the
copyright line, but not in their words. Texts are brought to one form and
looked up by digest, so no text is compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.license_texts import KNOWN_LICENSES

#: Spellings that count as the same word.
EQUIVALENTS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
               "sub license": "sublicense", "sub licence": "sublicense", "sub licenses": "sublicenses",
               "sublicences": "sublicenses", "sub licensed": "sublicensed", "sublicenced": "sublicensed",
               "sub licensing": "sublicensing", "sub licensable": "sublicensable", "authorisation": "authorization",
               "favour": "favor", "non infringement": "noninfringement", "copyright holder": "copyright owner",
               "copyright holders": "copyright owners", "merchantibility": "merchantability"}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(copyright\s*(\(c\)|©|<|\[|\d{4})|\(c\)\s*\d{4}|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """Words in lower case with single spaces, without copyright lines."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    form = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in EQUIVALENTS.items():
        form = F.replace(form, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(form)


def find_licenses(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known: dict[str, str] = KNOWN_LICENSES) -> DataFrame:
    """(doc_id, digest, license) per row of ``docs``: the name of the licence
    that the whole text is, or null. Null texts count as empty and match none."""
    names = spark.createDataFrame(list(known.items()), "license string, text string") \
        .select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.sha2(canonical(F.coalesce(text_col, F.lit(""))), 256).alias("digest")) \
        .join(F.broadcast(names), "digest", "left").select("doc_id", "digest", "license")
