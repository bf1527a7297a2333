"""Normalize and tokenize account descriptions for the text models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wording(description: Column) -> Column:
    """Normalize a description to lowercase words. Removing ticket numbers and dates makes many descriptions equal."""
    return F.trim(F.regexp_replace(F.lower(description), r"[^\p{L}\p{M}]+", " "))


def terms(text: Column) -> Column:
    """Extract distinct unigrams and bigrams from normalized text. Bigrams capture "back from" and "not coming"."""
    unigrams = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    bigrams = F.regexp_extract_all(text, F.lit(r"(?<!\S)(?=(\S+ \S+))"), 1)
    return F.array_union(unigrams, bigrams)
