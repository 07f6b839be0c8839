"""Text normalization and tokenization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column, keep_accents: bool = True) -> Column:
    """Lowercase and Unicode-normalize text so equivalent words compare equal, optionally stripping accents.

    Spark has no built-in Unicode normalization, so this uses the library's only Python UDF. The UDF is nested
    so that it is pickled by value and executors do not need the package installed.
    """
    form = "NFC" if keep_accents else "NFD"

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form).str.lower()

    return (
        normalize_udf(text)
        if keep_accents
        else F.regexp_replace(normalize_udf(text), r"\p{M}", "")
    )


def extract_words(text: Column, min_length: int = 1) -> Column:
    """Tokenize text into maximal runs of at least ``min_length`` Unicode letters, preserving order."""
    return F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_length},}}+"), 0)
