"""Detect license notices in documents by n-gram matching and diagonal voting, implemented in Spark SQL.

Word n-grams are hashed and joined to an index of their positions in the templates. Hits from an exact copy of a
template share one diagonal (document position minus template position). An inserted or deleted word shifts later
hits to a neighbouring diagonal, so nearby diagonals are merged before a span is verified.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.texts import row_key
from orderloom.sources.scratch import materialize


@dataclass(frozen=True)
class LicenseTemplate:
    """Notice text and its label. A ``base`` template identifies a license family rather than a specific license."""

    label: str
    text: str
    base: bool = False


# Standard wording of common license notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", base=True),
    LicenseTemplate("gpl", "General Public License", base=True),
    LicenseTemplate("reserved", "All rights reserved", base=True),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0, January 2004"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2.0", "General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "General Public License, version 3"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# The templates are broadcast, so their total length is limited.
MAX_TEMPLATE_WORDS = 1_000_000

# Words are sequences of digits, letters and non-ASCII characters. Only A to Z are lowercased.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD_RE = re.compile(f"[^{re.escape(_SEPARATORS)}]+")
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Neighbouring diagonals are merged if they differ by at most the template's word count divided by this value.
_WORDS_PER_DRIFT = 8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` for each row, with matches sorted by position.

    A match has ``first_word``, ``end_word`` (exclusive), ``label``, ``base`` and ``similarity``: the number of words
    that the span and the template share in order, divided by their mean length. Templates shorter than eight words
    require an exact match, and every occurrence is reported.

    Null or empty text has no words and no matches. Duplicate rows and rows with a null id each get their own result.
    Text is never truncated, and all templates that match at the same position are reported.
    Other input columns are ignored. Empty input returns an empty DataFrame.
    """
    template_index, ngram_sizes = _build_template_index(
        docs.sparkSession, templates, ngram_size
    )
    joined = _explode_ngrams(docs, ngram_sizes).join(
        F.broadcast(template_index), "gram_hash", "left"
    )
    is_hit = F.col("gram") == F.slice("words_ahead", 1, F.size("gram"))
    # Keep each row's first n-gram even if it is not a hit, so the documents are scanned only once.
    filtered = joined.withColumn("is_hit", is_hit).filter(
        F.col("is_hit") | F.col("is_first")
    )
    candidates = materialize(
        filtered.drop("gram_hash", "words_ahead").withColumn("gram", F.size("gram"))
    )

    word_counts = candidates.filter(
        F.col("is_first") & F.coalesce("leads_gram", F.lit(True))
    ).select("key", "n_words")
    spans = _verify_spans(
        _group_diagonal_bands(candidates.filter("is_hit")), min_similarity
    )
    match = F.struct(
        "first_word", "end_word", "template.label", "template.base", "similarity"
    )
    matches = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    empty_matches = F.array().cast(matches.schema["matches"].dataType)
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id", "n_words", F.coalesce("matches", empty_matches).alias("matches")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return an index of template n-grams with their positions, and the distinct n-gram sizes in it."""
    rows, seen = [], set()
    for template_id, template in enumerate(templates):
        words = _WORD_RE.findall(template.text.translate(_LOWERCASE_TABLE))
        length = min(ngram_size, len(words))
        if length < 1 or len(rows) + len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Each template needs a word, and all together have at most {MAX_TEMPLATE_WORDS}."
            )
        for position in range(len(words) - length + 1):
            ngram = tuple(words[position : position + length])
            rows.append(
                (
                    ngram,
                    ngram not in seen,
                    position,
                    (template_id, template.label, template.base, len(words)),
                )
            )
            seen.add(ngram)
    template_type = "struct<number: int, label: string, base: boolean, words: int>"
    index = spark.createDataFrame(
        rows,
        f"gram array<string>, leads_gram boolean, place int, template {template_type}",
    )
    return index.withColumn("gram_hash", F.xxhash64("gram")), sorted(
        {len(ngram) for ngram in seen} or {ngram_size}
    )


def _explode_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return one row per word position and n-gram size. Text with no words still gets one row per size."""
    normalized_text = F.translate(
        F.coalesce("text", F.lit("")),
        string.ascii_uppercase + _SEPARATORS[1:],
        string.ascii_lowercase + " " * len(_SEPARATORS[1:]),
    )
    # Replace NUL separately because translate() treats it specially.
    words = F.array_remove(
        F.split(F.replace(normalized_text, F.lit("\0"), F.lit(" ")), " "), ""
    )
    tokenized = docs.select(row_key().alias("key"), words.alias("words"))
    field_names = [f"word_{offset}" for offset in range(max(ngram_sizes))]
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(field_names)
    )
    ngrams = tokenized.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.arrays_zip(*shifted).alias("runs"),
    )
    exploded = ngrams.select(
        "key", "n_words", F.posexplode_outer("runs").alias("position", "run")
    )
    word_cols = [F.col("run")[name] for name in field_names]
    hashes = F.posexplode(
        F.array(*(F.xxhash64(*word_cols[:size]) for size in ngram_sizes))
    ).alias("kind", "gram_hash")
    return exploded.select("*", hashes).select(
        "key",
        "n_words",
        "position",
        "gram_hash",
        F.array(*word_cols).alias("words_ahead"),
        ((F.coalesce("position", F.lit(0)) == 0) & (F.col("kind") == 0)).alias(
            "is_first"
        ),
    )


def _group_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal and merge nearby diagonals into bands. Sorting is per document, never global."""
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    votes = F.collect_set(F.struct("position", "place", "gram")).alias("votes")
    diagonals = hits.groupBy("key", "template", diagonal).agg(votes)
    window_spec = Window.partitionBy("key", "template").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    is_band_start = F.when(
        drift <= F.col("template.words") / _WORDS_PER_DRIFT, 0
    ).otherwise(1)
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.sum("opens").over(window_spec)
    )
    sorted_votes = F.sort_array(F.flatten(F.collect_list("votes")))
    return banded.groupBy("key", "template", "band").agg(sorted_votes.alias("votes"))


def _verify_spans(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Chain each band's hits that advance in both text and template, then filter the spans by similarity."""

    def build_state(end: Column, template_end: Column, matched_words: Column) -> Column:
        return F.struct(
            end.alias("end"),
            template_end.alias("template_end"),
            matched_words.alias("common"),
        )

    def extend_chain(chain: Column, vote: Column) -> Column:
        end = vote["position"] + vote["gram"]
        template_end = vote["place"] + vote["gram"]
        new_words = F.least(
            vote["gram"], end - chain["end"], template_end - chain["template_end"]
        )
        return F.when(
            new_words > 0, build_state(end, template_end, chain["common"] + new_words)
        ).otherwise(chain)

    chained = bands.withColumn(
        "chain",
        F.aggregate("votes", build_state(F.lit(0), F.lit(0), F.lit(0)), extend_chain),
    )
    start = F.col("votes")[0]["position"]
    end = F.col("chain.end")
    template_length = F.col("template.words")
    similarity = 2 * F.col("chain.common") / (template_length + end - start)
    threshold = F.when(template_length < _WORDS_PER_DRIFT, 1.0).otherwise(
        min_similarity
    )
    return chained.filter(similarity >= threshold).select(
        "key",
        "template",
        start.cast("long").alias("first_word"),
        end.cast("long").alias("end_word"),
        similarity.alias("similarity"),
    )
