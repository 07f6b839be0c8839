import random
import re

from orderloom.llm import jobs
from orderloom.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.documents import documents, make_edge_case_rows, generate_text

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
LONG_NOTICE = max(
    (template for template in LICENSE_TEMPLATES if template.label == "mit"),
    key=lambda t: len(t.text),
)


def brute_force_license_matches(doc_id, text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    hits = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def matches(spark, *texts, **options):
    rows = scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    return [row.matches for row in sorted(rows)]


def test_base_phrases_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "CC",
        "cc",
        "by",
        "BY",
        "all",
        "Rights",
        "reserved",
        "general public",
        "license",
        "é",
        "LİCENSE",
        "7",
    ]
    delimited_tokens = [
        token + separator for token in tokens for separator in " -_\n\x00\x7f\xa0"
    ]
    texts = [
        "".join(rng.choices(delimited_tokens, k=rng.randrange(40))) for _ in range(300)
    ]
    texts += [
        "cc by cc by cc by",
        "cc",
        "all rights",
        make_edge_case_rows()[4][1] + " All rights reserved",
        "all rights reserved",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, "cc by"),
        (None, "cc by"),
        (0, "by cc by"),
    ]
    documents(spark, rows, "words", "position", "matches").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.license_notices(spark, str(tmp_path))
    assert_same_rows(
        result_df.select(result_df.columns[:6]),
        [brute_force_license_matches(*row[:2]) for row in rows],
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)


def test_edited_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    words = re.findall(r"\w+", LONG_NOTICE.text)
    edited = [*words[:8], "truly", *words[8:18], *words[20:]]
    [[match]] = matches(
        spark, f"{generate_text(random.Random(1), 30)} {' '.join(edited)} kalo"
    )
    assert (match.label, match.first_word, match.end_word) == (
        "mit",
        30,
        30 + len(edited),
    )
    assert match.similarity == 2 * (len(words) - 2) / (len(words) + len(edited))


def test_rejects_partial_or_reordered_notices_and_matches_each_repeat(spark):
    words = re.findall(r"\w+", LONG_NOTICE.text)
    truncated = words[: len(words) // 2]
    reordered = words[15:] + words[:15]
    actual = matches(
        spark, " ".join(truncated), " ".join(reordered), " ".join(words * 2)
    )
    assert [[match.first_word for match in doc_matches] for doc_matches in actual] == [
        [],
        [],
        [0, len(words)],
    ]


def test_supports_custom_and_empty_template_lists(spark):
    [[match]] = matches(
        spark,
        "strictly PROPRIETARY",
        templates=[LicenseTemplate("closed", "proprietary")],
    )
    assert match == (1, 2, "closed", False, 1.0)
    assert matches(spark, "cc by", templates=[]) == [[]]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = scan_licenses(documents(spark, []))
    assert result_df.count() == 0 and not re.search(
        "EvalPython|Arrow|Pandas", get_physical_plan(result_df)
    )
