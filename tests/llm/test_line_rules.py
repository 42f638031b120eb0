"""Test the line-level cleaning rules. The menus, notices and low-quality lines are synthetic test data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    with_extra_columns,
)
from ticklake.llm import queries
from ticklake.llm.line_rules import (
    LineRules,
    apply_line_rules,
    clean_and_filter_documents,
)

pytestmark = pytest.mark.usefixtures("spark")

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

EXPECTED_RULE_BY_LINE = {
    "A plain sentence.": None,
    "Sie sagte: „Ja!“ \r": None,
    "これは文です。": None,
    "The steps are:": None,
    "": None,
    " \t": None,
    "It costs $5 & is sold in shops.": None,
    "We know that a > b here.": None,
    "The first sentence ends here. And a second one was cut off before it could": None,
    "Our privacy policy is the subject of this long paragraph, " * 4
    + "which is kept.": None,
    "Home | News | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Read more »": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "A heading without a stop": "punctuation",
    "BUY!! IT!! NOW!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_reports_expected_rule_violation_for_each_line():
    result_df = make_df("line string", zip(EXPECTED_RULE_BY_LINE)).select(
        "line", LineRules().broken_by(col("line"))
    )
    assert dict(rows(result_df)) == EXPECTED_RULE_BY_LINE


def test_counts_match_reference_on_edge_case_and_random_texts():
    rng, fragments = random.Random(8), [
        "a",
        "b",
        "A",
        "𝔸#",
        "< >",
        "\x1c",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)
    ] + ["a a a", "a a a a", "ab " * 100_000]
    input_df = make_df(
        DOCUMENT_SCHEMA,
        make_edge_case_rows()
        + [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )
    actual = rows(
        apply_line_rules(with_extra_columns(input_df, "n_words", "KEPT", "line")),
        "text",
        *COUNT_COLUMNS,
    )
    assert len(actual) == len(make_edge_case_rows()) + len(texts)
    assert [tuple(counts) for _, *counts in actual] == [
        reference_counts(text) for text, *_ in actual
    ]


def test_removes_failing_lines_and_drops_documents_over_removal_threshold():
    clean_text = generate_prose(random.Random(1), 130).replace("\n", " ")[:699] + "."
    texts = [
        clean_text,
        f"Home | News\n{clean_text}\n\nAll rights reserved.",
        f"{clean_text}\n{'x' * 300}",
        f"{clean_text}\n{'x' * 301}",
        "Too short.",
        None,
    ]
    result_df = apply_line_rules(make_documents_df(texts))
    assert rows(
        result_df,
        "doc_id",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    ) == [
        (0, True, 0, 0, 0),
        (1, True, 1, 1, 0),
        (2, True, 0, 0, 1),
        (3, False, 0, 0, 1),
        (4, False, 0, 0, 0),
        (5, False, 0, 0, 0),
    ]
    input_df = with_extra_columns(make_documents_df(texts), "kept", "clean_text")
    assert clean_and_filter_documents(input_df).columns == input_df.columns
    assert rows(clean_and_filter_documents(input_df), "doc_id", "text", "kept") == [
        (0, clean_text, "extra"),
        (1, f"{clean_text}\n", "extra"),
        (2, clean_text, "extra"),
    ]


def test_rules_run_once_without_python_udfs_or_shuffle(spark, snapshots, capsys):
    plan = get_physical_plan(
        clean_and_filter_documents(
            queries.read_table(spark, snapshots / "sf0.001", "documents")
        ),
        capsys,
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("split(") == 1
    )
    assert rows(apply_line_rules(make_documents_df([]))) == []


def test_rules_agree_with_sample_quality_labels(spark, snapshots):
    sf_dir = str(snapshots / "sf0.01")
    result_df = queries.rule_verdicts(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(result_df.where("n_words >= 50"), "quality", "kept")
    )
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.01 * confusion_matrix.total()
        and confusion_matrix[0, False] > 0
    )
