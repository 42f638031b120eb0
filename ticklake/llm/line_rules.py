"""Quality rules that clean line by line first, and then reject the documents that lost too much.

Everything here is a built-in expression on a single row, so no Python runs in tasks and nothing is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ticklake.llm.columns import unpack_row, valid_text, with_fields

RULES = ("navigation", "boilerplate", "punctuation")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Marks that end a sentence in Latin, CJK, Arabic and Indic scripts, and the quotes and brackets that may follow.
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'“”‘’«»）)\]]*"""
# What stands between the entries of a menu or a breadcrumb trail.
_SEPARATOR_PATTERN = r" [|>»›·•/] "
# Whole lines that only lead elsewhere.
NAVIGATION_LINES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)
# Phrases that mark a short line as a site's standing notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)


@dataclass(frozen=True)
class LineRules:
    """The limits for lines, and then for documents.

    A line fails as `navigation` if it is one of `NAVIGATION_LINES`, or a row of entries between separators
    that average `max_entry_words` words at most. It is `boilerplate` if it is short and holds one of
    `BOILERPLATE_PHRASES`. It fails on `punctuation` if it has more than `max_marks_per_word` symbols or doubled
    marks, or if it doesn't end a sentence, unless it has `min_prose_words` and holds a whole sentence.
    """

    short_line_chars: int = 200
    min_prose_words: int = 12
    max_entry_words: int = 3
    max_marks_per_word: float = 0.5
    max_removed_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def broken_by(self, line: Column) -> Column:
        """The first of `RULES` that a line breaks, or null. A blank line breaks none."""

        def count(pattern: str) -> Column:
            return regexp_count(line, lit(pattern))

        def is_dense(pattern: str, per_word: float) -> Column:
            return line.rlike(pattern) & (
                count(pattern) > per_word * count(_WORD_PATTERN)
            )

        is_short = length(line) <= self.short_line_chars
        has_short_entries = count(_WORD_PATTERN) - count(
            _SEPARATOR_PATTERN
        ) <= self.max_entry_words * (count(_SEPARATOR_PATTERN) + 1)
        ends_sentence = right(btrim(line, lit(" \t\r\x0b\x0c")), lit(8)).rlike(
            rf"({_SENTENCE_END_PATTERN}|:)\z"
        )
        is_menu = (
            line.rlike(_SEPARATOR_PATTERN)
            & has_short_entries
            & (line.contains(" | ") | ~ends_sentence)
        )
        is_link = is_short & line.rlike(rf"(?i)^\W*({'|'.join(NAVIGATION_LINES)})\W*$")
        is_notice = is_short & lower(line).rlike("|".join(BOILERPLATE_PHRASES))
        holds_sentences = line.rlike(f"{_SENTENCE_END_PATTERN} ") & (
            count(_WORD_PATTERN) >= self.min_prose_words
        )
        is_prose = ends_sentence | holds_sentences | ~line.rlike(_WORD_PATTERN)
        is_noisy = is_dense(_SYMBOL_PATTERN, self.max_marks_per_word) | is_dense(
            "[!?][!?]", self.max_marks_per_word
        )
        return (
            when(is_menu | is_link, "navigation")
            .when(is_notice, "boilerplate")
            .when(~is_prose | is_noisy, "punctuation")
        )


def apply_line_rules(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add each document's `clean_text`, its counts and the verdict `kept`.

    Counts of the given text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that equal
    an earlier one) and `n_repeat_words` (words in three-word windows that occur more than once). `base_failed`
    marks too few words or too much repetition. Counts of the cleaning: `n_navigation_lines`,
    `n_boilerplate_lines`, `n_punctuation_lines` and `removed_share`, which is by code points.

    A text that is null, empty or blank has counts of 0 and is not kept. A document exactly at a limit is kept.
    Every row is judged alone and whole, repeated or not, and columns with these names are replaced.
    """

    def verdict(text: Column, words: Column, lines: Column) -> Column:
        worded = F.filter(lines["line"], lambda line: line.rlike(_WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                [worded], lambda own: size(own) - size(array_distinct(own))
            ),
            "n_repeat_words": _count_repeated_words(words),
            **{
                f"n_{rule}_lines": size(_filter_failed_lines(lines, rule))
                for rule in RULES
            },
        }
        removed = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed_chars, all_chars = (
            length(concat_ws("", some["line"])) for some in (removed, lines)
        )
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            (removed_chars / greatest(all_chars, lit(1))).alias("removed_share"),
            concat_ws("\n", _filter_failed_lines(lines, None)["line"]).alias(
                "clean_text"
            ),
        )

    def judge(text: Column) -> Column:
        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        lines = transform(
            split(text, "\n"),
            lambda x: struct(x.alias("line"), rules.broken_by(x).alias("rule")),
        )
        return _let([text, words, lines], verdict)

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return with_fields(documents, _let([valid_text("text")], judge)).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("removed_share") <= rules.max_removed_share),
        }
    )


def clean_and_filter_documents(
    documents: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """The documents that are kept, with their own columns and with `text` cleaned."""
    judged = apply_line_rules(
        documents.select("text", struct("*").alias("given")), rules
    ).filter("kept")
    return unpack_row(judged, text=col("clean_text"))


def _filter_failed_lines(lines: Column, rule: str | None) -> Column:
    return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a three-word window which occurs more than once, in n log n steps.

    Sorting numbers is quick, so a window's hash and place go into one. Only the windows that share a hash are
    then sorted by their words, which makes the count exact.
    """

    def hashed(at: Column) -> Column:
        return (
            shiftleft(F.hash(words[at], words[at + 1], words[at + 2]).cast("long"), 32)
            + at
        )

    def spelled(number: Column) -> Column:
        at = number.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("window"),
            at.alias("at"),
        )

    n_windows = size(words) - 2
    suspects = _find_duplicates(
        transform(sequence(lit(0), n_windows - 1), hashed), lambda x: shiftright(x, 32)
    )
    repeated = _find_duplicates(transform(suspects, spelled), lambda x: x["window"])
    covered = transform(repeated["at"], lambda at: array(at, at + 1, at + 2))
    return when(n_windows > 1, size(array_distinct(flatten(covered)))).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another one has too. Items must sort by their key first."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(get(ordered, i - 1)))
            | (key(x) == key(get(ordered, i + 1))),
        )

    return _let([sort_array(items)], beside_a_twin)


def _let(values: list[Column], use: Callable[..., Column]) -> Column:
    """Compute values once and name them. An expression inside a lambda would be computed for every element."""
    if not values:
        return use()
    first, *others = values
    return transform(
        array(first), lambda named: _let(others, lambda *rest: use(named, *rest))
    )[0]
