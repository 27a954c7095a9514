"""Line-level quality filtering: remove non-prose lines, then check how much each document lost.

All logic uses built-in per-row expressions, so the operator runs as one scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.reuse import bind
from rowloom.llm.columns import null_to_empty, split_lines, split_words, with_fields

WINDOW_WORDS = 5
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
# Markup characters and repeated exclamation or question marks.
_NOISE = r"[#*$%&|<>{}^~]++|[!?]{2,}+"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_MENU_SEPARATOR = r"[|•·]|\s[>»›]\s"
_MENU_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
_BOILERPLATE_PHRASES = (
    "accept cookies",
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
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    # A line with two or more separators is a menu if its entries average at most this length.
    max_menu_entry_chars: int = 25
    # Longer lines containing a boilerplate phrase are treated as prose that mentions it.
    max_boilerplate_chars: int = 200
    max_noise_percent: int = 10
    # Disable for writing systems without sentence-ending punctuation.
    require_sentence_end: bool = True
    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss_percent: int = 50


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add cleaned text, quality metrics and a ``kept`` flag to every row.

    * ``clean_text`` is the text without the lines that fail a rule. ``n_navigation_lines``,
      ``n_boilerplate_lines`` and ``n_punctuation_lines`` count those lines by first failed rule.
    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier one) and ``n_repeat_words`` (words in five-word windows that occur more than once)
      are computed on the original text.
    * ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` is false
      for those, and for texts where cleaning removed more than ``max_loss_percent``.

    Null or empty text gets 0 for every metric and is not kept. Text is never truncated and is
    processed in O(n log n) time. A metric exactly at its threshold passes. Rows are evaluated
    independently, so duplicates are preserved and get identical results. Other columns, including
    nulls, pass through unless an output column has the same name.
    """
    text = null_to_empty(text_col)
    metrics = F.struct(
        bind(split_words(text), _word_metrics).alias("words"),
        bind(split_lines(text), lambda lines: _clean_lines(lines, rules)).alias(
            "lines"
        ),
    )
    return with_fields(
        docs,
        bind(metrics, lambda m: _evaluate_quality(text, m["words"], m["lines"], rules)),
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``LINE_RULES`` that a line fails, or null for prose and blank lines."""
    length = F.length(line)
    is_menu = bind(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)).cast("bigint"),
        lambda n: (n >= 2) & (length <= rules.max_menu_entry_chars * (n + 1)),
    )
    is_label = line.rlike(
        rf"(?i)\A[\s\p{{Punct}}]*+(?:{'|'.join(_MENU_LABELS)})[\s\p{{Punct}}]*+\z"
    )
    has_phrase = line.rlike(rf"(?i)\b(?:{'|'.join(_BOILERPLATE_PHRASES)})\b")
    noise_chars = length - F.length(F.regexp_replace(line, _NOISE, ""))
    lacks_sentence_end = F.lit(rules.require_sentence_end) & ~line.rlike(_SENTENCE_END)
    return (
        F.when(~_has_word(line), None)
        .when(is_label | is_menu, "navigation")
        .when((length <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
        .when(
            lacks_sentence_end
            | _exceeds_percent(noise_chars, rules.max_noise_percent, length),
            "punctuation",
        )
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("bigint") > percent * total.cast("bigint")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def summarize(failures: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, position: failures[position].isNull())
        return F.struct(
            F.array_join(valid_lines, "\n").alias("clean_text"),
            F.array_compact(failures).alias("failures"),
            bind(F.filter(lines, _has_word), _count_duplicates).alias("n_dup_lines"),
        )

    return bind(
        F.transform(lines, lambda line: first_failed_rule(line, rules)), summarize
    )


def _word_metrics(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    n_repeated = F.when(
        F.size(words) > WINDOW_WORDS, bind(windows, _count_words_in_repeated_windows)
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        F.coalesce(n_repeated, F.lit(0)).alias("n_repeat_words"),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, or return null if no window repeats.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Each window adds the words up to the start of the next; ``least`` skips the final null.
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, n: acc + n)

    entries = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    starts = bind(F.sort_array(entries), find_repeated_starts)
    return F.when(_count_duplicates(windows) > 0, bind(starts, count_covered_words))


def _evaluate_quality(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    counts = {
        "n_words": words["n_words"],
        "word_chars": words["word_chars"],
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": lines["n_dup_lines"],
        "n_repeat_words": words["n_repeat_words"],
    }
    for rule in LINE_RULES:
        other_failures = F.array_remove(lines["failures"], rule)
        counts[f"n_{rule}_lines"] = F.size(lines["failures"]) - F.size(other_failures)
    is_repetitive = _exceeds_percent(
        words["n_repeat_words"], rules.max_repeat_percent, words["n_words"]
    )
    base_failed = (words["n_words"] < rules.min_words) | is_repetitive
    removed_chars = F.length(text) - F.length(lines["clean_text"])
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & ~_exceeds_percent(removed_chars, rules.max_loss_percent, F.length(text))
        ).alias("kept"),
        lines["clean_text"].alias("clean_text"),
    )
