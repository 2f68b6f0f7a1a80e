"""Document quality rules, compiled from thresholds into a single shuffle-free projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.evaluation import pushdown_barrier, let
from starsift.llm.texts import SPACE, WORD, nest_rows, text_or_empty


class Rule(NamedTuple):
    """Inclusive bounds that a document's metric must satisfy. None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


# Based on the filters of Rae et al. (2021). There is no maximum length, since long documents are not inherently bad.
RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_length", least=3, most=10),
    Rule("symbol_ratio", most=0.1),
    Rule("letterless_word_ratio", most=0.2),
    Rule("capital_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)

# The most common function words in English, German, French and Spanish. Other languages need their own list.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les en un du une que pour est par dans qui avec pas sur au
    el y los se las del por con no su una para es al lo
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_SYMBOL = "[#*$%&|<>]"
_LETTERLESS_WORD = rf"[{SPACE}][^{SPACE}\p{{L}}]++(?![^{SPACE}])"
_BULLET_LINE = rf"\n[{SPACE}&&[^\n]]*+[-*•‣◦▪][ \t]"
_ELLIPSIS_LINE = r"[.…](?<=\.\.\.|…)[ \t\r]*+(?:\n|\z)"
_POSITION_MASK = (1 << 31) - 1


def _adjacent_duplicates(values: Column, is_equal) -> Column:
    """Return the elements of a sorted array that match an adjacent element under ``is_equal``; some appear twice."""
    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(values) - 1),
        lambda i: is_equal(values[i], values[i - 1]),
    )
    pairs = F.flatten(F.transform(duplicate_indices, lambda i: F.slice(values, i, 2)))
    return F.when(F.size(values) > 1, pairs).otherwise(F.array())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting hashes packed with their positions finds the few candidates cheaply; these are then compared as text.
    """
    hashes = F.transform(
        F.slice(words, 3, F.size(words)),
        lambda last_word, i: F.xxhash64(words[i], words[i + 1], last_word).bitwiseAND(
            ~_POSITION_MASK
        )
        + i,
    )
    candidates = let(
        F.sort_array(hashes),
        lambda ordered: _adjacent_duplicates(
            ordered, lambda a, b: F.shiftright(a.bitwiseXOR(b), 31) == 0
        ),
    )
    positions = F.array_distinct(
        F.transform(
            candidates, lambda packed: packed.bitwiseAND(_POSITION_MASK).cast("int")
        )
    )
    trigrams = F.transform(
        positions,
        lambda i: F.struct(
            F.array_join(F.slice(words, i + 1, 3), " ").alias("text"), i.alias("at")
        ),
    )
    repeated = let(
        F.sort_array(trigrams),
        lambda ordered: _adjacent_duplicates(ordered, lambda a, b: a.text == b.text),
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeated["at"], lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matches(pattern: str) -> Column:
        # Prepend a newline so the patterns need no special case for the first word or line.
        return F.regexp_count(F.concat(F.lit("\n"), text), F.lit(pattern))

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(_SYMBOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_letterless_words": count_matches(_LETTERLESS_WORD),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matches(_BULLET_LINE),
        "n_ellipsis_lines": count_matches(_ELLIPSIS_LINE),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = F.coalesce(
            F.try_divide(*(counts[name] for name in RATIOS[rule.measure])), F.lit(0.0)
        )
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def quality_result(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Build a struct expression with the text's counts, its failing metrics (``failed_rules``) and a ``kept`` flag."""

    def apply_rules(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(
                *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
            )
        )
        return counts.withField("failed_rules", failed.cast("array<string>")).withField(
            "kept", F.size(failed) == 0
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: _text_counts(text, words, lines, stop_words)
        ),
    )
    return let(metrics, apply_rules)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules and return each document's ``doc_id``, counts, ``failed_rules`` and ``kept`` flag.

    Each rule sets inclusive bounds on a count or one of ``RATIOS``. Only lines containing a word are counted, and a
    ratio with a zero denominator is 0, so null or empty text has all-zero metrics and fails the length rule. Each row
    is evaluated in full and independently, regardless of its ID. Other columns are ignored. Empty input returns an
    empty result.
    """
    return docs.select(
        "doc_id", F.inline(F.array(quality_result(text_or_empty(), rules, stop_words)))
    )


def keep_good(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that pass :func:`evaluate_quality`, leaving all columns unchanged."""
    passes_rules = pushdown_barrier(
        quality_result(text_or_empty(), rules, stop_words)["kept"]
    )
    return nest_rows(docs, kept=passes_rules).filter("kept").select("row.*")
