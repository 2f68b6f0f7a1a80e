"""String expressions for review text, bank names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim removes only U+0020.
WHITESPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# The Ethiopic Unicode block.
ETHIOPIC = r"[\x{1200}-\x{137F}]"

# Contractions written without an apostrophe. Each is split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label."""
    return F.lower(strip_whitespace(label))


def has_text(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def has_non_ascii(text: Column | str) -> Column:
    """Return true if the text contains a non-ASCII character. Used as a cheap pre-check before regex matching."""
    return F.octet_length(text) > F.length(text)


def has_ethiopic(text: Column | str) -> Column:
    """Return true if the text contains an Ethiopic character, and false for null."""
    return F.coalesce(
        has_non_ascii(text) & F.rlike(text, F.lit(ETHIOPIC)), F.lit(False)
    )


def file_slug(name: Column | str) -> Column:
    """Lowercase a name and replace spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    """Lowercase the text and return all matches of the pattern, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def tokenize(text: Column | str, min_letters: int = 1) -> Column:
    """Extract lowercase a-z tokens of at least ``min_letters`` (1 to 3) letters, splitting contractions."""
    contraction_prefix = f"(?=(?:{'|'.join(CONTRACTIONS)})(?![a-z]))[a-z]{{3}}"
    return extract_lowercase_matches(
        text, f"{contraction_prefix}|[a-z]{{{min_letters},}}"
    )


def unigrams_and_bigrams(tokens_col: str) -> Column:
    """Return the tokens in the named array column, followed by their space-separated bigrams."""
    next_tokens = f"slice({tokens_col}, 2, size({tokens_col}))"
    return F.expr(
        f"concat({tokens_col}, transform({next_tokens}, (word, i) -> concat({tokens_col}[i], ' ', word)))"
    )
