"""Rule-based sentiment scoring with a lexicon table, based on VADER (Hutto and Gilbert, ICWSM 2014).

Each token is exploded along with its neighbouring tokens and joined to the lexicon, so the context rules need no window
or sort. A review's tokens stay contiguous and are summed within their partition, so no text is shuffled.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.evaluation import collection_literal
from starsift.functions.text import has_non_ascii
from starsift.plans.folding import sum_per_review
from starsift.plans.sizing import Lookup, build_lookup

# Published VADER constants.
ALL_CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
EMPHATIC_NEVER_FACTOR = 1.25
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BONUS, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BONUS, MANY_QUESTIONS_BONUS = 0.18, 0.96
NORMALIZER = 15
LABEL_THRESHOLD = 0.05

# Caps the emoji and phrases inlined in the tokenizer expressions. Unicode has fewer than 2,000 single-character emoji.
MAX_PATTERN_ENTRIES = 20_000

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_PUNCTUATION = r"\p{Punct}"
_WORD_EDGE = f"[^{_SPACE}{_PUNCTUATION}]"
_WORD = f"{_WORD_EDGE}{_NOT_SPACE}+{_WORD_EDGE}"


def sentiment_label(score: Column) -> Column:
    """Map a score between -1 and 1 to ``positive``, ``neutral`` or ``negative``. Null scores return null."""
    return (
        F.when(score >= LABEL_THRESHOLD, "positive")
        .when(score <= -LABEL_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )


def word_scores(
    reviews: DataFrame, lexicon: DataFrame, phrase_rules: bool = False
) -> DataFrame:
    """Return one row per opinion word, scored with the all-caps, booster, negation and contrast rules."""
    scored = _score_tokens(
        reviews,
        lexicon,
        phrase_rules,
        ["ingest_seq"],
        build_lookup(_select_lexicon_entries(lexicon)),
    )
    return scored.filter("is_opinion").selectExpr(
        "ingest_seq", "position + 1 as token_no", "token", "score"
    )


def lexicon_verdicts(
    reviews: DataFrame,
    lexicon: DataFrame,
    phrase_rules: bool = False,
    keep: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Score each review, returning its ``keep`` columns, ``vader_score`` (-1 to 1) and ``vader_label``.

    Reviews without opinion words are neutral.

    ``phrase_rules`` enables the special cases: a multi-word lexicon entry, such as "dead end" or "kind of", is treated
    as one token; "no" negates the words after it and is then not scored itself; "least" negates, except in "at least"
    and "very least"; "never so" and "never this" intensify; and "without doubt" does not negate what follows.
    """
    lookup = build_lookup(_select_lexicon_entries(lexicon))
    tokens = _score_tokens(
        reviews, lexicon, phrase_rules, keep, lookup
    ).withColumnRenamed("score", "part")
    totals = sum_per_review(
        reviews, tokens, [*keep, "emphasis"], side_by_side=lookup.is_broadcast
    ).selectExpr(
        *keep, "if(abs(total) > 1e-9, total + sign(total) * emphasis, 0D) as total"
    )
    score = F.expr(f"round(total / sqrt(total * total + {NORMALIZER}), 4)")
    return totals.select(*keep, score.alias("vader_score")).withColumn(
        "vader_label", sentiment_label(F.col("vader_score"))
    )


def _collect_pattern_entries(entries: DataFrame, entry_type: str) -> list:
    rows = entries.limit(MAX_PATTERN_ENTRIES + 1).collect()
    if len(rows) > MAX_PATTERN_ENTRIES:
        raise ValueError(
            f"the lexicon has more than {MAX_PATTERN_ENTRIES} {entry_type}"
        )
    return rows


def _escape_regex(text: str) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):X}}}"
        for char in text
    )


def _build_char_ranges(characters: Iterable[str]) -> str:
    """Build a few regex character-class ranges that cover ``characters`` and may include nearby code points.

    Java checks the members of a character class sequentially, so listing a thousand emoji would be slow.
    """
    blocks = [
        list(block)
        for _, block in groupby(sorted(characters), key=lambda char: ord(char) >> 9)
    ]
    return "".join(
        f"{_escape_regex(block[0])}-{_escape_regex(block[-1])}" for block in blocks
    )


def _replace_emoji(text: Column, lexicon: DataFrame) -> Column:
    """Replace each emoji with its description, padded with spaces."""
    entries = lexicon.filter("emoji_text is not null and length(token) = 1").select(
        "token", "emoji_text"
    )
    replacements = {
        emoji: f" {description} "
        for emoji, description in _collect_pattern_entries(entries, "emoji")
    }
    if not replacements:
        return text
    ranges = _build_char_ranges(replacements)
    replacement_map = collection_literal(replacements, "map<string, string>")
    segments = F.regexp_extract_all(text, F.lit(f"[{ranges}]|[^{ranges}]++"), 0)
    replaced_text = F.array_join(
        F.transform(
            segments, lambda segment: F.coalesce(replacement_map[segment], segment)
        ),
        "",
    )
    has_emoji = text.rlike(f"[{ranges}]")
    if not any(char.isascii() for char in replacements):
        has_emoji = has_non_ascii(text) & has_emoji
    return F.when(has_emoji, replaced_text).otherwise(text)


def _token_pattern(lexicon: DataFrame, phrase_rules: bool) -> str:
    """Build the tokenizer regex, where group 1 captures a lexicon phrase or a run of non-whitespace characters.

    Leading and trailing punctuation is stripped from a run if at least 3 characters remain.
    """
    pattern = _WORD
    if phrase_rules:
        entries = _collect_pattern_entries(
            lexicon.filter("trim(token) like '% %'").select("token"), "phrases"
        )
        phrases = sorted(
            {"kind of", *(row.token for row in entries)},
            key=lambda phrase: (-len(phrase), phrase),
        )
        pattern = f"(?iu:{'|'.join(map(_escape_regex, phrases))})(?={_PUNCTUATION}*+(?!{_NOT_SPACE}))|{pattern}"
    return f"(?:{_PUNCTUATION}++(?={pattern}))?({pattern}|{_NOT_SPACE}+){_PUNCTUATION}*"


def _count_punctuation(char: str) -> Column:
    count_expr = f"octet_length(review) - octet_length(replace(review, '{char}'))"
    return F.expr(f"if(contains(review, '{char}'), {count_expr}, 0)")


def _tokenize_with_context(
    reviews: DataFrame, lexicon: DataFrame, phrase_rules: bool, keep: Sequence[str]
) -> DataFrame:
    """Explode reviews into one row per token (``written_0``), preserving case.

    Each row includes the three preceding tokens (``written_1`` to ``written_3``). A review without tokens produces
    one row with null token columns.
    """
    text = _replace_emoji(F.col("review"), lexicon)
    if phrase_rules:
        text = F.regexp_replace(text, f"{_SPACE}+", " ")
    preprocessed = reviews.select(
        *keep,
        text.alias("text"),
        _count_punctuation("!").alias("exclamations"),
        _count_punctuation("?").alias("questions"),
    )
    # The all-caps boost applies only if some token has a lowercase letter or no uppercase letters.
    mixed_case_pattern = f"[a-z]|(?:^|{_SPACE})[^A-Z{_SPACE}]++(?!{_NOT_SPACE})"
    tokenized = preprocessed.select(
        *keep,
        F.regexp_extract_all(
            "text", F.lit(_token_pattern(lexicon, phrase_rules)), 1
        ).alias("tokens"),
        F.col("text").rlike(mixed_case_pattern).alias("mixed_case"),
        F.expr("contains(lower(text), 'but') as may_contrast"),
        F.expr(
            f"least(exclamations, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BONUS}D + case when questions > 3 then"
            f" {MANY_QUESTIONS_BONUS}D when questions > 1 then questions * {QUESTION_BONUS}D else 0D end as emphasis"
        ),
    )
    first_but_expr = "if(may_contrast, array_position(transform(tokens, token -> lower(token)), 'but'), 0) - 1"
    exploded = tokenized.withColumn("first_but", F.expr(first_but_expr)).selectExpr(
        "*", "posexplode_outer(tokens) as (position, written_0)"
    )
    return exploded.selectExpr(
        *keep,
        "mixed_case",
        "emphasis",
        "first_but",
        "position",
        "written_0",
        *[
            f"get(tokens, position - {distance}) as written_{distance}"
            for distance in BOOST_BY_DISTANCE
        ],
        "get(tokens, position + 1) as written_next",
    )


def _select_lexicon_entries(lexicon: DataFrame) -> DataFrame:
    return lexicon.select("token", "valence", "boost", "negates")


def _join_lexicon(tokens: DataFrame, lookup: Lookup, offset: int | str) -> DataFrame:
    """Lowercase the token at ``offset`` and join its lexicon entry, suffixing the new columns with ``_<offset>``."""
    lowercased = tokens.selectExpr("*", f"lower(written_{offset}) as token_{offset}")
    suffixed_lookup = lookup.renamed(
        *(f"{name}_{offset}" for name in lookup.table.columns)
    )
    return suffixed_lookup.join_to(lowercased, [f"token_{offset}"], ["ingest_seq"])


def _all_caps_boost_expr(offset: int) -> str:
    return f"if(mixed_case and written_{offset} rlike '^[^A-Za-z]*+[A-Z][^a-z]*+$', {ALL_CAPS_BOOST}D, 0D)"


def _negation_factor_expr(distance: int, phrase_rules: bool) -> str:
    """Build the SQL expression for the negation multiplier of the token ``distance`` positions back."""
    token_col = f"token_{distance}"
    factor = f"if(negates_{distance} or contains({token_col}, 'n\\'t'), {NEGATION_FACTOR}D, 1D)"
    if not phrase_rules or distance == 1:
        return factor
    intervening_cols = ", ".join(f"token_{offset}" for offset in range(1, distance))
    return (
        f"case when {token_col} = 'never' and ('so' in ({intervening_cols}) or 'this' in ({intervening_cols})) then {EMPHATIC_NEVER_FACTOR}D"
        f" when {token_col} = 'without' and 'doubt' in ({intervening_cols}) then 1D else {factor} end"
    )


def _scoring_rule_exprs(phrase_rules: bool) -> list[str]:
    """Return the scoring rules in evaluation order, as SQL expressions that each update ``score``."""
    rule_exprs = []
    if phrase_rules:
        rule_exprs.append(
            "case when token_0 = 'no' and valence_next is not null then 0D"
            " when 'no' in (token_1, token_2) or (token_3 = 'no' and token_1 in ('or', 'nor'))"
            f" then score * {NEGATION_FACTOR}D else score end"
        )
    rule_exprs.append(f"score + sign(score) * {_all_caps_boost_expr(0)}")
    for distance, decay in BOOST_BY_DISTANCE.items():
        boost = f"coalesce((boost_{distance} + {_all_caps_boost_expr(distance)}) * {decay}D, 0D)"
        adjusted_score = f"(score + if(score < 0, -1, 1) * {boost}) * {_negation_factor_expr(distance, phrase_rules)}"
        rule_exprs.append(f"if(valence_{distance} is null, {adjusted_score}, score)")
    if phrase_rules:
        rule_exprs.append(
            "if(token_1 = 'least' and valence_1 is null and coalesce(token_2, '') not in ('at', 'very'),"
            f" score * {NEGATION_FACTOR}D, score)"
        )
    rule_exprs.append(
        "score * case when first_but < 0 or position = first_but then 1D"
        f" when position < first_but then {BEFORE_BUT}D else {AFTER_BUT}D end"
    )
    return rule_exprs


def _score_tokens(
    reviews: DataFrame,
    lexicon: DataFrame,
    phrase_rules: bool,
    keep: Sequence[str],
    lookup: Lookup,
) -> DataFrame:
    """Return the opinion words with their ``score``, plus each review's first row so that no review is dropped."""
    tokens = (
        _join_lexicon(
            _tokenize_with_context(reviews, lexicon, phrase_rules, keep), lookup, 0
        )
        .selectExpr("*", "valence_0 is not null and boost_0 is null as is_opinion")
        .filter("is_opinion or coalesce(position, 0) = 0")
    )
    for offset in [*BOOST_BY_DISTANCE, *(["next"] if phrase_rules else [])]:
        tokens = _join_lexicon(tokens, lookup, offset)
    for rule_expr in [
        "if(is_opinion, valence_0, null)",
        *_scoring_rule_exprs(phrase_rules),
    ]:
        tokens = tokens.withColumn("score", F.expr(rule_expr))
    return tokens.selectExpr(
        *keep, "position", "token_0 as token", "is_opinion", "score", "emphasis"
    )
