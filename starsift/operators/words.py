"""Tokenization, stop word removal and lemmatization of reviews, using the ``word_forms`` lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import tokenize
from starsift.plans.sizing import broadcast_if_small, join_lookup

MIN_WORD_LETTERS = 3


def token_lists(reviews: DataFrame) -> DataFrame:
    """Tokenize each review into the array column ``words``."""
    return reviews.select(
        "ingest_seq", F.coalesce(tokenize("review"), F.array()).alias("words")
    )


def explode_words(
    reviews: DataFrame,
    word_forms: DataFrame,
    keep_cols: Sequence[str],
    drop_stops: bool = True,
    lemmatize: bool = True,
) -> DataFrame:
    """Return one row per token, with ``keep_cols``, its ``position`` and its lemma as ``word``.

    ``word`` is null for stop words. A review without tokens gets one row with a null ``word``, so no review is lost.
    ``drop_stops`` also drops tokens of fewer than three letters.
    """
    lookup = word_forms.filter("is_stop or lemma is not null").select(
        "token", "lemma", "is_stop"
    )
    tokens = tokenize("review", MIN_WORD_LETTERS if drop_stops else 1)
    word = F.coalesce("lemma", "token") if lemmatize else F.col("token")
    if drop_stops:
        word = F.when(F.col("is_stop"), None).otherwise(word)
    exploded = reviews.select(
        *keep_cols, F.posexplode_outer(tokens).alias("position", "token")
    )
    return join_lookup(exploded, lookup, ["token"], [*keep_cols, "position"]).select(
        *keep_cols, "position", word.alias("word")
    )


def mask_keyword_stopwords(rows: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Set ``word`` to null for single letters and keyword stop words (``is_keyword_stop``)."""
    stopwords = word_forms.filter("is_keyword_stop").selectExpr(
        "token as word", "is_keyword_stop"
    )
    joined = rows.join(broadcast_if_small(stopwords), "word", "left")
    return joined.withColumn(
        "word", F.expr("if(is_keyword_stop or length(word) < 2, null, word)")
    ).select(rows.columns)


def collect_word_lists(rows: DataFrame) -> DataFrame:
    """Collect :func:`explode_words` rows into an ordered ``words`` array per review. Requires ``ingest_seq``."""
    # Keep each review's first row even if its word is null, so the review is not dropped.
    filtered = rows.filter("word is not null or coalesce(position, 0) = 0")
    words = F.expr("sort_array(collect_list(placed)).word as words")
    indexed_words = filtered.withColumn(
        "placed", F.expr("if(word is null, null, struct(position, word))")
    )
    return indexed_words.groupBy(*rows.drop("position", "word").columns).agg(words)


def explode_distinct_words(
    reviews: DataFrame, word_forms: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`explode_words`, but return only the distinct non-null words of each review.

    If a review has several forms of one lemma, such as "crash" and "crashes", only the first is kept (lemma first,
    then alphabetical). Each form lists its ``earlier_forms``, which are checked against the review's own tokens, so
    deduplication needs no shuffle.
    """
    inflected = word_forms.filter("not is_stop and lemma != token").select(
        "token", "lemma"
    )
    excluded = word_forms.filter("is_stop or lemma != token")
    # A lemma counts as a form of itself, unless it is a stop word or maps to another lemma.
    lemmas = (
        inflected.selectExpr("lemma as token", "lemma")
        .distinct()
        .join(excluded, "token", "left_anti")
    )
    window_sql = "partition by lemma order by token != lemma, token rows between unbounded preceding and 1 preceding"
    forms = inflected.unionByName(lemmas).selectExpr(
        "*", f"collect_list(token) over ({window_sql}) as earlier_forms"
    )
    lookup = forms.filter("token != lemma").unionByName(
        word_forms.filter("is_stop").select("token", "is_stop"),
        allowMissingColumns=True,
    )
    return (
        reviews.select(
            *keep_cols,
            F.array_distinct(tokenize("review", MIN_WORD_LETTERS)).alias("tokens"),
        )
        .selectExpr("*", "explode_outer(tokens) as token")
        .join(broadcast_if_small(lookup), "token", "left")
        .filter(
            "token is not null and is_stop is null and arrays_overlap(earlier_forms, tokens) is not true"
        )
        .selectExpr(*keep_cols, "coalesce(lemma, token) as word")
    )


def concat_words(word_lists: DataFrame, text_col: str, count_col: str) -> DataFrame:
    """Join each review's ``words`` with spaces into ``text_col`` and put the word count in ``count_col``."""
    return word_lists.select(
        "ingest_seq",
        F.array_join("words", " ").alias(text_col),
        F.size("words").alias(count_col),
    )


def clean_text(reviews: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return each review's lemmatized content words as ``clean_text``, with their ``word_count``."""
    return concat_words(
        collect_word_lists(explode_words(reviews, word_forms, ["ingest_seq"])),
        "clean_text",
        "word_count",
    )
