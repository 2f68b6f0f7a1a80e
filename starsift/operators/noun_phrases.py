"""Noun and noun phrase extraction using a context-aware part-of-speech (POS) tagger.

A tagger is a function from reviews to their tokens, punctuation included: rows of ``ingest_seq``, ``bank``,
``position``, the lower-cased ``token`` and ``lemma``, and the Universal Dependencies POS tag ``pos``.
"""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import extract_lowercase_matches
from starsift.operators.keywords import NOUN_CLASSES, TOP_KEYWORDS, top_by_frequency
from starsift.operators.words import MIN_WORD_LETTERS
from starsift.plans.sizing import broadcast_if_small

Tagger = Callable[[DataFrame], DataFrame]

# Takes a batch of texts and returns each text's tokens as (text, lemma, POS tag).
TagTexts = Callable[[list[str]], Iterable[Iterable[tuple[str, str, str]]]]

# English words that precede a noun phrase, and words that precede a verb.
DETERMINERS = (
    "a",
    "an",
    "the",
    "my",
    "your",
    "his",
    "her",
    "its",
    "our",
    "their",
    "every",
    "each",
    "another",
)
VERB_CUES = (
    *(
        "i",
        "we",
        "they",
        "please",
        "to",
        "can",
        "cannot",
        "could",
        "will",
        "would",
        "should",
        "must",
    ),
    *("can't", "don't", "doesn't", "didn't", "won't"),
)

_WORD_OR_BREAK = r"[\p{L}\p{M}]++(?:'\p{L}++)?|[^\p{L}\p{M}\h]++"


def dictionary_tagger(word_forms: DataFrame) -> Tagger:
    """Build a tagger that looks up POS tags in a dictionary and corrects them using the previous token.

    After a determiner, an out-of-vocabulary word or a verb is tagged as a noun ("the transfer"); after a subject, a
    modal or "to", a noun is tagged as a verb ("can't transfer"). It runs as a join, without Python workers.
    """

    def tag(reviews: DataFrame) -> DataFrame:
        tokens = (
            reviews.select(
                "ingest_seq",
                "bank",
                extract_lowercase_matches("review", _WORD_OR_BREAK).alias("tokens"),
            )
            .selectExpr("*", "posexplode_outer(tokens) as (position, token)")
            .selectExpr(
                "ingest_seq",
                "bank",
                "position",
                "token",
                "get(tokens, position - 1) as previous",
            )
        )
        could_be_noun = F.expr("(pos is null or pos = 'VERB') and token rlike '^[a-z]'")
        pos_tag = (
            F.when(F.col("previous").isin(*DETERMINERS) & could_be_noun, "NOUN")
            .when(F.col("previous").isin(*VERB_CUES) & (F.col("pos") == "NOUN"), "VERB")
            .otherwise(F.col("pos"))
        )
        joined = tokens.join(
            broadcast_if_small(word_forms.select("token", "lemma", "pos")),
            "token",
            "left",
        )
        lemma = F.expr("coalesce(lower(lemma), token) as lemma")
        return joined.select(
            "ingest_seq", "bank", "position", "token", lemma, pos_tag.alias("pos")
        )

    return tag


def model_tagger(load_model: Callable[[], TagTexts]) -> Tagger:
    """Wrap a Python model as a tagger. ``load_model`` runs once per task, and whole reviews are tagged in batches."""
    schema = "ingest_seq bigint, bank string, position int, token string, lemma string, pos string"

    def tag_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tag_texts = None
        for batch in batches:
            tag_texts = tag_texts or load_model()
            tagged = zip(
                batch["ingest_seq"],
                batch["bank"],
                tag_texts(batch["review"].tolist()),
                strict=True,
            )
            rows = [
                (seq, bank, index, *token)
                for seq, bank, tokens in tagged
                for index, token in enumerate(tokens)
            ]
            if rows:
                yield pd.DataFrame(rows)

    def tag(reviews: DataFrame) -> DataFrame:
        df = reviews.where("review is not null").select("ingest_seq", "bank", "review")
        return df.mapInPandas(tag_batches, schema).withColumns(
            {"token": F.lower("token"), "lemma": F.lower("lemma")}
        )

    return tag


def load_spacy(model_name: str) -> TagTexts:
    """Load a spaCy pipeline for ``model_tagger(lambda: load_spacy(name))``.

    Both spaCy and the model must be installed on the executors.
    """
    import spacy

    nlp = spacy.load(model_name, disable=["parser", "ner"])
    return lambda texts: (
        [(token.text, token.lemma_, token.pos_) for token in doc]
        for doc in nlp.pipe(texts)
    )


def noun_phrases(
    reviews: DataFrame, word_forms: DataFrame, tagger: Tagger, limit: int = TOP_KEYWORDS
) -> DataFrame:
    """Return each bank's most frequent terms for each ``kind``: noun and phrase.

    A phrase is the last of a sequence of nouns plus the one or two adjectives or nouns immediately before it, such as
    "slow transfer" or "new login screen". Stop words and short words are excluded.
    """
    stop_words = broadcast_if_small(word_forms.where("is_stop").select("token"))
    words = (
        tagger(reviews.where("bank is not null"))
        .where(
            F.col("pos").isin("ADJ", *NOUN_CLASSES)
            & (F.length("token") >= MIN_WORD_LETTERS)
        )
        .join(stop_words, "token", "left_anti")
        .selectExpr(
            "ingest_seq",
            "bank",
            "position",
            "token",
            "lemma",
            "pos != 'ADJ' as is_noun",
        )
    )
    review_window = Window.partitionBy("ingest_seq").orderBy("position")

    def get_neighbour(column: str, offset: int):
        """Return ``column`` for the word at ``offset``, or null if the token positions are not contiguous."""
        is_contiguous = (
            F.lead("position", offset).over(review_window) == F.col("position") + offset
        )
        return F.when(is_contiguous, F.lead(column, offset).over(review_window))

    with_context = words.select(
        "bank",
        "lemma",
        "is_noun",
        get_neighbour("is_noun", 1).alias("noun_follows"),
        get_neighbour("token", -1).alias("near"),
        get_neighbour("is_noun", -1).alias("near_is_noun"),
        get_neighbour("token", -2).alias("far"),
        get_neighbour("is_noun", -2).alias("far_is_noun"),
    )
    # A noun followed by an adjective ends a separate phrase, so it is excluded from this one.
    phrase = (
        "if(near is null or noun_follows, null,"
        " concat_ws(' ', if(far_is_noun and not near_is_noun, null, far), near, lemma))"
    )
    terms = with_context.where("is_noun").selectExpr(
        "bank", f"stack(2, 'noun', lemma, 'phrase', {phrase}) as (kind, term)"
    )
    return top_by_frequency(
        terms.where("term is not null"), ["bank", "kind"], "term", limit, "term_count"
    )
