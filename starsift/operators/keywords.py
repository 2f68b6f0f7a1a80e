"""Extract unigram and bigram keywords from each bank's reviews. All banks are processed in one query plan."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import extract_lowercase_matches, unigrams_and_bigrams
from starsift.operators.insights import get_reviews_with_theme
from starsift.operators.words import (
    MIN_WORD_LETTERS,
    explode_distinct_words,
    mask_keyword_stopwords,
    explode_words,
)
from starsift.plans.folding import reduce_by_review
from starsift.plans.ranking import top_per_group
from starsift.plans.scratch import materialize
from starsift.plans.sizing import (
    Lookup,
    broadcast_if_small,
    can_broadcast,
    materialize_lookup,
)

VOCABULARY_SIZE = 200
TOP_KEYWORDS = 30
TOP_THEME_WORDS = 15
NOUN_CLASSES = ("NOUN", "PROPN")


def top_by_frequency(
    rows: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    limit: int,
    count_col: str,
) -> DataFrame:
    """Return each group's ``limit`` most frequent items with ``<item_col>_rank``, breaking ties by ascending value."""
    item_counts = rows.groupBy(*group_cols, item_col).agg(F.count("*").alias(count_col))
    top_items = top_per_group(
        item_counts,
        group_cols,
        [F.desc(count_col), item_col],
        limit,
        f"{item_col}_rank",
    )
    return top_items.select(*group_cols, f"{item_col}_rank", item_col, count_col)


def top_by_score(scores: DataFrame, item_col: str, limit: int) -> DataFrame:
    """Return each bank's top items by ``score``, compared at 9 decimals so that summation order does not affect ties."""
    top_items = top_per_group(
        scores,
        ["bank"],
        [F.round("score", 9).desc(), item_col],
        limit,
        f"{item_col}_rank",
    )
    return top_items.select("bank", f"{item_col}_rank", item_col, "score")


def _build_vocabulary(documents: DataFrame, vocabulary_size: int) -> DataFrame:
    """Return each bank's ``vocabulary_size`` most frequent terms with their ``idf`` and the bank's review count.

    Each review emits its distinct terms, followed by its full term list only if it has duplicates. This lets one
    pre-aggregation compute both term frequency and document frequency without grouping by review.
    """
    term_lists = documents.selectExpr(
        "bank",
        "size(distinct_terms) as distinct_count",
        "size(distinct_terms) < size(terms) as repeats",
        "if(size(distinct_terms) < size(terms), concat(distinct_terms, terms), terms) as listed",
    )
    term_counts = (
        term_lists.selectExpr("*", "posexplode_outer(listed) as (place, term)")
        .filter("term is not null")
        .groupBy("bank", "term")
        .agg(
            F.expr("count_if(not repeats or place >= distinct_count) as occurrences"),
            F.expr("count_if(place < distinct_count) as holders"),
        )
    )
    top_terms = top_per_group(
        term_counts,
        ["bank"],
        [F.desc("occurrences"), "term"],
        vocabulary_size,
        "term_no",
    )
    document_counts = documents.groupBy("bank").agg(F.count("*").alias("bank_rows"))
    idf = "ln((1 + bank_rows) / (1 + holders)) + 1 as idf"
    term_id = "monotonically_increasing_id() as term_id"
    return top_terms.join(document_counts, "bank").selectExpr(
        term_id, "bank", "term", "bank_rows", idf
    )


def _collect_words(rows: pa.Table, starts: np.ndarray) -> pa.Table:
    review_idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
    words = (
        rows["word"]
        .combine_chunks()
        .take(np.argsort(review_idx << 32 | rows["position"].to_numpy(), kind="stable"))
    )
    offsets = np.append(0, np.cumsum(words.is_valid().to_numpy(zero_copy_only=False)))[
        np.append(starts, len(rows))
    ]
    word_lists = pa.ListArray.from_arrays(offsets, words.drop_null())
    return pa.table(
        {
            "ingest_seq": rows["ingest_seq"].take(starts),
            "bank": rows["bank"].drop_null(),
            "words": word_lists,
        }
    )


def _build_keyword_lists(reviews: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return each review's ``bank`` and candidate keywords (``words``) in their original order."""
    rows = mask_keyword_stopwords(
        explode_words(reviews, word_forms, ["ingest_seq", "bank"]), word_forms
    )
    # Only a review's first row stores its bank, so keep that row even if its word is null.
    rows = rows.fillna(0, "position").filter("word is not null or position = 0")
    rows = rows.withColumn("bank", F.expr("if(position = 0, bank, null)"))
    schema = "ingest_seq bigint, bank string, words array<string>"
    return reduce_by_review(
        rows, _collect_words, schema, side_by_side=can_broadcast(word_forms)
    )


def _compute_normalized_weights(rows: pa.Table, starts: np.ndarray) -> pa.Table:
    """Aggregate term occurrences into one row per review and term, with L2-normalised TF-IDF weights."""
    review_idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
    term_idx = np.unique(rows["term_id"].to_numpy(), return_inverse=True)[1]
    _, first_idx, term_counts = np.unique(
        review_idx * len(rows) + term_idx, return_index=True, return_counts=True
    )
    tfidf = term_counts * rows["idf"].to_numpy()[first_idx]
    weights = (
        tfidf
        / np.sqrt(np.bincount(review_idx[first_idx], tfidf**2))[review_idx[first_idx]]
    )
    review_terms = rows.select(["ingest_seq", "term_id"]).take(first_idx)
    return review_terms.append_column(
        "term_count", pa.array(term_counts, pa.int32())
    ).append_column("weight", pa.array(weights))


def _fit_tfidf(
    reviews: DataFrame, word_forms: DataFrame, vocabulary_size: int
) -> tuple[Lookup, DataFrame]:
    """Return the vocabulary and each review's TF-IDF weights by ``term_id``, computed within the review's partition."""
    documents = (
        materialize(
            _build_keyword_lists(reviews.filter("bank is not null"), word_forms)
        )
        .select("ingest_seq", "bank", unigrams_and_bigrams("words").alias("terms"))
        .withColumn("distinct_terms", F.array_distinct("terms"))
    )
    vocabulary = materialize_lookup(_build_vocabulary(documents, vocabulary_size))
    terms = documents.selectExpr("ingest_seq", "bank", "explode_outer(terms) as term")
    matched_terms = vocabulary.join_to(
        terms, ["bank", "term"], ["ingest_seq"], "inner"
    ).select("ingest_seq", "term_id", "idf")
    schema = "ingest_seq bigint, term_id bigint, term_count int, weight double"
    return vocabulary, reduce_by_review(
        matched_terms,
        _compute_normalized_weights,
        schema,
        side_by_side=vocabulary.is_broadcast,
    )


def tfidf_vectors(
    reviews: DataFrame, word_forms: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build each bank's sparse TF-IDF matrix, one row per non-zero entry. Weights are L2-normalised per review."""
    vocabulary, weights = _fit_tfidf(reviews, word_forms, vocabulary_size)
    weighted_terms = vocabulary.join_to(weights, ["term_id"], ["ingest_seq"], "inner")
    return weighted_terms.select("ingest_seq", "bank", "term", "term_count", "weight")


def tfidf_keywords(
    reviews: DataFrame,
    word_forms: DataFrame,
    limit: int = TOP_KEYWORDS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return each bank's top terms by their :func:`tfidf_vectors` weight, averaged over all the bank's reviews."""
    vocabulary, weights = _fit_tfidf(reviews, word_forms, vocabulary_size)
    totals = vocabulary.join_to(
        weights.groupBy("term_id").agg(F.sum("weight").alias("total")),
        ["term_id"],
        ["term_id"],
    )
    return top_by_score(
        totals.selectExpr("bank", "term", "total / bank_rows as score"), "term", limit
    )


def noun_keywords(
    reviews: DataFrame, word_forms: DataFrame, limit: int = TOP_KEYWORDS
) -> DataFrame:
    """Return each bank's most frequent noun lemmas, using the part-of-speech tags in ``word_forms``."""
    nouns = word_forms.filter(
        F.col("pos").isin(*NOUN_CLASSES) & ~F.col("is_stop")
    ).selectExpr("token", "coalesce(lower(lemma), token) as noun")
    tokens = F.explode(
        extract_lowercase_matches("review", f"[a-z]{{{MIN_WORD_LETTERS},}}")
    ).alias("token")
    matched_nouns = (
        reviews.filter("bank is not null")
        .select("bank", tokens)
        .join(broadcast_if_small(nouns), "token")
    )
    return top_by_frequency(matched_nouns, ["bank"], "noun", limit, "noun_count")


def theme_top_words(
    final: DataFrame, word_forms: DataFrame, limit: int = TOP_THEME_WORDS
) -> DataFrame:
    """Return the top words by document frequency per bank and theme. Words under "Other" show gaps in the theme rules."""
    group_cols = ["bank", "identified_theme"]
    return top_by_frequency(
        explode_distinct_words(get_reviews_with_theme(final), word_forms, group_cols),
        group_cols,
        "word",
        limit,
        "review_count",
    )


def approx_top_words(
    reviews: DataFrame, word_forms: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the words that exceed ``min_share`` of each bank's word occurrences, using a fixed-size sketch.

    Words below half the threshold are never reported, and counts are overestimated by at most a quarter of it.
    """
    # A sketch that tracks m items overcounts by less than 3 / m of all occurrences, and never undercounts.
    max_items_tracked = round(12 / min_share)
    top_k = round(2 / min_share)
    words = explode_words(
        reviews.filter("bank is not null"), word_forms, ["bank"]
    ).filter("word is not null")
    top_words = words.groupBy("bank").agg(
        F.expr(f"approx_top_k(word, {top_k}, {max_items_tracked}) as frequent"),
        F.count("*").alias("total_words"),
    )
    word_counts = top_words.selectExpr(
        "bank", "inline(frequent) as (word, approx_count)", "total_words"
    )
    return word_counts.filter(
        F.col("approx_count") >= F.col("total_words") * (0.75 * min_share)
    )
