"""Text preprocessing and keyword extraction queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import keywords, noun_phrases, topics, word_graphs, words
from starsift.sources.tables import table, read_repartitioned_table


def _read_reviews_and_word_forms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_repartitioned_table(spark, data_dir, "raw_reviews"), table(
        spark, data_dir, "word_forms"
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw review into lowercase word tokens."""
    return words.concat_words(
        words.token_lists(read_repartitioned_table(spark, data_dir, "raw_reviews")),
        "tokens",
        "token_count",
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw review and remove stop words and short tokens."""
    tokens_df = words.explode_words(
        *_read_reviews_and_word_forms(spark, data_dir), ["ingest_seq"], lemmatize=False
    )
    return words.concat_words(
        words.collect_word_lists(tokens_df), "tokens", "token_count"
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize all tokens in each raw review, including stop words."""
    lemmas_df = words.explode_words(
        *_read_reviews_and_word_forms(spark, data_dir), ["ingest_seq"], drop_stops=False
    )
    return words.concat_words(
        words.collect_word_lists(lemmas_df), "lemmas", "token_count"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemmatized content words of each raw review."""
    return words.clean_text(*_read_reviews_and_word_forms(spark, data_dir))


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 unigrams and bigrams per bank by mean TF-IDF weight."""
    return keywords.tfidf_keywords(*_read_reviews_and_word_forms(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF document-term matrix for each bank's reviews."""
    return keywords.tfidf_vectors(*_read_reviews_and_word_forms(spark, data_dir))


def noun_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent nouns per bank."""
    return keywords.noun_keywords(*_read_reviews_and_word_forms(spark, data_dir))


def tagged_noun_phrases(
    spark: SparkSession, data_dir: str, tagger: noun_phrases.Tagger | None = None
) -> DataFrame:
    """Return the top 30 nouns and noun phrases per bank, using the dictionary tagger by default."""
    raw_df, word_forms_df = _read_reviews_and_word_forms(spark, data_dir)
    return noun_phrases.noun_phrases(
        raw_df, word_forms_df, tagger or noun_phrases.dictionary_tagger(word_forms_df)
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for more than 1% of a bank's word occurrences, using bounded memory."""
    return keywords.approx_top_words(*_read_reviews_and_word_forms(spark, data_dir))


def keyword_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bank's top 200 words by document frequency into co-occurrence clusters."""
    return word_graphs.keyword_clusters(*_read_reviews_and_word_forms(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 words per bank by PageRank on the word adjacency graph."""
    return word_graphs.keyword_centrality(
        *_read_reviews_and_word_forms(spark, data_dir)
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract seven topics per bank with their top words, as a starting point for theme rules."""
    return topics.discover_topics(*_read_reviews_and_word_forms(spark, data_dir))


def theme_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words by document frequency per bank and theme in the final stage."""
    analyzed_df = read_repartitioned_table(spark, data_dir, "analyzed_reviews")
    return keywords.theme_top_words(analyzed_df, table(spark, data_dir, "word_forms"))
