"""Per-bank topic modelling over the full vocabulary of all the bank's reviews.

Reviews are short, so each is assumed to have one topic: a mixture of multinomials, fitted by expectation maximisation
(EM). The model is a table of expected counts per bank, word and topic. In each iteration, every block of reviews is
cogrouped with the model rows for its own words, computes topic responsibilities and emits updated counts, so no task
has to hold all of a bank's reviews or its full vocabulary.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.words import explode_distinct_words, mask_keyword_stopwords
from starsift.plans.ranking import top_per_group
from starsift.plans.scratch import materialize
from starsift.plans.sizing import materialize_lookup, partitions_for_rows

TOPICS_PER_BANK = 7
BLOCK_WORDS = 100_000

# A sentinel word treated as present in every review. Its counts give the number of reviews per topic.
_REVIEW_COUNT_SENTINEL = ""
_SMOOTHING = 0.1
_SKETCH_DIMENSIONS = 256
_GROWTH_STEPS = 4
# Counts are fixed-point integers (millionths), so their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_COUNTS_SCHEMA = "bank string, word string, topic int, count bigint"


def _encode_block(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's rows as review and word indices in a deterministic order, plus its vocabulary."""
    review_idx = pd.factorize(block["ingest_seq"], sort=True)[0]
    word_idx, vocab = pd.factorize(block["word"], sort=True)
    order = np.lexsort((word_idx, review_idx))
    return review_idx[order], word_idx[order], vocab.to_numpy()


def _compute_topic_counts(
    bank: str,
    vocab: np.ndarray,
    review_idx: np.ndarray,
    word_idx: np.ndarray,
    resp: np.ndarray,
) -> pd.DataFrame:
    """Compute expected counts (``_COUNTS_SCHEMA``) from ``resp``, the review-by-topic responsibility matrix."""
    word_counts = np.column_stack(
        [np.bincount(word_idx, topic_resp[review_idx]) for topic_resp in resp.T]
    )
    counts = np.rint(
        np.vstack([word_counts, resp.sum(axis=0)]) * _FIXED_POINT_SCALE
    ).astype(np.int64)
    row_idx, topic_idx = np.nonzero(counts)
    words = np.append(vocab, _REVIEW_COUNT_SENTINEL)[row_idx]
    return pd.DataFrame(
        {
            "bank": bank,
            "word": words,
            "topic": topic_idx,
            "count": counts[row_idx, topic_idx],
        }
    )


def _initialize_topics(block: pd.DataFrame, num_topics: int) -> pd.DataFrame:
    """Initialize topics greedily, growing each from the seed word whose unassigned reviews are most similar.

    Reviews are compared using IDF-weighted random projections of their words.
    """
    review_idx, word_idx, vocab = _encode_block(block)
    doc_freq = np.bincount(word_idx)
    rngs = (np.random.default_rng(zlib.crc32(word.encode())) for word in vocab)
    projection = np.array(
        [rng.normal(size=_SKETCH_DIMENSIONS) for rng in rngs]
    ).T * np.log((review_idx.max() + 2) / doc_freq)
    embeddings = np.array(
        [np.bincount(review_idx, component[word_idx]) for component in projection]
    )
    inv_norm = 1 / np.linalg.norm(embeddings, axis=0)
    embeddings *= inv_norm
    resp = np.zeros((len(inv_norm), min(num_topics, len(vocab))))
    unused_seeds = np.ones(len(vocab), bool)
    for topic in range(resp.shape[1]):
        unassigned = ~resp.any(axis=1)
        num_unassigned = max(unassigned.sum(), 1)
        unassigned_freq = np.bincount(word_idx, unassigned[review_idx])
        embeddings -= (embeddings @ unassigned / num_unassigned)[:, None]
        self_term = (
            projection
            * np.bincount(word_idx, (inv_norm * unassigned)[review_idx])
            * (1 - unassigned_freq / num_unassigned)
        )
        context = (
            np.array(
                [
                    np.bincount(word_idx, component[review_idx])
                    for component in embeddings * unassigned
                ]
            )
            - self_term
        )
        # The sum of n uncorrelated unit vectors has a squared norm of about n, so subtract that baseline.
        cohesion = ((context**2).sum(axis=0) - unassigned_freq) / (unassigned_freq + 1)
        seed_idx = np.argmax(np.where(unused_seeds, cohesion.round(9), -np.inf))
        members = contains_seed = np.bincount(review_idx, word_idx == seed_idx) > 0
        for _ in range(_GROWTH_STEPS):
            similarity = embeddings[:, members].mean(axis=1) @ embeddings
            members = contains_seed | (
                unassigned & (similarity > similarity[members].mean() / 3 + 1e-9)
            )
        resp[members, topic], unused_seeds[seed_idx] = 1, False
    resp /= np.maximum(resp.sum(axis=1, keepdims=True), 1)
    return _compute_topic_counts(
        block["bank"].iloc[0], vocab, review_idx, word_idx, resp
    )


def _update_topic_counts(
    block: pd.DataFrame, model: pd.DataFrame, num_topics: int
) -> pd.DataFrame:
    review_idx, word_idx, vocab = _encode_block(block)
    sizes = model[model["word"] == _REVIEW_COUNT_SENTINEL]
    word_rows = model[model["word"] != _REVIEW_COUNT_SENTINEL]
    counts = np.zeros((len(vocab), num_topics))
    log_prior = np.full(num_topics, -np.inf)
    totals = np.zeros(num_topics)
    counts[pd.Index(vocab).get_indexer(word_rows["word"]), word_rows["topic"]] = (
        word_rows["count"] / _FIXED_POINT_SCALE
    )
    log_prior[sizes["topic"]], totals[sizes["topic"]] = (
        np.log(sizes["count"]),
        sizes["words"] / _FIXED_POINT_SCALE,
    )
    log_probs = np.log(
        (counts + _SMOOTHING) / (totals + _SMOOTHING * block["vocabulary"].iloc[0])
    )
    log_joint = log_prior + np.column_stack(
        [np.bincount(review_idx, log_prob[word_idx]) for log_prob in log_probs.T]
    )
    resp = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return _compute_topic_counts(
        block["bank"].iloc[0],
        vocab,
        review_idx,
        word_idx,
        resp / resp.sum(axis=1, keepdims=True),
    )


def _topic_sizes(model: DataFrame) -> DataFrame:
    """Return the review count (``count``) and word count (``words``) per bank and topic."""
    is_word = F.col("word") != _REVIEW_COUNT_SENTINEL
    review_count, word_count = (
        F.sum(F.when(cond, F.col("count")).otherwise(0)) for cond in (~is_word, is_word)
    )
    return model.groupBy("bank", "topic").agg(
        review_count.alias("count"), word_count.alias("words")
    )


def _fit_topic_model(
    tokens: DataFrame, num_topics: int, num_iterations: int, block_words: int
) -> DataFrame:
    """Fit the model to materialized ``bank, ingest_seq, word`` rows and return its counts (``_COUNTS_SCHEMA``).

    Initialization uses one block per bank; the EM iterations use all blocks.
    """
    bank_stats = tokens.groupBy("bank").agg(
        F.ceil(F.count("*") / block_words).alias("blocks"),
        F.count_distinct("word").alias("vocabulary"),
    )
    bank_stats = materialize_lookup(bank_stats)
    blocks = bank_stats.join_to(tokens, ["bank"], ["ingest_seq"], "inner")
    blocks = blocks.withColumn("block", F.expr("pmod(xxhash64(ingest_seq), blocks)"))
    blocks = blocks.repartition(
        partitions_for_rows(tokens.sparkSession, tokens.count()), "bank", "block"
    ).persist()

    def sum_counts(counts: DataFrame) -> DataFrame:
        return materialize(
            counts.groupBy("bank", "word", "topic").agg(F.sum("count").alias("count"))
        )

    try:
        block_vocab = materialize(blocks.select("bank", "block", "word").distinct())
        block_keys = bank_stats.table.selectExpr(
            "bank", "explode(sequence(0, blocks - 1)) as block"
        )
        first_blocks = blocks.where("block = 0").groupBy("bank", "block")
        model = sum_counts(
            first_blocks.applyInPandas(
                lambda pdf: _initialize_topics(pdf, num_topics), _COUNTS_SCHEMA
            )
        )
        for _ in range(num_iterations):
            sizes = (
                _topic_sizes(model)
                .join(block_keys, "bank")
                .withColumn("word", F.lit(_REVIEW_COUNT_SENTINEL))
            )
            block_models = sizes.unionByName(
                model.join(block_vocab, ["bank", "word"]), allowMissingColumns=True
            )
            cogrouped = blocks.groupBy("bank", "block").cogroup(
                block_models.groupBy("bank", "block")
            )
            model = sum_counts(
                cogrouped.applyInPandas(
                    lambda pdf, model_pdf: _update_topic_counts(
                        pdf, model_pdf, num_topics
                    ),
                    _COUNTS_SCHEMA,
                )
            )
    finally:
        blocks.unpersist()
    return model


def discover_topics(
    reviews: DataFrame,
    word_forms: DataFrame,
    num_topics: int = TOPICS_PER_BANK,
    words_per_topic: int = 10,
    num_iterations: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each bank's topics, largest first, with their top words. A bank has at most one topic per distinct word.

    ``topic_share`` is the topic's fraction of the bank's reviews that contain words, and ``weight`` is the word's
    relative frequency in the topic. Words are ranked by how far that exceeds their relative frequency across all the
    bank's reviews. Results are deterministic.
    """
    tokens = explode_distinct_words(
        reviews.where("bank is not null"), word_forms, ["ingest_seq", "bank"]
    )
    model = _fit_topic_model(
        materialize(mask_keyword_stopwords(tokens, word_forms).dropna()),
        num_topics,
        num_iterations,
        block_words,
    )
    bank_window = Window.partitionBy("bank")
    sizes = (
        _topic_sizes(model)
        .where("words > 0")
        .select(
            "bank",
            "topic",
            "words",
            F.row_number()
            .over(bank_window.orderBy(F.desc("count"), "topic"))
            .alias("topic_no"),
            (F.col("count") / F.sum("count").over(bank_window)).alias("topic_share"),
            F.sum("words").over(bank_window).alias("bank_words"),
        )
    )
    words = model.where(F.col("word") != _REVIEW_COUNT_SENTINEL)
    words = words.withColumn(
        "overall", F.sum("count").over(Window.partitionBy("bank", "word"))
    )
    words = materialize_lookup(sizes).join_to(
        words, ["bank", "topic"], ["word"], "inner"
    )
    words = words.selectExpr(
        "*",
        "count / words as weight",
        "count / words - overall / bank_words as surplus",
    )
    order = [F.round("surplus", 9).desc(), F.desc("count"), "word"]
    top_words = top_per_group(
        words, ["bank", "topic_no"], order, words_per_topic, "word_rank"
    )
    return top_words.select(
        "bank", "topic_no", "topic_share", "word_rank", "word", "weight"
    )


def draft_theme_rules(topics: DataFrame) -> DataFrame:
    """Convert :func:`discover_topics` output to editable theme rules. Smaller topics take priority over larger ones."""
    topic_keywords = topics.groupBy("bank", "topic_no").agg(
        F.expr("sort_array(collect_list(struct(word_rank, word))).word as keywords")
    )
    return topic_keywords.selectExpr(
        "bank",
        "row_number() over (partition by bank order by topic_no desc) as priority",
        "array_join(slice(keywords, 1, 3), ' / ') as theme",
        "keywords",
    )
