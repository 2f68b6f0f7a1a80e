"""Tests for keywords, topics and noun phrases on small synthetic corpora."""

import random
from collections import Counter

import pytest

from starsift import schemas
from starsift.operators import keywords, noun_phrases, word_graphs, words
from starsift.operators.themes import with_themes
from starsift.operators.topics import discover_topics, draft_theme_rules
from starsift.queries import keywords as queries
from tests.support import assert_rows, collect_rows

WORD_FORMS = [
    ("the", None, None, True, True),
    ("thing", None, "NOUN", True, True),
    ("please", None, None, False, True),
    ("crashes", "crash", "NOUN", False, False),
    ("screens", "screen", "NOUN", False, False),
    *[
        (token, None, "NOUN", False, False)
        for token in ("app", "login", "screen", "transfer", "id")
    ],
    *[(token, None, "ADJ", False, False) for token in ("slow", "new")],
    ("update", None, "VERB", False, False),
]


@pytest.fixture
def forms(frame):
    return frame(schemas.WORD_FORMS, WORD_FORMS)


def make_synthetic_word(index: int) -> str:
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in f"{index:05d}")


def test_clean_text_preserves_token_order_and_duplicates(texts, forms):
    actual = words.clean_text(
        texts(["The app crashes, app crashes!", "the", None]), forms
    )
    assert_rows(actual, [(0, "app crash app crash", 4), (1, "", 0), (2, "", 0)])


def test_tfidf_counts_empty_reviews_and_bigrams_span_stop_words(texts, forms):
    actual = keywords.tfidf_keywords(
        texts(["app please crashes", "app", ""]), forms
    ).selectExpr("term_rank", "term", "round(score, 4)")
    assert_rows(
        actual, [(1, "app", 0.4912), (2, "app crash", 0.2076), (3, "crash", 0.2076)]
    )


def test_tfidf_selects_vocabulary_by_term_frequency_and_normalizes_vectors(
    texts, forms
):
    reviews = texts(["app app app", "login screen", "login"])
    actual = keywords.tfidf_vectors(reviews, forms, vocabulary_size=1)
    assert_rows(actual, [(0, "Alder Bank", "app", 3, 1.0)])


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(texts, forms):
    rng = random.Random(4)
    samples = [
        30_000 ** rng.random() if rng.random() < 0.6 else rng.randrange(30_000)
        for _ in range(60_000)
    ]
    tokens = [make_synthetic_word(int(sample)) for sample in samples]
    reviews = texts(
        [" ".join(tokens[i : i + 20]) for i in range(0, len(tokens), 20)]
    ).repartition(5)
    estimates = {
        word: (count, total)
        for _, word, count, total in collect_rows(
            keywords.approx_top_words(reviews, forms)
        )
    }
    exact_counts, total = Counter(tokens), len(tokens)
    assert {word for word, count in exact_counts.items() if count > total / 100} <= set(
        estimates
    )
    for word, (count, reported_total) in estimates.items():
        assert (
            reported_total == total
            and exact_counts[word] >= total / 200
            and abs(count - exact_counts[word]) <= total / 200
        )


def test_long_edge_chain_forms_single_cluster(texts, forms, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    chain = [make_synthetic_word(i) for i in range(150)]
    reviews = [f"{src} {dst}" for src, dst in zip(chain, chain[1:])] * 3 + [
        f"alone {chain[0]}"
    ] * 2
    actual = word_graphs.keyword_clusters(texts(reviews), forms)
    expected = [(word, chain[0], 150) for word in chain] + [("alone", "alone", 1)]
    assert_rows(
        collect_rows(actual, "keyword", "cluster_name", "cluster_size"), expected
    )


@pytest.mark.parametrize("links_per_piece", [1, 100])
def test_star_graph_centrality_with_and_without_chunking(
    texts, forms, monkeypatch, links_per_piece
):
    monkeypatch.setattr(word_graphs, "MAX_LINKS_PER_PIECE", links_per_piece)
    hub_score = leaf_score = 1.0
    for _ in range(7):
        hub_score, leaf_score = (
            0.15 + 0.85 * 2 * leaf_score,
            0.15 + 0.85 * hub_score / 2,
        )
    actual = word_graphs.keyword_centrality(
        texts(["login app app screen", "alone"]), forms, iterations=7
    )
    assert_rows(
        actual.drop("bank"),
        [(1, "app", hub_score), (2, "login", leaf_score), (3, "screen", leaf_score)],
    )


def test_recovers_known_topics_and_drafts_matching_theme_rules(texts, forms):
    rng = random.Random(6)
    true_topics = [
        [make_synthetic_word(100 * topic + i) for i in range(8)] for topic in range(7)
    ]
    topic_ids = rng.choices(range(7), weights=range(3, 10), k=2000)
    noise_words = sum(true_topics, [])
    reviews = texts(
        [
            " ".join(
                [*rng.sample(true_topics[topic], 4), rng.choice(noise_words), "app"]
            )
            for topic in topic_ids
        ]
    )
    topics = discover_topics(reviews, forms, words_per_topic=8).cache()
    rules = draft_theme_rules(topics)
    assert sorted(sorted(rule.keywords) for rule in rules.collect()) == true_topics
    shares = [
        share
        for _, share in sorted(set(collect_rows(topics, "topic_no", "topic_share")))
    ]
    assert shares == sorted(shares, reverse=True) and sum(shares) == pytest.approx(1)
    assert with_themes(reviews, rules).filter("identified_theme = 'Other'").count() == 0
    assert_rows(
        discover_topics(reviews.repartition(5), forms, words_per_topic=8),
        collect_rows(topics),
    )
    topics.unpersist()


def test_finds_rare_topic_when_bank_spans_multiple_blocks(texts, forms):
    rng = random.Random(7)
    common_topics = [
        [make_synthetic_word(100 * topic + i) for i in range(40)] for topic in range(6)
    ]
    rare_topic = [make_synthetic_word(1000 + i) for i in range(10)]
    reviews = [rng.sample(rng.choice(common_topics), 6) for _ in range(4000)] + [
        rng.sample(rare_topic, 4) for _ in range(120)
    ]
    actual = discover_topics(
        texts(map(" ".join, reviews)), forms, block_words=6000
    ).filter("topic_no = 7")
    assert_rows(collect_rows(actual, "word"), [(word,) for word in rare_topic])


def test_discovers_topics_for_every_bank_with_keywords(spark, awkward_dir):
    topics = queries.discover_topics(spark, awkward_dir).collect()
    assert {row.bank for row in topics} == {
        row.bank for row in queries.keyword_clusters(spark, awkward_dir).collect()
    }
    assert all(
        1 <= row.topic_no <= 7 and 0 < row.weight <= 1 and 0 <= row.topic_share <= 1
        for row in topics
    )


def test_dictionary_tagger_infers_part_of_speech_from_context(texts, forms):
    reviews = texts(
        [
            "I can't transfer. The transfer is slow",
            "the update broke my gizmo, update it",
            "New login screens! app slow transfer",
            "slow, app thing id",
            None,
        ]
    )
    actual = noun_phrases.noun_phrases(
        reviews, forms, noun_phrases.dictionary_tagger(forms)
    )
    nouns = [
        ("app", 2),
        ("transfer", 2),
        ("gizmo", 1),
        ("login", 1),
        ("screen", 1),
        ("update", 1),
    ]
    expected = [("noun", rank, *noun) for rank, noun in enumerate(nouns, 1)]
    expected += [
        ("phrase", 1, "new login screen", 1),
        ("phrase", 2, "slow transfer", 1),
    ]
    assert_rows(actual.drop("bank"), expected)


def test_custom_tagger_receives_full_review_text(texts, forms):
    def load_model():
        def tag(text):
            return [
                (word, word.rstrip("s"), "PROPN" if word.istitle() else "X")
                for word in text.split()
            ]

        return lambda batch: map(tag, batch)

    reviews = texts(["x " * 60_000 + "Gold Cards", "Gold and Cards", "", None])
    actual = noun_phrases.noun_phrases(
        reviews, forms, noun_phrases.model_tagger(load_model)
    )
    assert_rows(
        actual.drop("bank"),
        [("noun", 1, "card", 2), ("noun", 2, "gold", 2), ("phrase", 1, "gold card", 1)],
    )
