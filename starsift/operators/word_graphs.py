"""Keyword clustering and centrality per bank, used as input for writing theme rules.

Clustering uses a co-occurrence matrix that counts the reviews containing each keyword pair. Spark builds it from all
reviews; its size depends only on the number of keywords, so each bank's matrix is then analysed in a single task.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.keywords import (
    TOP_KEYWORDS,
    VOCABULARY_SIZE,
    top_by_score,
    top_by_frequency,
)
from starsift.operators.words import (
    explode_distinct_words,
    collect_word_lists,
    explode_words,
)
from starsift.plans.scratch import materialize
from starsift.plans.sizing import broadcast_if_measured_small, partitions_for_rows

MAX_KEYWORDS = 1_000
DAMPING = 0.85
MAX_LINKS_PER_PIECE = 1_000_000

_ITERATIONS_PER_CHECKPOINT = 5


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's keyword co-occurrences per bank from its review-keyword matrix. Rows must be sorted by bank."""

    def iter_partial_counts() -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            doc_term = np.zeros((batch.num_rows, size), np.float32)
            doc_term[
                pc.list_parent_indices(batch["held"]).to_numpy(),
                pc.list_flatten(batch["held"]).to_numpy(),
            ] = 1
            banks = pc.run_end_encode(batch["bank"])
            for bank, rows in zip(
                banks.values.to_pylist(),
                np.split(doc_term, banks.run_ends.to_numpy()[:-1]),
            ):
                yield bank, (rows.T @ rows).astype(np.int64)

    for bank, partial_counts in groupby(
        iter_partial_counts(), key=lambda item: item[0]
    ):
        counts = np.triu(sum(matrix for _, matrix in partial_counts)).ravel()
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "bank": pa.repeat(bank, len(cells)),
                "cell": cells,
                "reviews": counts[cells],
            }
        )


def _analyse_keywords(
    words: DataFrame,
    size: int,
    analyse: Callable[[np.ndarray, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``analyse`` with each bank's top ``size`` words by document frequency and their co-occurrence matrix."""
    if size > MAX_KEYWORDS:
        raise ValueError(
            f"a bank's keyword matrix has to fit one task, so it may have {MAX_KEYWORDS} keywords at most"
        )
    keywords = broadcast_if_measured_small(
        top_by_frequency(words, ["bank"], "word", size, "review_count")
    )
    cooccurrences = (
        words.join(keywords, ["bank", "word"])
        .groupBy("ingest_seq", "bank")
        .agg(F.expr("collect_list(word_rank - 1) as held"))
        .select("bank", "held")
        .sortWithinPartitions("bank")
        .mapInArrow(
            lambda batches: _count_cooccurrences(batches, size),
            "bank string, cell bigint, reviews bigint",
        )
        .groupBy("bank", "cell")
        .agg(F.sum("reviews").alias("reviews"))
    )

    def analyse_bank(vocab: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(vocab), len(vocab)), np.int64)
        row_idx, col_idx = np.divmod(cells["cell"].to_numpy(), size)
        counts[row_idx, col_idx] = counts[col_idx, row_idx] = cells[
            "reviews"
        ].to_numpy()
        return analyse(
            vocab.sort_values("word_rank")["word"].to_numpy(), counts
        ).assign(bank=vocab["bank"].iloc[0])

    return (
        keywords.groupBy("bank")
        .cogroup(cooccurrences.groupBy("bank"))
        .applyInPandas(analyse_bank, schema)
    )


def keyword_clusters(
    reviews: DataFrame,
    word_forms: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_cooccurrences: int = 3,
    inverse_min_jaccard: int = 10,
) -> DataFrame:
    """Cluster each bank's keywords, naming each cluster after its alphabetically first keyword.

    Two keywords share an edge if they co-occur in at least ``min_cooccurrences`` reviews and their Jaccard similarity
    is at least ``1 / inverse_min_jaccard``. Clusters are the connected components of this graph.
    """

    def find_connected_components(
        words: np.ndarray, counts: np.ndarray
    ) -> pd.DataFrame:
        doc_freq = counts.diagonal()
        union_counts = doc_freq[:, None] + doc_freq - counts
        reachable = (
            (counts >= min_cooccurrences)
            & (counts * inverse_min_jaccard >= union_counts)
        ) | np.eye(len(words), dtype=bool)
        # Compute the transitive closure: each squaring doubles the maximum path length.
        for _ in range(len(words).bit_length()):
            adjacency = reachable.astype(np.float32)
            reachable = adjacency @ adjacency > 0
        names = [min(words[component_mask]) for component_mask in reachable]
        return pd.DataFrame(
            {
                "keyword": words,
                "review_count": doc_freq,
                "cluster_name": names,
                "cluster_size": reachable.sum(axis=1),
            }
        )

    review_words = explode_distinct_words(
        reviews.where("bank is not null"), word_forms, ["ingest_seq", "bank"]
    )
    schema = "bank string, keyword string, review_count bigint, cluster_name string, cluster_size int"
    return _analyse_keywords(review_words, size, find_connected_components, schema)


def _build_neighbour_graph(
    reviews: DataFrame, word_forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of each bank's word adjacency graph.

    Edges run in both directions, and ``share`` is an edge's fraction of its source node's total weight.
    """
    word_lists = collect_word_lists(
        explode_words(
            reviews.where("bank is not null"), word_forms, ["ingest_seq", "bank"]
        )
    )
    bigrams = word_lists.selectExpr(
        "bank",
        "inline(arrays_zip(words, slice(words, 2, size(words)))) as (one, other)",
    )
    pair_counts = materialize(
        bigrams.where("one != other")
        .groupBy(
            "bank",
            F.expr("least(one, other) as low"),
            F.expr("greatest(one, other) as high"),
        )
        .count()
    )
    edges = pair_counts.selectExpr(
        "bank", "stack(2, low, high, high, low) as (word, neighbour)", "count"
    )
    nodes = materialize(
        edges.groupBy("bank", "word")
        .agg(F.sum("count").alias("strength"), F.count("*").alias("degree"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    targets = nodes.selectExpr("bank", "word as neighbour", "node as target")
    indexed_edges = edges.join(nodes, ["bank", "word"]).join(
        targets, ["bank", "neighbour"]
    )
    return nodes, materialize(
        indexed_edges.selectExpr(
            "node", "degree", "target", "count / strength as share"
        )
    )


def keyword_centrality(
    reviews: DataFrame,
    word_forms: DataFrame,
    limit: int = TOP_KEYWORDS,
    iterations: int = 20,
) -> DataFrame:
    """Return each bank's top words by TextRank (Mihalcea and Tarau, EMNLP 2004) over the word adjacency graph.

    The graph size is unbounded, so every iteration is a distributed join. Edges are partitioned once and cached, and
    only pre-aggregated scores are shuffled. The edges of high-degree nodes are salted to limit skew.
    """
    nodes, edges = _build_neighbour_graph(reviews, word_forms)
    num_salts_sql = f"ceil(degree / {MAX_LINKS_PER_PIECE})"
    edge_count, needs_salting = nodes.selectExpr(
        "coalesce(sum(degree), 0)", f"bool_or({num_salts_sql} > 1)"
    ).first()
    join_keys = ["node", "piece"] if needs_salting else ["node"]
    num_partitions = partitions_for_rows(reviews.sparkSession, edge_count)
    edges = edges.selectExpr(
        "node", f"pmod(xxhash64(target), {num_salts_sql}) as piece", "target", "share"
    )
    edges = (
        edges.select(*join_keys, "target", "share")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    # Edges are bidirectional, so counting a node's incoming contributions gives its degree.
    agg_exprs = F.count("*").alias("degree"), F.expr(
        f"1 - {DAMPING} + {DAMPING} * sum(score * share) as score"
    )
    scores = nodes.selectExpr("node", "degree", "1D as score")
    try:
        for iteration in range(1, iterations + 1):
            if "piece" in join_keys:
                scores = scores.selectExpr(
                    "*", f"explode(sequence(0, {num_salts_sql} - 1)) as piece"
                )
            contributions = edges.join(
                scores.repartition(num_partitions, *join_keys).hint("merge"), join_keys
            )
            scores = contributions.groupBy(F.expr("target as node")).agg(*agg_exprs)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        edges.unpersist()
    return top_by_score(nodes.join(scores, "node"), "word", limit)
