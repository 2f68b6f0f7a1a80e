"""An exact Jaccard self-join on word n-grams, using prefix filtering (PPJoin+; Xiao et al., 2008).

With shingles sorted by ascending corpus frequency, two similar sets must share a shingle in their prefixes. Boilerplate
sorts last and so generates no candidates, and most documents are pruned immediately because none of their prefix
shingles occurs in another document.

The remaining documents are partitioned into tiles of bounded size, with similar ones mostly co-located. Joining
prefixes to the tiles that contain them determines which tiles each document must be compared against, and each
candidate pair is compared in exactly one task. Tasks emit link counts and a spanning forest instead of pairs.

Exact duplicates add no comparisons. A large cluster of near duplicates is spread over many tasks, but counting its
links requires verifying every one. When only the components are needed, such a cluster is first connected by joining
adjacent tiles in a ring, and documents already known to be connected are not compared again.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from starsift.llm.components import (
    LOCAL_COMPONENTS_SCHEMA,
    connected_components,
    build_components_table,
    merge_roots,
    with_components,
)
from starsift.llm.plans import stored
from starsift.llm.shards import SHARD_BYTES, CountLookup, TextShards, shard_texts
from starsift.llm.shingles import hashed_shingles, encode_shingles
from starsift.llm.texts import nest_rows, row_key
from starsift.plans.sizing import broadcast_if_small, join_lookup

_SIGNATURES = """node long, fingerprint binary, first_id long, copies long, n_shingles long,
    anchor long, weight long, prefix array<long>, suffix array<int>, text string"""
_SHIPPED = ("node", "copies", "n_shingles", "prefix", "suffix", "text")

# Number of hash buckets in which the suffix filter counts shingles.
_RANGES = 32
# A tile is a quarter of a shard. A fixed per-document overhead in bytes bounds the number of documents per tile.
_TILES_PER_SHARD = 4
_DOCUMENT_BYTES = 1024
_FIRST_VERIFIED = 8
# Up to this many salt buckets, an all-pairs join is cheaper than pre-clustering them.
_FEW_PARTS = 16
_NO_CROWD = -1


def _ceil_times(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def _prefix_length(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return size - _ceil_times(size, threshold) + 1


def _compute_signatures(
    shard: pa.Table, count: CountLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Compute a ``_SIGNATURES`` row for each text in the shard.

    ``anchor``, ``prefix``, ``suffix`` and ``text`` are null unless a prefix shingle also occurs in another text.
    ``prefix`` omits the shingles unique to the text, which sort first. ``suffix`` counts the shingles after the prefix
    by hash bucket. ``anchor`` is the first of the prefix's more frequent shingles, which near duplicates tend to share.
    """
    hashes, sizes = hashed_shingles(shard["text"], width)
    frequency = count(hashes)
    offsets = sizes_to_offsets(sizes)
    prefix_lengths = _prefix_length(sizes, threshold)
    unique_counts = np.diff(sizes_to_offsets(frequency == 1)[offsets])
    is_candidate = (unique_counts < prefix_lengths) & (sizes > 0)
    anchors, prefixes, suffixes = ([None] * len(shard) for _ in range(3))
    for i in np.flatnonzero(is_candidate).tolist():
        frequency_order = offsets[i] + np.argsort(
            frequency[offsets[i] : offsets[i + 1]], kind="stable"
        )
        shared = frequency_order[unique_counts[i] : prefix_lengths[i]]
        prefixes[i] = hashes[shared].view(np.int64)
        anchors[i] = prefixes[i][
            np.argmax(frequency[shared] > frequency[shared[-1]] // 2)
        ]
        suffixes[i] = np.bincount(
            hashes[frequency_order[prefix_lengths[i] :]].view(np.int64) % _RANGES,
            minlength=_RANGES,
        )
    return pa.table(
        {
            "node": (shard["shard"][0].as_py() << 32) + np.arange(len(shard)),
            **{name: shard[name] for name in ("fingerprint", "first_id", "copies")},
            "n_shingles": sizes,
            "anchor": pa.array(anchors, pa.int64()),
            "weight": pc.binary_length(shard["text"]).to_numpy().astype(np.int64)
            + _DOCUMENT_BYTES,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "suffix": pa.array(suffixes, pa.list_(pa.int64())).cast(
                pa.list_(pa.int32())
            ),
            "text": pc.if_else(is_candidate, shard["text"], None),
        }
    )


class _PrefixIndex:
    """An inverted index over the prefix shingles of one task's documents, which must be sorted by tile."""

    def __init__(self, docs: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.sizes = docs["n_shingles"].to_numpy()
        prefixes = docs["prefix"].combine_chunks()
        shingles = prefixes.flatten().to_numpy()
        counts = prefixes.value_lengths().to_numpy()
        self.edges = sizes_to_offsets(counts)
        self.owner = segment_ids(counts)
        # For each posting, count the shingles that follow it in its document, in total and per hash bucket.
        position = concat_ranges(_prefix_length(self.sizes, threshold) - counts, counts)
        self.later = self.sizes[self.owner] - position - 1
        cumulative_counts = np.cumsum(
            shingles[:, None] % _RANGES == np.arange(_RANGES), axis=0, dtype=np.int32
        )
        suffixes = (
            docs["suffix"].combine_chunks().flatten().to_numpy().reshape(-1, _RANGES)
        )
        self.later_by_range = (suffixes + cumulative_counts[self.edges[1:] - 1])[
            self.owner
        ] - cumulative_counts
        self.list_start = np.unique(shingles, return_inverse=True)[1] * len(docs)
        self.postings = np.argsort(self.list_start + self.owner)
        self.sorted_keys = (self.list_start + self.owner)[self.postings]

    def candidates(self, doc: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices below ``stop`` that pass all filters for ``doc``, and their minimum overlaps."""
        probe = np.arange(self.edges[doc], self.edges[doc + 1])
        starts = np.searchsorted(self.sorted_keys, self.list_start[probe])
        counts = (
            np.searchsorted(self.sorted_keys, self.list_start[probe] + stop) - starts
        )
        hits = self.postings[concat_ranges(starts, counts)]
        # Evaluate each pair once, at its first shared shingle; earlier shingles cannot add to the overlap.
        first_hit = np.full(stop, len(hits))
        np.minimum.at(first_hit, self.owner[hits], np.arange(len(hits)))
        candidate_docs = np.flatnonzero(first_hit < len(hits))
        probe, hits = (
            probe[
                np.searchsorted(np.cumsum(counts), first_hit[candidate_docs], "right")
            ],
            hits[first_hit[candidate_docs]],
        )

        size = self.sizes[doc]
        candidate_sizes = self.sizes[candidate_docs]
        min_overlap = _ceil_times(
            size + candidate_sizes, self.threshold / (1 + self.threshold)
        )
        length_mask = np.minimum(size, candidate_sizes) >= _ceil_times(
            np.maximum(size, candidate_sizes), self.threshold
        )
        position_mask = (
            1 + np.minimum(self.later[probe], self.later[hits]) >= min_overlap
        )
        probe, hits, candidate_docs, min_overlap = (
            values[length_mask & position_mask]
            for values in (probe, hits, candidate_docs, min_overlap)
        )
        suffix_mask = (
            1
            + np.minimum(self.later_by_range[probe], self.later_by_range[hits]).sum(
                axis=1
            )
            >= min_overlap
        )
        return candidate_docs[suffix_mask], min_overlap[suffix_mask]


def _join_tiles(
    docs: pa.Table, width: int, threshold: Fraction, count_links: bool
) -> pa.Table:
    """Run the similarity join within one tile or across two, and return ``LOCAL_COMPONENTS_SCHEMA`` rows.

    If ``count_links`` is false, find only enough links to determine the connected components.
    """
    docs = docs.sort_by([("tile", "ascending"), ("node", "ascending")])
    tiles = docs["tile"].to_numpy()
    copies = docs["copies"].to_numpy()
    last_tile_start = np.searchsorted(tiles, tiles[-1])
    index = _PrefixIndex(docs, threshold)
    shingles, sizes = encode_shingles(docs["text"], width)
    shingle_sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
    in_doc = np.zeros(shingles.max() + 1, bool)
    roots = np.arange(len(docs))
    link_counts = np.zeros(len(docs), np.int64)
    for doc in range(last_tile_start, len(docs)):
        candidate_docs, min_overlap = index.candidates(doc, last_tile_start or doc)
        in_doc[shingle_sets[doc]], batch_size = True, (
            len(candidate_docs) if count_links else _FIRST_VERIFIED
        )
        while len(candidate_docs):
            batch = candidate_docs[:batch_size]
            shared = in_doc.take(
                np.concatenate(
                    [shingle_sets[candidate] for candidate in batch.tolist()]
                )
            )
            matches = batch[
                np.add.reduceat(
                    shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int32
                )
                >= min_overlap[:batch_size]
            ]
            link_counts[doc] += copies[matches].sum()
            link_counts[matches] += copies[doc]
            roots = merge_roots(roots, matches, np.full(len(matches), doc))
            unconnected = batch_size + np.flatnonzero(
                roots[candidate_docs[batch_size:]] != roots[doc]
            )
            candidate_docs = candidate_docs[unconnected]
            min_overlap = min_overlap[unconnected]
            batch_size = 4 * batch_size
        in_doc[shingle_sets[doc]] = False
    return build_components_table(docs["node"].to_numpy(), roots, link_counts)


def _find_skewed_keys(candidates: DataFrame, key: str, tile_bytes: int) -> DataFrame:
    """Return the ``key`` values whose documents exceed half a tile, with their number of salt buckets (``parts``)."""
    return (
        candidates.groupBy(key)
        .agg(F.ceil(F.sum("weight") / (tile_bytes / 2)).alias("parts"))
        .filter("parts > 1")
    )


def _salt_skewed_keys(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    with_bucket_counts = join_lookup(
        candidates,
        _find_skewed_keys(candidates, "anchor", tile_bytes),
        ["anchor"],
        ["node"],
    )
    return with_bucket_counts.withColumn(
        "part", F.expr("pmod(xxhash64(node), coalesce(parts, 1))")
    )


def _tie_crowds(
    candidates: DataFrame, join: Callable, tile_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Pre-cluster the documents of skewed anchors by joining each salt bucket with only the next one in a ring.

    Return the local components and each document's ``crowd``: the label of its large cluster, or ``_NO_CROWD``. Each
    large cluster gets its own anchor, so that the documents outside it end up in few tiles.
    """
    skewed = _salt_skewed_keys(candidates, tile_bytes).filter("parts > 1")
    ring = skewed.selectExpr(
        "anchor",
        *_SHIPPED,
        "0 as tile",
        "explode(array(part, (part + 1) % parts)) as turn",
    )
    local_components = stored(
        ring.groupBy("anchor", "turn").applyInArrow(join, LOCAL_COMPONENTS_SCHEMA),
        "ties",
    )
    labels = connected_components(local_components)
    labelled = candidates.select("node", "anchor", "weight", "prefix").join(
        labels, "node", "left"
    )
    labelled = stored(
        labelled.withColumn("label", F.coalesce("label", "node")), "labelled"
    )
    labelled = join_lookup(
        labelled, _find_skewed_keys(labelled, "label", tile_bytes), ["label"], ["node"]
    )
    cluster_exprs = (
        "if(parts is null, anchor, label) as anchor",
        f"if(parts is null, {_NO_CROWD}, label) as crowd",
    )
    return local_components, labelled.selectExpr(
        "node", "weight", "prefix", *cluster_exprs
    )


def _find_candidate_tiles(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Return a ``node, tile, other`` row for each tile that a document must be compared against.

    A tile qualifies if it has another document that shares a prefix shingle and is not in the same large cluster.
    """
    total_bytes, has_large_clusters = candidates.selectExpr(
        "sum(weight)", f"any(crowd != {_NO_CROWD})"
    ).first()
    num_tiles = math.ceil((total_bytes or 1) / tile_bytes)
    postings = _salt_skewed_keys(candidates, tile_bytes).selectExpr(
        "node",
        "crowd",
        f"pmod(xxhash64(anchor, part), {num_tiles}) as tile",
        "explode(prefix) as shingle",
    )
    shingle_tiles = postings.groupBy(
        "shingle", "crowd", F.col("tile").alias("other")
    ).agg(F.expr("count(*) > 1 as several"))
    shingle_tiles = stored(shingle_tiles, "holders")
    if has_large_clusters:
        # Join at the cluster level to avoid pairing a large cluster's documents with its own tiles.
        other_tiles = shingle_tiles.withColumnRenamed("crowd", "theirs")
        shingle_tiles = (
            shingle_tiles.select("shingle", "crowd")
            .distinct()
            .join(other_tiles, "shingle")
        )
        shingle_tiles = shingle_tiles.filter(f"crowd != theirs or crowd = {_NO_CROWD}")
        shingle_tiles = stored(
            shingle_tiles.withColumn("several", F.expr("several or crowd != theirs")),
            "holders",
        )
    tile_matches = join_lookup(
        postings, shingle_tiles, ["shingle", "crowd"], ["tile"], "inner"
    )
    return (
        tile_matches.filter("other != tile or several")
        .select("node", "tile", "other")
        .distinct()
    )


def _cluster_texts(
    shards: TextShards,
    width: int,
    threshold: float,
    shard_bytes: int,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles have at least one word, and the threshold is above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    tile_bytes = shard_bytes // _TILES_PER_SHARD

    def join(docs: pa.Table) -> pa.Table:
        return _join_tiles(docs, width, min_similarity, count_links)

    signatures = shards.map_with_counts(
        lambda texts: hashed_shingles(texts, width)[0],
        partial(_compute_signatures, width=width, threshold=min_similarity),
        _SIGNATURES,
    )
    signatures = stored(signatures, "signatures")
    candidates = signatures.filter("anchor is not null")
    ring_components = None
    labelled = candidates.withColumn("crowd", F.lit(_NO_CROWD))
    if (
        not count_links
        and not _find_skewed_keys(candidates, "anchor", tile_bytes)
        .filter(f"parts > {_FEW_PARTS}")
        .isEmpty()
    ):
        ring_components, labelled = _tie_crowds(candidates, join, tile_bytes)
    tiled_docs = candidates.select(*_SHIPPED).join(
        _find_candidate_tiles(labelled, tile_bytes), "node"
    )
    local_components = tiled_docs.groupBy(
        F.least("tile", "other"), F.greatest("tile", "other")
    ).applyInArrow(join, LOCAL_COMPONENTS_SCHEMA)
    texts = signatures.select("node", "fingerprint", "first_id", "copies", "n_shingles")
    return with_components(
        texts,
        (
            local_components
            if ring_components is None
            else local_components.union(ring_components)
        ),
    )


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id, n_links`` for each row.

    A document's shingles are its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest non-null id in the document's connected component, including its own. ``shard_bytes`` controls task size
    and does not affect the result.

    Null, empty and blank texts have no shingles and are never linked. Rows with null or duplicate ids are treated as
    separate documents. Texts are compared in full, other columns are ignored, and empty input produces empty output.
    """
    shards = shard_texts(docs, shard_bytes)
    components = _cluster_texts(
        shards, width, threshold, shard_bytes, count_links=True
    ).filter("n_shingles > 0")
    components = stored(
        components.select("fingerprint", "n_shingles", "component_id", "n_links"),
        "classes",
    )
    return join_lookup(
        shards.members, components, ["fingerprint"], ["doc_id"]
    ).selectExpr(
        "doc_id",
        "coalesce(n_shingles, 0) as n_shingles",
        "coalesce(component_id, doc_id) as component_id",
        "coalesce(n_links, 0) as n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_components` component, choosing one with the smallest id.

    All columns are preserved. Rows without words are never linked, so they are all kept.
    """
    shards = shard_texts(docs, shard_bytes)
    components = _cluster_texts(
        shards, width, threshold, shard_bytes, count_links=False
    ).filter("n_shingles > 0 and n_links > 0")
    components = stored(
        components.select("fingerprint", "first_id", "leads"), "classes"
    )
    grouped = join_lookup(
        shards.members, components, ["fingerprint"], ["doc_id"], "inner"
    )
    grouped = grouped.groupBy(F.struct("doc_id", "fingerprint").alias("key")).agg(
        F.expr("any(leads and doc_id <=> first_id) as stays"),
        F.count("*").alias("rows"),
    )
    duplicate_keys = stored(
        grouped.filter("not stays or rows > 1").select("key", "stays"), "surplus"
    )
    rows = nest_rows(docs, key=row_key())
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    if not duplicate_keys.filter("stays").isEmpty():
        canonical_copies = rows.join(
            broadcast_if_small(duplicate_keys.filter("stays")), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
