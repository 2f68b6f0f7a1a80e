"""Exact near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine at least t lie within a squared distance of 2 - 2t. Cut their coordinates into blocks and give
each block its proportional share of that budget: at least one block must stay within its share. So a range join in each
low-dimensional block finds every pair, and a random rotation first makes all blocks equally selective.

Each range join runs on a grid, in which a vector lives in one cell and visits some that it can reach. Crowded cells are
tiled, and tasks report counts and a spanning forest, never pairs. Only 16-bit rotated coordinates travel to the cells.
Their rounding error is bounded, so they settle every candidate but those within a hair of the threshold. The vectors of
these few are fetched afterwards and meet again in the same tiles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import binary_array, sizes_to_offsets, to_bytes_and_offsets
from starsift.llm.components import merge_roots, with_components
from starsift.llm.plans import stored
from starsift.llm.range_join import (
    find_pairs_within_radius,
    assign_grid_cells,
    squared_distances,
)
from starsift.llm.texts import fingerprint
from starsift.plans.sizing import broadcast_if_small, join_lookup

BLOCK_DIMENSIONS = 8
# A task compares about this many residents of a cell with this many of its residents and visitors.
TILE_VECTORS = 65_536

# Rotated coordinates are rounded to whole steps, this many to the unit. The range joins drop the last bits, so that
# block distances are exact in single precision and every task agrees on the first block in which a pair is close.
_QUANTIZATION_SCALE = 32_767
_DROPPED_BITS = 5
_BLOCK_SCALE = _QUANTIZATION_SCALE / (1 << _DROPPED_BITS)
# Vectors with more dimensions than this get proportionally smaller tiles, which bounds the memory of a task.
_TILE_DIMENSIONS = 256

_CELL_ASSIGNMENT_TYPE = pa.struct(
    [("block", pa.int32()), ("cell", pa.int64()), ("resident", pa.bool_())]
)
_TILE_KEY = ("size", "block", "cell", "tile")
_TILE_MEMBER_COLUMNS = (*_TILE_KEY, "node", "resident", "host", "guest")
_TILE_RESULT_SCHEMA = """size int, block int, cell long, tile long, node long, resident boolean, host boolean, guest boolean,
    root long, links long, in_doubt boolean"""


def _block_ranges(dimensions: int, threshold: float) -> list[tuple[slice, float]]:
    """Each block's coordinates and its range in block steps, widened by the most that rounding can add."""
    parts = np.array_split(
        np.arange(dimensions), math.ceil(dimensions / BLOCK_DIMENSIONS)
    )
    per_coordinate = _BLOCK_SCALE * math.sqrt((2 - 2 * threshold) / dimensions) + 1.001
    return [
        (slice(part[0], part[-1] + 1), per_coordinate * math.sqrt(len(part)))
        for part in parts
    ]


def _to_block_scale(rotated: np.ndarray) -> np.ndarray:
    return (rotated >> _DROPPED_BITS).astype(np.float32)


def _unpack_vectors(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return to_bytes_and_offsets(column)[0].view(dtype).reshape(len(column), -1)


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, scaled by powers of two so that no square overflows, and their norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (left, left_norms), (right, right_norms) = _scale_vectors(left), _scale_vectors(
        right
    )
    return left @ right.T / np.outer(left_norms, right_norms)


def _rotation_matrix(dimensions: int) -> np.ndarray:
    """A random rotation that is the same in every task."""
    rotation, upper = np.linalg.qr(
        np.random.RandomState(dimensions).standard_normal((dimensions, dimensions))
    )
    return rotation * np.sign(np.diag(upper))


def _assign_cells(rotated: np.ndarray, threshold: float, halvings: int) -> pa.ListArray:
    """Each vector's ``_PLACES`` in the grids of all blocks."""
    spread = _BLOCK_SCALE / math.sqrt(rotated.shape[1])
    found = []
    for block, (columns, reach) in enumerate(
        _block_ranges(rotated.shape[1], threshold)
    ):
        point, cell, resident = assign_grid_cells(
            _to_block_scale(rotated[:, columns]), reach, spread, halvings
        )
        found.append((point, np.full(len(point), block, np.int32), cell, resident))
    point, *fields = map(np.concatenate, zip(*found))
    order = np.argsort(point, kind="stable")
    places = pa.StructArray.from_arrays(
        [field[order] for field in fields], fields=list(_CELL_ASSIGNMENT_TYPE)
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(point)), places)


def _rotate(
    batches: Iterator[pa.RecordBatch], dtype: str, threshold: float, halvings: int
) -> Iterator[pa.RecordBatch]:
    """Add each vector's rounded ``rotated`` coordinates and its ``places``."""
    for batch in batches:
        for size in pc.unique(pc.binary_length(batch["vector"])):
            points = batch.filter(pc.equal(pc.binary_length(batch["vector"]), size))
            vectors, norms = _scale_vectors(_unpack_vectors(points["vector"], dtype))
            rotated = np.rint(
                vectors
                / norms[:, None]
                @ _rotation_matrix(vectors.shape[1])
                * _QUANTIZATION_SCALE
            ).astype("<i2")
            points = points.append_column(
                "rotated", pa.array([row.tobytes() for row in rotated], pa.binary())
            )
            yield points.append_column(
                "places", _assign_cells(rotated, threshold, halvings)
            )


def _find_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Hosts and guests that are close in the tile's block and in no earlier one: which surely link, and which may."""
    nodes = tile["node"].to_numpy()
    resident = tile["resident"].to_numpy()
    rotated = _unpack_vectors(tile["rotated"], "<i2")
    hosts, guests = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("host", "guest")
    )
    *earlier, (columns, reach) = _block_ranges(rotated.shape[1], threshold)[
        : tile["block"][0].as_py() + 1
    ]
    radius = _QUANTIZATION_SCALE * math.sqrt(2 - 2 * threshold)
    error = 1.01 * math.sqrt(rotated.shape[1])
    for left, right, close in find_pairs_within_radius(
        _to_block_scale(rotated[:, columns]), hosts, guests, reach
    ):
        squares = squared_distances(
            rotated[left].astype(np.float64), rotated[right].astype(np.float64)
        )
        close &= (squares <= (radius + error) ** 2) & (
            ~resident[right] | (nodes[right] < nodes[left, None])
        )
        reached = np.flatnonzero(close.any(axis=0))
        right, close = right[reached], close.take(reached, axis=1)
        for columns_before, reach_before in earlier:
            if close.any():
                ours, theirs = (
                    _to_block_scale(rotated[side, columns_before])
                    for side in (left, right)
                )
                close &= squared_distances(ours, theirs) > math.floor(reach_before**2)
        if close.any():
            sure = (squares < max(radius - error, 0) ** 2).take(reached, axis=1)
            yield left, right, close & sure, close & ~sure


def _join_tile(tile: pa.Table, dtype: str, threshold: float) -> pa.Table:
    """``_OUTCOMES`` of a tile: its sure links or, if it has the vectors themselves, those that were in doubt."""
    vectors = (
        _unpack_vectors(tile["vector"], dtype)
        if "vector" in tile.column_names
        else None
    )
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    links = np.zeros(len(tile), np.int64)
    in_doubt = np.zeros(len(tile), bool)
    for left, right, linked, unsure in _find_candidate_pairs(tile, threshold):
        if vectors is None:
            in_doubt[left] |= unsure.any(axis=1)
            in_doubt[right] |= unsure.any(axis=0)
        else:
            linked = unsure & (
                _cosine_similarities(vectors[left], vectors[right]) >= threshold
            )
        links[left] += np.einsum("ij,j->i", linked, copies[right])
        links[right] += np.einsum("ij,i->j", linked, copies[left])
        new_left, new_right = np.nonzero(linked & (roots[left, None] != roots[right]))
        roots = merge_roots(roots, left[new_left], right[new_right])
    outcomes = {"root": tile["node"].take(roots), "links": links, "in_doubt": in_doubt}
    return pa.table(
        {name: tile[name] for name in _TILE_MEMBER_COLUMNS} | outcomes
    ).filter((links > 0) | in_doubt)


def _assign_tiles(points: DataFrame, tile_vectors: int) -> DataFrame:
    """Each point once for every tile of every cell that it takes part in, as ``host``, ``guest`` or both.

    A cell's residents are dealt to rows, and its residents and visitors to columns. A row and a column are one tile.
    """
    cell = ["size", "block", "cell"]
    placed = points.selectExpr("node", "copies", "size", "rotated", "inline(places)")
    crowded = placed.groupBy(*cell).agg(
        F.greatest(F.ceil(F.count_if("resident") / tile_vectors), F.lit(1)).alias(
            "rows"
        ),
        F.ceil(F.count("*") / tile_vectors).alias("columns"),
    )
    placed = join_lookup(
        placed, stored(crowded.filter("columns > 1"), "crowded"), cell, ["node"]
    )
    placed = placed.fillna(1, ["rows", "columns"]).selectExpr(
        "*",
        "pmod(xxhash64(node), rows) as own_row",
        "pmod(xxhash64(node, 1), columns) as own_column",
    )
    as_guest = "sequence(own_column, rows * columns - 1, columns)"
    as_host = "sequence(own_row * columns, (own_row + 1) * columns - 1)"
    tiles = placed.selectExpr(
        "*",
        f"explode(if(resident, array_union({as_guest}, {as_host}), {as_guest})) as tile",
    )
    return tiles.selectExpr(
        *cell,
        *("tile", "node", "copies", "rotated", "resident"),
        "resident and tile div columns = own_row as host",
        "tile % columns = own_column as guest",
    )


def _find_local_components(
    points: DataFrame, dtype: str, threshold: float, tile_vectors: int
) -> DataFrame:
    """The findings of all tiles. Only the points that a tile leaves in doubt go there again, with their vectors."""

    def joined(seated: DataFrame) -> DataFrame:
        return seated.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: _join_tile(tile, dtype, threshold), _TILE_RESULT_SCHEMA
        )

    outcomes = stored(joined(_assign_tiles(points, tile_vectors)), "outcomes")
    doubts = broadcast_if_small(
        outcomes.filter("in_doubt").select(*_TILE_MEMBER_COLUMNS)
    )
    settled = joined(
        points.select("node", "copies", "rotated", "vector").join(doubts, "node")
    )
    return outcomes.union(settled).filter("links > 0").select("node", "root", "links")


def _pack_vectors(
    batches: Iterator[pa.RecordBatch], dtype: str
) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes, or null if it has no direction."""
    for batch in batches:
        values = (
            batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(dtype)
        )
        edges = sizes_to_offsets(
            batch["embedding"].value_lengths().fill_null(0).to_numpy()
        )
        usable = (np.diff(sizes_to_offsets(~np.isfinite(values))[edges]) == 0) & (
            np.diff(sizes_to_offsets(values != 0)[edges]) > 0
        )
        packed = binary_array(values, edges * values.itemsize)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": pc.if_else(usable, packed, None)}
        )


def embedding_classes(
    embeddings: DataFrame, threshold: float = 0.95, tile_vectors: int = TILE_VECTORS
) -> DataFrame:
    """Each row's ``vec_id, n_links, component_id, kept``.

    Two rows link if the cosine of their ``embedding``, in double precision, is at least ``threshold``; no such pair is
    missed. ``component_id`` is the smallest non-null id that links lead to, the row's own included, and the rows with
    that id are kept. ``tile_vectors`` sizes the tasks and does not change the result.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing, and vectors of
    different lengths never link. Rows with null or repeated ids are vectors of their own. Other columns are ignored,
    and no rows give no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    single = dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    kind, dtype = ("array<float>", "<f4") if single else ("array<double>", "<f8")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(kind)
    )
    rows = rows.mapInArrow(
        partial(_pack_vectors, dtype=dtype), "vec_id long, vector binary"
    )
    rows = stored(
        rows.withColumn("fingerprint", fingerprint(F.col("vector"))), "vectors"
    )

    count, longest = rows.selectExpr(
        "count(vector)", "coalesce(max(length(vector)), 1)"
    ).first()
    tile_vectors = math.ceil(
        tile_vectors * min(_TILE_DIMENSIONS * np.dtype(dtype).itemsize / longest, 1)
    )
    halvings = (count // tile_vectors).bit_length()
    distinct = rows.filter("vector is not null").groupBy("fingerprint", "vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    points = distinct.mapInArrow(
        partial(_rotate, dtype=dtype, threshold=threshold, halvings=halvings),
        """fingerprint binary, vector binary, first_id long, copies long, rotated binary,
        places array<struct<block: int, cell: long, resident: boolean>>""",
    )
    points = stored(
        points.selectExpr(
            "*", "monotonically_increasing_id() as node", "length(vector) as size"
        ),
        "points",
    )
    findings = _find_local_components(points, dtype, threshold, tile_vectors)

    classes = with_components(
        points.select("node", "fingerprint", "first_id", "copies"), findings
    ).filter("n_links > 0")
    classes = stored(
        classes.select("fingerprint", "n_links", "component_id"), "classes"
    )
    return join_lookup(
        rows.drop("vector"), classes, ["fingerprint"], ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(component_id, vec_id) as component_id",
        "vec_id <=> coalesce(component_id, vec_id) as kept",
    )
