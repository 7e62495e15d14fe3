"""Exact nearest vectors by inner product, scored dimension block by dimension block.

Vectors travel packed: as matrices of the smallest whole numbers that hold them. Several blocks of
candidates meet a large block of queries in one task, so few copies of either are made, and what a
query has found in one block lets it leave most of the next block early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 16384
BLOCKS_PER_SHELF = 16  # candidate blocks that meet the same copy of the queries
SHELVES = 32  # at least so many, if there are enough blocks
VALUES_PER_BLOCK = 1 << 20  # longer vectors make smaller blocks
DIMENSIONS_PER_STEP = 16
PACK = "block int, size int, ids binary, matrix binary"


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Each component x becomes floor(scale * x); vectors with null or non-finite ones go."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def pack(table: pa.Table) -> pa.Table:
    """A block's vectors laid out by dimension, one matrix for each vector length."""
    vectors = table["vector"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    ids = table["vec_id"].to_numpy()
    rows = []
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        matrix = values[starts[at][:, None] + np.arange(size)]
        _, single = np.unique(np.column_stack([ids[at], matrix]), axis=0, return_index=True)
        rows.append((table["block"][0].as_py(), size, ids[at][single].tobytes(),
                     np.ascontiguousarray(matrix[single].T).astype(smallest_type(matrix)).tobytes()))
    columns = [list(x) for x in zip(*rows)]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                    names=["block", "size", "ids", "matrix"])


def smallest_type(matrix: np.ndarray) -> np.dtype:
    """The smallest signed whole-number type that holds all values."""
    low, high = int(matrix.min(initial=0)), int(matrix.max(initial=0))
    return next(np.dtype(t) for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a row of ``pack``."""
    ids = np.frombuffer(row["ids"], np.int64)
    width = len(row["matrix"]) // max(1, row["size"] * len(ids)) or 8
    return ids, np.frombuffer(row["matrix"], f"i{width}").reshape(row["size"], len(ids)).astype(np.int64)


def best_in_block(
    query: np.ndarray, matrix: np.ndarray, ids: np.ndarray, rest: np.ndarray, k: int, known_floor: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates; ties go to the smaller id.

    ``matrix`` has a row per dimension, ``rest[i]`` the candidates' lengths from step i on. After
    each step a candidate can still gain at most the product of both remaining lengths; those
    that cannot reach the k-th best lower bound leave, and the survivors move together. So do
    those below ``known_floor``, the k-th best score of other blocks.
    """
    score = np.zeros(len(ids), matrix.dtype)
    alive = np.arange(len(ids))
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        stop = start + DIMENSIONS_PER_STEP
        columns = matrix[start:stop]
        columns = columns if len(alive) == len(ids) else columns[:, alive]
        score = score + query[start:stop] @ columns
        if len(alive) > k or known_floor > -np.inf:
            left = float(np.linalg.norm(query[stop:].astype(float)))
            reach = left * rest[step + 1][alive] * (1 + 1e-9)
            known = score.astype(float)
            slack = 1 + np.abs(known) * 1e-9
            floor = known_floor
            if len(alive) > k:
                floor = max(floor, np.partition(known - reach - slack, len(alive) - k)[len(alive) - k])
            stay = known + reach + slack >= floor
            alive, score = alive[stay], score[stay]
            if not len(alive):
                break
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][order], score[order]


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` selects.

    ``vectors`` has vec_id and vector (whole numbers). Candidates are all other ids with vectors
    of the same length; scores must fit 64 bits. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Equal rows count once; rows without an id or a vector take no part.
    Queries and candidates are dealt into blocks, and every pair of blocks is scored once.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = vectors.where(is_query)

    def packed(rows: DataFrame, most: int) -> tuple[DataFrame, int]:
        n, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        size = max(1, min(most, VALUES_PER_BLOCK // max(1, longest or 1)))
        blocks = max(1, -(-n // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return rows.withColumn("block", block).groupBy("block").applyInArrow(pack, PACK), blocks

    def score(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return score_shelf(candidates, queries, k)

    candidates, candidate_blocks = packed(vectors, CANDIDATES_PER_BLOCK)
    wanted, query_blocks = packed(queries, QUERIES_PER_BLOCK)
    shelves = max(-(-candidate_blocks // BLOCKS_PER_SHELF), min(candidate_blocks, SHELVES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Grouped together instead of joined: a join may send one side through Spark's driver.
    shelved = candidates.withColumn("shelf", F.col("block") % shelves).withColumn("query_block", every(query_blocks))
    asked = wanted.withColumn("query_block", F.col("block")).withColumn("shelf", every(shelves))
    found = shelved.groupBy("shelf", "query_block").cogroup(asked.groupBy("shelf", "query_block")).applyInArrow(
        score, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def score_shelf(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best candidates of some candidate blocks for each query of one query block."""
    found = [np.zeros((3, 0), np.int64)]
    for row in queries.to_pylist():
        query_ids, asked = unpack(row)
        floors = np.full(len(query_ids), -np.inf)
        best = [np.zeros((2, 0), np.int64)] * len(query_ids)
        for i in range(candidates.num_rows):
            if candidates["size"][i].as_py() == row["size"]:
                score_block(*unpack(candidates.slice(i, 1).to_pylist()[0]), query_ids, asked, k, floors, best)
        found += [np.vstack([np.full(near.shape[1], i), near]) for i, near in zip(query_ids.tolist(), best)]
    return pa.table([pa.array(x) for x in np.hstack(found)], names=["query_id", "vec_id", "score"])


def score_block(
    ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, asked: np.ndarray, k: int,
    floors: np.ndarray, best: list[np.ndarray],
) -> None:
    """Bring each query's ``best`` ids and scores, and its k-th best score, up to date with one block."""
    size = len(matrix)
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (matrix, asked)]
    if largest[0] * largest[1] * max(1, size) < 2**53:  # sums stay exact as floats
        matrix, asked = matrix.astype(float), asked.astype(float)
    rest = [np.linalg.norm(matrix[i:].astype(float), axis=0) for i in range(0, size + DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP)]
    present = np.isin(query_ids, ids)
    for n, (query_id, query) in enumerate(zip(query_ids.tolist(), np.ascontiguousarray(asked.T))):
        own = np.count_nonzero(ids == query_id) if present[n] else 0  # an id may have several vectors
        near, scores = best_in_block(query, matrix, ids, rest, k + own, floors[n])
        other = near != query_id
        if other.any():
            both = np.hstack([best[n], np.vstack([near[other], scores[other].astype(np.int64)])])
            best[n] = both[:, np.lexsort((both[0], -both[1]))[:k]]
            if best[n].shape[1] == k:
                floors[n] = float(best[n][1, -1]) * (1 - np.sign(best[n][1, -1]) * 1e-9)
