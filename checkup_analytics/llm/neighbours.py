"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is turned by one random rotation and reduced to the signs of its
components, packed to bits, and two correction scalars: its length and how
well the signs point along it. With these the signs estimate the vector's
inner product with any query, and a bound on the error says which vectors may
be among the nearest. Only those are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_NEAREST = 20
# Errors beyond this many standard deviations are left out of account.
DEVIATIONS = 1.9
SEED = 0
# Vectors and queries that one task compares at a time.
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
QUERIES_AT_ONCE = 128


@lru_cache(maxsize=8)
def rotation(size: int, seed: int = SEED) -> np.ndarray:
    """A random rotation of vectors with size components."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def encode(vectors: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, length, alignment) of each row after the rotation.

    The alignment is the cosine between a vector and its signs.
    """
    turned = vectors @ rotation(vectors.shape[1], seed)
    lengths = np.linalg.norm(vectors, axis=1)
    alignment = np.abs(turned).sum(axis=1) / (np.sqrt(vectors.shape[1]) * lengths)
    return np.packbits(turned > 0, axis=1), lengths, np.minimum(alignment, 1.0)


def build_index(vectors: DataFrame, seed: int = SEED) -> DataFrame:
    """(vec_id, embedding, code, length, alignment) of all usable vectors."""

    def codes(frames):
        for frame in frames:
            frame["code"], frame["length"], frame["alignment"] = b"", 0.0, 0.0
            # Vectors of different sizes have rotations of their own.
            for _, rows in frame.groupby(frame["embedding"].map(len)).indices.items():
                code, length, alignment = encode(np.stack(frame["embedding"].iloc[rows]).astype(float), seed)
                frame.iloc[rows, 2] = pd.Series([c.tobytes() for c in code], dtype=object).to_numpy()
                frame.iloc[rows, 3], frame.iloc[rows, 4] = length, alignment
            yield frame

    rows = vectors.filter(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInPandas(codes, "vec_id long, embedding array<double>, code binary, length double, alignment double")


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, n: int, seed: int) -> pd.DataFrame:
    """The n nearest ids in a block of vectors for each of a block of queries."""
    found = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("vec_id")
        ids, exact = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"])
        size = exact.shape[1]
        # So many vectors have at least n ids, even if some ids have several.
        enough = n * int(np.unique(ids, return_counts=True)[1].max())
        bits = np.frombuffer(b"".join(vectors["code"]), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
        length, alignment = vectors["length"].to_numpy(), vectors["alignment"].to_numpy()
        scale = (length / (alignment * np.sqrt(size))).astype(np.float32)
        error = DEVIATIONS * length * np.sqrt((1 - alignment**2) / alignment**2 / max(size - 1, 1)) + 1e-5 * length
        error = error.astype(np.float32)
        wanted = np.stack(queries["embedding"])
        for start in range(0, len(wanted), QUERIES_AT_ONCE):
            part = wanted[start:start + QUERIES_AT_ONCE]
            part_ids = queries["vec_id"].to_numpy()[start:start + QUERIES_AT_ONCE]
            estimate = (part @ rotation(size, seed)).astype(np.float32) @ signs.T * scale
            bound = np.linalg.norm(part, axis=1)[:, None].astype(np.float32) * error
            own = part_ids[:, None] == ids
            estimate[own] = -np.inf
            # The exact products of the best estimates set what others must be able to reach.
            first = np.argpartition(estimate, -enough, axis=1)[:, -enough:] if len(ids) > enough else np.zeros((len(part), 0), int)
            products = np.where(np.take_along_axis(own, first, 1), -np.inf, np.einsum("qd,qnd->qn", part, exact[first]))
            reached = products.min(axis=1, initial=np.inf) if first.size else np.full(len(part), -np.inf)
            slack = 1e-6 * (1 + np.abs(reached))
            for i, chosen in enumerate((estimate + bound >= (reached - slack).astype(np.float32)[:, None]) & ~own):
                rows = np.flatnonzero(chosen)
                # Summed row by row, so that equal vectors score exactly alike.
                scores = (exact[rows] * part[i]).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))
                best = best[np.sort(np.unique(ids[rows[best]], return_index=True)[1])][:n]
                found.append(pd.DataFrame({"query_id": part_ids[i], "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(index: DataFrame, queries: DataFrame, n: int = N_NEAREST, seed: int = SEED) -> DataFrame:
    """The n rows of index nearest to each query: query_id, rank, vec_id, score.

    queries are rows of an index too; a query's own vec_id is no candidate.
    score is the exact inner product; ties go to the smaller vec_id. Repeated
    rows count once; if different vectors share a vec_id, the nearest counts. Vectors
    are compared with queries of their own size. Vectors and queries meet in
    blocks of bounded size, so no task holds all of either.
    """

    def blocks(rows: DataFrame, per_block: int) -> int:
        return -(-rows.count() // per_block) or 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    n_vectors, n_queries = blocks(index, VECTORS_PER_BLOCK), blocks(queries, QUERIES_PER_BLOCK)
    own, size = F.xxhash64("vec_id", "embedding"), F.size("embedding").alias("size")
    index, queries = (rows.dropDuplicates(["vec_id", "embedding"]) for rows in (index, queries))
    vectors = index.select("*", size, F.pmod(own, F.lit(n_vectors)).alias("v"), every(n_queries).alias("q"))
    wanted = queries.select("vec_id", "embedding", size, every(n_vectors).alias("v"), F.pmod(own, F.lit(n_queries)).alias("q"))
    key = ["size", "v", "q"]
    found = vectors.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInPandas(
        lambda left, right: _search(left, right, n, seed), "query_id long, vec_id long, score double"
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")
