"""Exact top-k search by inner product in three phases.

A vector's components are cut into ``LISTS`` blocks, and each block gives a score
list of its own: a product's total is the sum of its scores in all lists.

1. Every task takes the best entries of each of its lists and works out their
   totals. The k-th best total over all tasks is a cutoff that the true results
   reach.
2. The cutoff is broadcast. Of n lists, at least one has to give an n-th of it, so
   every task collects the entries that do and leaves out all others.
3. The remaining lists are looked up for those entries only, which gives exact
   totals; each task passes on its k best for the final ranking.

Queries go in blocks of bounded size, each against all rows. A vector that is null or
holds a null or non-finite component takes no part, nor does a row without an id.
Vectors of another length than a query's are not compared with it. Ties go to the
smaller id. Rows that repeat an id are candidates each on their own, as queries they
count once, and no row is a candidate for its own id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrylane.llm.text import stored
from ferrylane.session import read_table

LISTS = 2
#: Queries in one block, about.
BLOCK = 4096
#: Scores that a task holds at once.
CELLS = 2_000_000
_FOUND = "query_id long, vec_id long, score long"


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


def _entries(queries: np.ndarray, rows: np.ndarray, k: int, cutoff: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) places to look up: each list's best ``k``, or all that reach their part of the cutoff."""
    found = []
    for part in np.array_split(np.arange(queries.shape[1]), LISTS):
        scores = queries[:, part] @ rows[:, part].T
        if cutoff is not None:
            found.append(np.flatnonzero(scores >= cutoff[:, None] / LISTS))
        elif len(rows) <= k:
            found.append(np.arange(scores.size))
        else:
            top = np.argpartition(scores, len(rows) - k, axis=1)[:, len(rows) - k :]
            found.append((top + np.arange(len(queries))[:, None] * len(rows)).ravel())
    return np.divmod(np.unique(np.concatenate(found)), len(rows))


def _searcher(shared, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's part of a phase: ``shared`` holds ids and vectors of queries and, after phase 1, their cutoffs."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, cutoff = shared.value
        best = [np.zeros(0, np.int64)] * 3
        step = max(k + 1, CELLS // max(1, len(queries)))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
            for at in range(0, len(ids), step):
                own, vectors = ids[at : at + step], rows[at : at + step]
                # one entry more, as a query may find itself
                q, r = _entries(queries, vectors, k + 1, cutoff)
                other = query_ids[q] != own[r]
                q, r = q[other], r[other]
                total = np.einsum("ij,ij->i", queries[q], vectors[r]).astype(np.int64)
                best = [np.concatenate(x) for x in zip(best, (q, own[r], total), strict=True)]
                keep = _best(*best, k)
                best = [x[keep] for x in best]
        yield pa.record_batch({"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]})

    return search


def _finite(x: Column) -> Column:
    return x.between(-1e300, 1e300)


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of whole numbers stored as
    doubles; ``is_query`` marks the queries among its rows.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(_finite(x), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
    queries = stored(rows.where(is_query).dropDuplicates(["vec_id"]).withColumn("width", F.size("embedding")))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.createDataFrame([], _FOUND)
    for width, count in sorted(map(tuple, queries.groupBy("width").count().collect())):
        same = rows.where(F.size("embedding") == width)
        blocks = math.ceil(count / BLOCK)
        for block in range(blocks if width else 0):
            own = queries.where((F.col("width") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if own.empty:
                continue
            ids, matrix = own["vec_id"].to_numpy(), np.stack(own["embedding"].to_numpy())
            start = spark.sparkContext.broadcast((ids, matrix, None))
            seen = same.mapInArrow(_searcher(start, k), _FOUND).withColumn("rank", F.row_number().over(ranks))
            reached = seen.where(F.col("rank") == k).select("query_id", "score").toPandas().set_index("query_id")["score"]
            cutoff = reached.reindex(ids).fillna(-np.inf).to_numpy(float)
            final = spark.sparkContext.broadcast((ids, matrix, cutoff))
            found = found.union(same.mapInArrow(_searcher(final, k), _FOUND))
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_at(spark: SparkSession, folder: str) -> DataFrame:
    """The five best products of every fiftieth vector of ``embeddings`` with all others.

    Components are first turned into whole numbers, 256 to the unit. Those that are not
    finite become null, as ``floor`` would make numbers of them.
    """
    vectors = read_table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.when(_finite(x), F.floor(x.cast("double") * 256).cast("double")))
    return top_products(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0, 5)
