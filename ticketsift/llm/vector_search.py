"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of several tables projects vectors on random normal directions and cuts the
projections into cells; the cells of one table name a bucket. A query visits its own bucket and
those reached by stepping to neighbouring cells, in order of estimated success: steps
over near cell borders first. Candidates of all tables are merged and ranked by exact distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

TABLES, DIRECTIONS, PROBES = 4, 8, 500
SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096  # queries compared with all rows of a shard in one task
SAMPLE_ROWS = 1024  # only for the width of the cells


class Hashing:
    """Random projections cut into cells whose width follows the spread of a sample."""

    def __init__(self, sample: np.ndarray, tables: int, directions: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        apart = np.linalg.norm(sample - sample[rng.permutation(len(sample))], axis=1)
        apart = apart[apart > 0]
        self.width = float(np.sqrt(2) * np.median(apart)) if len(apart) else 1.0
        self.axes = rng.normal(size=(tables, sample.shape[1], directions))
        self.shifts = rng.uniform(0, 1, (tables, directions))
        self.mixers = rng.integers(1, 1 << 62, (tables, directions + 1)) | 1
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=directions)))

    def _cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.axes[table] / self.width + self.shifts[table]

    def _keys(self, cells: np.ndarray, table: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (cells * self.mixers[table, :-1]).sum(axis=-1) + self.mixers[table, -1]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One key for each vector and table."""
        return np.stack([self._keys(np.floor(self._cells(vectors, t)).astype(np.int64), t) for t in range(len(self.axes))], axis=1)

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """For each vector, the keys of the ``count`` likeliest buckets of every table."""
        out = []
        for t in range(len(self.axes)):
            cells = self._cells(vectors, t)
            base = np.floor(cells)
            inner = cells - base
            # A neighbour's offset is normal, so a step's chance falls with the squared way to the border.
            cost = (inner ** 2) @ (self.steps == -1).T + ((1 - inner) ** 2) @ (self.steps == 1).T
            likely = np.argsort(cost, axis=1, kind="stable")[:, :count]
            out.append(self._keys(base.astype(np.int64)[:, None, :] + self.steps[likely], t))
        return np.concatenate(out, axis=1)


def _usable(vector: Column) -> Column:
    """Not null, no null, NaN or infinite component, and not all zero."""
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _nearest(rows: pd.DataFrame, asked: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest rows of one shard for every query that probes a bucket in it, by exact distance."""
    found = []
    if len(rows) and len(asked):
        vectors, ids, keys = np.stack(rows["vector"].to_numpy()).astype(float), rows["id"].to_numpy(), rows["key"].to_numpy()
        lengths = (vectors ** 2).sum(axis=1)
        for query, vector, wanted in zip(asked["query_id"], asked["vector"], asked["keys"], strict=True):
            at = np.flatnonzero(np.isin(keys, wanted) & (ids != query))
            target = np.asarray(vector, float)
            # A quick estimate leaves out what can't be among the nearest. A row is here once for each table.
            rough = lengths[at] - 2 * vectors[at] @ target
            order = np.argsort(rough)
            first = np.sort(np.unique(ids[at][order], return_index=True)[1])
            if len(first) > neighbours:
                near = rough[order[first[neighbours - 1]]]
                at = at[rough <= near + 1e-9 * (1 + abs(near) + target @ target)]
            exact = np.sqrt(((vectors[at] - target) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], exact))
            found += [(query, i, d) for i, d in zip(ids[at][best], exact[best], strict=True)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": float})


def search(vectors: DataFrame, is_query: Column, neighbours: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           tables: int = TABLES, directions: int = DIRECTIONS, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds, its nearest other rows.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    All rows are indexed. Rows without an id, and vectors that are null, all zero or hold null or non-finite
    components, take no part; neither do those whose length isn't the commonest one. An id on several rows counts as one item.
    More probes find more of the true neighbours and compare more candidates. Queries whose buckets hold fewer
    neighbours than there are to find are compared with all rows.
    """
    shared_dir(vectors.sparkSession)
    clean = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks"))
             .where(F.col("id").isNotNull() & _usable(F.col("vector"))))
    lengths = clean.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], empty)
    clean = clean.where(F.size("vector") == lengths["length"])
    share = max(1, lengths["count"] // SAMPLE_ROWS)
    sample = clean.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("vector").limit(2 * SAMPLE_ROWS).collect()
    hashing = Hashing(np.array([r[0] for r in sample] or [[0.0] * lengths["length"]]), tables, directions)

    # Only the nearest few rows with the very same vector can be neighbours, so the rest of a large group of copies stays out.
    same = Window.partitionBy("vector").orderBy("id")
    indexed = clean.select("id", "vector").withColumn("place", F.row_number().over(same)).where(F.col("place") <= neighbours + 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["id", "vector"]].assign(keys=list(hashing.buckets(np.stack(batch["vector"].to_numpy()))))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield part[["id", "vector"]].assign(keys=list(hashing.probes(np.stack(part["vector"].to_numpy()), probes)))

    schema = "id long, vector array<double>, keys array<long>"
    rows = indexed.select("id", "vector").mapInPandas(place, schema).select("id", "vector", F.explode("keys").alias("key")).checkpoint()
    asked = clean.where("asks").select("id", "vector").mapInPandas(probe, schema).checkpoint()
    # Large buckets are split, so that no shard depends on how many rows share one.
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("splits"))
    shards = max(1, -(-tables * lengths["count"] // SHARD_ROWS))

    def shard(split: Column) -> Column:
        return F.pmod(F.xxhash64("key", split), F.lit(shards)).alias("shard")

    dealt = rows.join(sizes, "key").select(shard(F.pmod(F.xxhash64("id"), F.col("splits"))), "id", "vector", "key")
    visits = (asked.select("id", F.explode("keys").alias("key")).join(sizes, "key")
              .select("id", "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)).alias("split"))
              .select(shard(F.col("split")), "id", "key").groupBy("shard", "id").agg(F.collect_set("key").alias("keys")))
    visits = visits.join(asked.select("id", "vector"), "id").select("shard", F.col("id").alias("query_id"), "vector", "keys")
    found = dealt.groupBy("shard").cogroup(visits.groupBy("shard")).applyInPandas(
        lambda left, right: _nearest(left, right, neighbours), "query_id long, vec_id long, score double")
    best = _ranked(found, neighbours).checkpoint()
    # Queries far from all rows, or in a small table, may find too few in the buckets they visit.
    enough = min(neighbours, clean.select("id").distinct().count() - 1)
    full = best.groupBy("query_id").agg(F.count("*").alias("found")).where(F.col("found") >= enough)
    short = asked.select("id", "vector").join(full, F.col("id") == F.col("query_id"), "left_anti").checkpoint()
    left = short.count()
    if not left or not enough:
        return best
    complete = _ranked(_search_all(indexed, short, left, shards, neighbours), neighbours)
    return best.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(complete)


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _search_all(rows: DataFrame, asked: DataFrame, queries: int, shards: int, neighbours: int) -> DataFrame:
    """Compare queries with all rows, in blocks of both."""
    blocks = -(-queries // QUERY_BLOCK)

    def everywhere(name: str, number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    def nearest(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _nearest(rows.assign(key=0), asked.assign(keys=[[0]] * len(asked)), neighbours)

    left = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), everywhere("block", blocks))
    right = asked.select(F.col("id").alias("query_id"), "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), everywhere("shard", shards))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(nearest, "query_id long, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors["vec_id"] % 100 == 0)
