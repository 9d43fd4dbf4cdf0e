"""Find nearest vectors by counting collisions in sorted projections.

Every vector is projected on many random lines, and each line's values are kept in
sorted order. A query looks at a window around its own value on every line and
counts how often each vector falls inside. Widening all windows by one factor is a
coarser hash of the same arrays, so no index is built anew. Vectors that collide
often enough are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CollisionSearch:
    """``neighbours`` per query; ``lines`` to project on; windows of ``reach`` times the radius to each side.

    Radii grow from ``first_radius`` by ``growth``. A vector at just the radius
    collides on a share of the lines that the normal distribution gives; it is
    compared if it has at least that share less ``slack`` standard deviations.
    Vectors are indexed in shards of ``shard_rows``, queries come in blocks of
    ``block_rows``.
    """

    neighbours: int = 20
    lines: int = 96
    reach: float = 0.9
    first_radius: float = 0.35
    growth: float = 1.12
    slack: float = 1.2
    shard_rows: int = 12_000
    block_rows: int = 1_000
    seed: int = 3

    def threshold(self) -> int:
        """Least number of lines on which a vector within the radius collides, but for the slack."""
        from math import erf, sqrt

        share = erf(self.reach / sqrt(2))
        return int(share * self.lines - self.slack * sqrt(share * (1 - share) * self.lines))


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component brings every vector to one length, so that the largest inner product is the nearest point."""
    unit = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", unit, unit)))
    return np.concatenate([unit, rest[:, None]], 1)


class SortedProjections:
    """The index of one shard: on every line, the order of the vectors and their sorted values."""

    def __init__(self, vectors: np.ndarray, longest: float, spec: CollisionSearch):
        self.vectors, self.longest, self.spec = vectors, longest, spec
        self.lines = np.random.default_rng(spec.seed).standard_normal((vectors.shape[1] + 1, spec.lines))
        values = (_on_sphere(vectors, longest) @ self.lines).T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.apart = np.arange(spec.lines) * (4 * np.abs(values).max() + 8)  # sets the lines' values apart in one sorted array
        self.values = (np.take_along_axis(values, self.order, 1) + self.apart[:, None]).ravel()
        self.order = self.order.ravel()
        self.radius = spec.first_radius

    def _count(self, starts: list[int], stops: list[int]) -> np.ndarray:
        """How often each vector stands in these runs of the sorted arrays."""
        return np.bincount(np.concatenate([self.order[a:b] for a, b in zip(starts, stops, strict=True)]), minlength=len(self.vectors))

    def search(self, query: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of the nearest vectors found, without the one at place ``own``.

        The first radius is one step below that which sufficed for the query before.
        """
        spec, count = self.spec, len(self.vectors)
        wanted = min(spec.neighbours, count - (own >= 0))
        size = np.linalg.norm(query)
        centre = np.append(query / size, 0) @ self.lines
        centre = np.clip(centre, -self.apart[1] / 4, self.apart[1] / 4) + self.apart
        low = high = np.searchsorted(self.values, centre)
        hits = None
        seen = np.zeros(count, bool)
        if own >= 0:
            seen[own] = True
        places, scores = np.empty(0, np.int64), np.empty(0)
        radius = max(spec.first_radius, self.radius / spec.growth)
        while True:
            if radius > 2:  # the sphere's width: every vector lies within
                rest = np.flatnonzero(~seen)
            else:
                wider_low = np.searchsorted(self.values, centre - spec.reach * radius)
                wider_high = np.searchsorted(self.values, centre + spec.reach * radius)
                if hits is None and 2 * (wider_high - wider_low).sum() > len(self.order):
                    # Wide first windows are counted by what they leave out on each line.
                    ends = np.arange(spec.lines + 1) * count
                    hits = spec.lines - self._count([*ends[:-1], *wider_high], [*wider_low, *ends[1:]])
                else:
                    hits = (0 if hits is None else hits) + self._count([*wider_low, *high], [*low, *wider_high])
                low, high = wider_low, wider_high
                rest = np.flatnonzero((hits >= spec.threshold()) & ~seen)
            seen[rest] = True
            places = np.concatenate([places, rest])
            scores = np.concatenate([scores, self.vectors[rest] @ query])
            self.radius = radius
            within = (1 - radius**2 / 2) * size * self.longest  # the inner product at the radius
            last = np.partition(scores, -wanted)[-wanted] if 0 < wanted <= len(places) else -np.inf
            if radius > 2 or last >= within:
                # Matrix products may round equal vectors apart; the nearest are scored again, each in the same way.
                nearest = places[scores >= last - 1e-9 * size * self.longest]
                return nearest, (self.vectors[nearest] * query).sum(1)
            radius *= spec.growth


def nearest_vectors(vectors: DataFrame, queries: DataFrame, spec: CollisionSearch | None = None) -> DataFrame:
    """For every query the vectors of largest inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding`` (array of numbers). A query does
    not find its own vec_id. Scores are in double precision over the vectors as
    given; ties go to the smaller vec_id. A query stored twice is answered twice. Vectors that are null, all zero, of
    another length than most, or hold a null, infinite or undefined component take
    no part. Repeated vec_ids are separate vectors. Other columns are ignored.

    Vectors are indexed in shards picked by a hash of vec_id, and every block of
    queries visits every shard, so tasks have a bounded size at any scale and equal
    vectors spread evenly. Each shard returns its own nearest, which are then ranked.
    """
    spec = spec or CollisionSearch()
    whole = F.col("embedding").cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = lambda table: table.select("vec_id", whole.alias("v")).where(sound).withColumn("norm", norm).where("norm > 0")
    data, asked = usable(vectors), usable(queries).withColumn("row", F.monotonically_increasing_id())
    sizes = data.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n"), F.max("norm").alias("longest")).collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"row bigint, query_id {kind}, vec_id {kind}, score double"
    if not sizes:
        return data.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    length, count, longest = max(sizes, key=lambda row: (row["n"], row["length"]))
    asked = asked.where(F.size("v") == length)
    shards = -(-count // spec.shard_rows)
    blocks = max(1, -(-asked.count() // spec.block_rows))
    each = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    part = lambda number, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(number)).cast("int")
    indexed = data.where(F.size("v") == length).select("vec_id", "v", part(shards, 1).alias("shard"), each(blocks).alias("block"))
    visiting = asked.select("row", "vec_id", "v", part(blocks, 2).alias("block"), each(shards).alias("shard"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, length)

    def search(stored: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(stored) and len(wanted):
            stored = stored.sort_by("vec_id")
            ids = stored.column("vec_id").to_numpy()
            index = SortedProjections(matrix(stored), longest, spec)
            for row, query_id, query in zip(wanted.column("row").to_numpy(), wanted.column("vec_id").to_numpy(), matrix(wanted), strict=True):
                at = int(np.searchsorted(ids, query_id))
                places, scores = index.search(query, at if at < len(ids) and ids[at] == query_id else -1)
                best = np.lexsort((ids[places], -scores))
                best = best[ids[places[best]] != query_id][: spec.neighbours]
                found.append((np.full(len(best), row), np.full(len(best), query_id), ids[places[best]], scores[best]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [[], [], [], []]
        types = [pa.int64()] + [stored.schema.field("vec_id").type] * 2 + [pa.float64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "query_id", "vec_id", "score"])

    keys = ["shard", "block"]
    near = indexed.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= spec.neighbours).select("query_id", "rank", "vec_id", "score")
