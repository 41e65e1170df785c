"""Near-duplicate embeddings by hashing to the E8 lattice.

Random projections to 8 dimensions are rounded to the nearest point of the E8 lattice.
Two such points together name a cell; vectors that share a cell, or come close to it, are
compared.  The links found this way join vectors to groups; within a group all pairs are
then compared, so the number of links of a vector is exact for its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored
from tidewater.llm.words import mix

TABLES = 24             # independent pairs of projections; 998 of 1000 pairs with a cosine of 0.9 share a cell of one
SCALE = 4.0             # lattice units to the length of a vector, before projection
SCALED_WIDTH = 64       # shorter vectors lose less of their length in a projection, so their scale is smaller
PART = 2048             # vectors that are compared with each other at once
TASK_ROWS = 50_000      # vectors in small cells that share a task

_STEP = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    gap = x[odd] - point[odd]
    worst = np.abs(gap).argmax(axis=1)
    point[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point, and the nearest of the other half of the lattice, both times two."""
    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    first = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    pick = first[:, None]
    return (2 * np.where(pick, whole, half)).astype(np.int64), (2 * np.where(pick, half, whole)).astype(np.int64)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Hashes of the cells of unit vectors, [vector, 3 * TABLES]: the own cell and two neighbours per table."""
    width, random = vectors.shape[1], np.random.Generator(np.random.PCG64(8))
    scale = SCALE * min(1.0, max(width, 8) / SCALED_WIDTH) ** 0.5
    out = []
    for table in range(TABLES):
        points = []
        for _ in range(2):
            axes = np.linalg.qr(random.standard_normal((max(width, 8), 8)))[0][:width]
            points.append(nearest_e8(vectors @ axes * scale))
        (a, next_a), (b, next_b) = points
        for x, y in ((a, b), (next_a, b), (a, next_b)):
            key = (np.hstack([x, y]).view(np.uint64) * _STEP).sum(axis=1, dtype=np.uint64)
            out.append(mix(key + np.uint64(table)).view(np.int64))
    return np.stack(out, axis=1)


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of little-endian 64-bit floats as unit vectors."""
    rows = [np.frombuffer(x, "<f8") for x in column.to_pylist()]
    width = max(map(len, rows))     # longer vectors have cells of their own
    rows = np.stack([x if len(x) == width else np.pad(x, (0, width - len(x))) for x in rows])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spanning_links(ids: np.ndarray, alike: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what the square matrix ``alike`` joins, one less than the members of each group."""
    found = []
    left = alike.sum(axis=1) > 1
    while left.any():
        ahead = [int(left.argmax())]
        left[ahead[0]] = False
        while ahead:
            i = ahead.pop()
            near = np.flatnonzero(alike[i] & left)
            left[near] = False
            found += [(int(ids[i]), int(j)) for j in ids[near]]
            if left.any():
                ahead += near.tolist()
    return found


def in_parts(members: DataFrame, group: str) -> DataFrame:
    """Put the rows of each ``group`` in tasks: many small groups in one, two parts of a large one in each.

    Adds ``task``, ``low`` and ``high`` (the parts; -1 for small groups) and ``part``.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tasks = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // TASK_ROWS
    return (members.join(sizes, group).withColumn("parts", F.ceil(F.col("n") / PART).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(F.col(group)))
            .withColumn("low", F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "other")))
            .withColumn("high", F.when(F.col("parts") == 1, -1).otherwise(F.greatest("part", "other")))
            .drop("parts", "other", "n"))


def _groups(table: pa.Table, group: str) -> Iterator[np.ndarray]:
    """Row numbers of each group in a task's table."""
    key = table[group].to_numpy()
    order = np.argsort(key, kind="stable")
    return (own for own in np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(own) > 1)


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors with a cosine of ``least_cosine`` or more, in double precision, are linked;
    n_links counts the others linked directly, component_id is the smallest vec_id that
    links reach, and kept marks the row that has it.  A vector that is null, empty or
    zero, or holds a null, infinite or undefined number, links with nothing.  Vectors of
    different lengths are never linked.  Ids should be unique and not null.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(numbers, lambda x: x != 0), F.lit(False))

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [None if x is None else np.array(x, "<f8").tobytes() for x in b.column("numbers").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(rows, pa.binary())], names=["vec_id", "vector"])

    rows = stored(vectors.select("vec_id", F.when(usable, numbers).alias("numbers"))
                  .mapInArrow(as_bytes, "vec_id long, vector binary"), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("vector")
                      .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = np.array([len(x) for x in b.column("vector").to_pylist()])
            for n in np.unique(length):
                own = b.filter(pa.array(length == n))
                found = cells(unit_vectors(own.column("vector"))) + n
                yield pa.RecordBatch.from_pydict({
                    "vec_id": own.column("vec_id"), "cells": pa.array(list(found), pa.list_(pa.int64()))})

    def link(table: pa.Table) -> pa.Table:
        found, ids, all_units = [], table["vec_id"].to_numpy(), unit_vectors(table["vector"])
        for own in _groups(table, "cell"):
            units = all_units[own]
            found += spanning_links(ids[own], units @ units.T >= least_cosine)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    in_cells = stored(distinct.mapInArrow(place, "vec_id long, cells array<long>")
                      .select("vec_id", F.explode(F.array_distinct("cells")).alias("cell")), "cells")
    links = (in_parts(in_cells, "cell").join(distinct, "vec_id").groupBy("task", "low", "high")
             .applyInArrow(link, "a long, b long"))
    components = stored(connected_components(links).withColumnsRenamed({"node": "vec_id"}), "groups")

    def count(table: pa.Table) -> pa.Table:
        ids, totals, all_units = [], [], unit_vectors(table["vector"])
        all_ids, all_parts, all_copies = (table[c].to_numpy() for c in ("vec_id", "part", "copies"))
        for own in _groups(table, "component"):
            part, copies, units = all_parts[own], all_copies[own], all_units[own]
            alike = units @ units.T >= least_cosine
            np.fill_diagonal(alike, False)
            if table["low"][0].as_py() != table["high"][0].as_py():
                alike &= part[:, None] != part[None, :]     # pairs within a part are counted where it meets itself
            ids.append(all_ids[own])
            totals.append(alike @ copies)
        return pa.table({"vec_id": np.concatenate([np.zeros(0, np.int64), *ids]), "near": np.concatenate([np.zeros(0, np.int64), *totals])})

    near = (in_parts(components, "component").join(distinct, "vec_id").groupBy("task", "low", "high")
            .applyInArrow(count, "vec_id long, near long").groupBy("vec_id").agg(F.sum("near").alias("near")))
    named = (distinct.join(components, "vec_id", "left").join(near, "vec_id", "left")
             .select("vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(named, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, cosine 0.9 or more, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
