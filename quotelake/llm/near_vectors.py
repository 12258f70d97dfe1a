"""Link embeddings by cosine, with products of int8 tiles that bound their own error.

Vectors are dealt to cells around sampled pivots (each to the pivot it is most similar to) and
compared with the vectors of all cells that could hold a partner: if y lies in the cell of
pivot p and x in that of h, then x.(h - p) <= |x - y| |h - p|, so x skips every cell for which
the known left side is too large for the wanted similarity. As this holds for both vectors of a
pair, only one of two cells visits the other. The rest of each cell is compared
in blocks of bounded size. A block first multiplies vectors rounded to 8-bit integers. The
rounding error of each vector bounds the product's error. Nearly all pairs of a usual table
fail one comparison with the least product that could do; only the others are looked at one
by one, and only those within the error of the threshold are computed again in double precision.

Vectors that spread evenly in all directions can't be kept apart by pivots, so comparisons grow
with the square of their number. What is shuffled stays small, as a task compares thousands of
vectors with thousands of others.

Cells are dealt to rounds that each shuffle a few copies of the table at most, so the disk
needed grows with the number of vectors, though the number of comparisons grows faster.

A tile returns its link counts and one link per vertex and component, not its pairs, and
equal vectors are one vertex with a weight, so large groups of copies stay small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.llm.components import connected_components
from quotelake.llm.scratch import free_shuffles
from quotelake.session import fresh_dir

ship_by_value(__name__)

TILE = 2048  # vectors on each side of a block
MOST_PIVOTS = 1024
COPIES = 2  # of all vectors, which a round of cells may shuffle
TILE_RESULT = "vertex long, n_links long, linked long"


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as integers from -127 to 127, their scales, rounding errors and rounded lengths (as norms)."""
    scale = np.abs(unit).max(1) / 127
    q = np.rint(unit / scale[:, None])
    rounded = q * scale[:, None]
    return q.astype(np.int8), scale, np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)


def linked(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Whether each pair of unit vectors has cosine ``least`` or more, as a matrix."""
    return linked_rounded(x, quantise(x), y, quantise(y), least)


def linked_rounded(x: np.ndarray, of_x: tuple[np.ndarray, ...], y: np.ndarray, of_y: tuple[np.ndarray, ...], least: float) -> np.ndarray:
    """The same for vectors that are already quantised."""
    (qx, sx, ex, nx), (qy, sy, ey, _) = of_x, of_y
    out = np.zeros((len(x), len(y)), bool)
    if not out.size:
        return out
    product = qx[:, :1024].astype(np.float32) @ qy[:, :1024].astype(np.float32).T
    for d in range(1024, x.shape[1], 1024):  # sums of 1,024 such products are exact in 32-bit floats
        product = product + (qx[:, d:d + 1024].astype(np.float32) @ qy[:, d:d + 1024].astype(np.float32).T).astype(np.float64)
    lowest = (least - nx * ey.max() - ex - 2e-9) / sx
    lowest = np.where(lowest > 0, lowest / sy.max(), lowest / sy.min()) * (1 - 1e-6 * np.sign(lowest))
    possible = np.flatnonzero(product >= lowest.astype(product.dtype)[:, None])
    for a in range(0, len(possible), 1 << 18):
        i, j = np.divmod(possible[a:a + (1 << 18)], len(y))
        cosine = product[i, j].astype(np.float64) * sx[i] * sy[j]
        found = cosine >= least
        unsure = np.flatnonzero(np.abs(cosine - least) <= nx[i] * ey[j] + ex[i] + 1e-9)
        for b in range(0, len(unsure), 1 << 16):
            k = unsure[b:b + (1 << 16)]
            found[k] = np.einsum("ij,ij->i", x[i[k]], y[j[k]]) >= least
        out[i[found], j[found]] = True
    return out


def _roots(links: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest vertex that each vertex reaches within the tile."""
    while True:
        new_y = np.minimum(y, np.where(links, x[:, None], np.iinfo(np.int64).max).min(0, initial=np.iinfo(np.int64).max))
        new_x = np.minimum(x, np.where(links, new_y, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        if (new_x == x).all() and (new_y == y).all():
            return x, y
        x, y = new_x, new_y


def rounds_of_cells(rows: dict[int, int], most: int) -> list[list[int]]:
    """Cells in rounds of up to ``most`` rows together; a larger cell has a round of its own."""
    rounds, filled = [[]], 0
    for cell, n in sorted(rows.items()):
        if rounds[-1] and filled + n > most:
            rounds.append([])
            filled = 0
        rounds[-1].append(cell)
        filled += n
    return rounds


@free_shuffles
def find_near_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Return (vec_id, n_links, component_id, kept), one row per input row.

    ``n_links`` counts the other rows with cosine >= ``least``; ``component_id`` is the
    smallest id reachable by links and ``kept`` marks the row whose id that is. Vectors that
    are null, empty, zero or hold null or non-finite numbers link with nothing, and vectors
    of different lengths don't link. Repeated rows are rows of their own. Ids that are null
    are ignored as smallest id.
    """
    if not 0 < least <= 1:
        raise ValueError("least must lie above 0 and not above 1")
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "near-vectors")
    schema = "vertex long, vector array<double>, weight long"
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.when(usable, vector).alias("vector"))
    # Equal vectors are one vertex, named by a hash.
    vertex = F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))
    rows = rows.withColumn("vertex", vertex)
    (rows.where("vector is not null").groupBy("vertex").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight"))
     .select("vertex", "vector", "weight").write.parquet(f"{folder}/distinct"))
    distinct = spark.read.schema(schema).parquet(f"{folder}/distinct")
    results = []
    for width, n in distinct.groupBy(F.size("vector")).count().collect():  # one embedding model, one width, as a rule
        results.append(_compare(distinct.where(F.size("vector") == width), width, n, least, f"{folder}/{width}"))
    if not results:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    counts = found.groupBy("vertex").agg(F.sum("n_links").alias("others"))
    of = connected_components(found.where("vertex <> linked").select("vertex", "linked"))
    joined = (rows.drop("vector").join(distinct.select("vertex", "weight"), "vertex", "left")
              .join(counts, "vertex", "left").join(of, "vertex", "left").withColumn("group", F.coalesce("component", "vertex")))
    smallest = joined.where("vertex is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("group").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return joined.join(smallest, "group", "left").select(
        "vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _compare(distinct: DataFrame, width: int, n: int, least: float, folder: str) -> DataFrame:
    """Counts and links of all vectors of one width, from tiles of home vectors and visitors of each cell."""
    spark = distinct.sparkSession
    most = max(TILE, min(4 * TILE, (1 << 21) // width))  # vectors of a cell that one task holds
    n_pivots = min(MOST_PIVOTS, n // most + 1)
    sample = distinct.select("vector").orderBy(F.xxhash64("vertex", F.lit(1))).limit(n_pivots).toPandas()["vector"]
    pivots = np.stack([np.asarray(v) / np.linalg.norm(np.asarray(v) / np.abs(v).max()) / np.abs(v).max() for v in sample])
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) if len(pivots) * width <= 1 << 14 else np.sqrt(
        np.maximum(0, 2 - 2 * pivots @ pivots.T)) + 1e-7
    reach = math.sqrt(2 - 2 * least) + 1e-7

    def units(column: pa.Array) -> np.ndarray:
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def visit(batches):
        for batch in batches:
            unit = units(batch.column(1))
            near = unit @ pivots.T
            home = near.argmax(1)
            goes = near.max(1)[:, None] - near <= reach * apart[home] + 1e-9
            own, cell = home[:, None], np.arange(len(pivots))
            goes &= (own == cell) | ((own < cell) == ((own + cell) % 2 == 0))  # of two cells, one visits
            cells = [np.flatnonzero(g).astype(np.int32) for g in goes]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in unit], pa.binary()), batch.column(2),
                                              pa.array(home.astype(np.int32)), pa.array(cells, pa.list_(pa.int32()))],
                                             ["vertex", "unit", "weight", "home", "cells"])

    kind = "vertex long, unit binary, weight long, home int, cells array<int>"
    distinct.mapInArrow(visit, kind).write.parquet(f"{folder}/visits")
    visits = spark.read.schema(kind).parquet(f"{folder}/visits")
    at_home = dict(visits.groupBy("home").count().collect())
    visitors = dict(visits.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect())
    parts = {c: (at_home.get(c, 0) // most + 1, m // (2 * most) + 1) for c, m in visitors.items() if at_home.get(c)}
    part = lambda count: F.pmod(F.xxhash64("vertex"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    home = lambda size: (
        visits.select("vertex", "unit", "weight", F.col("home").alias("cell")).join(F.broadcast(size), "cell")
        .select("cell", part("home_parts").alias("h"), every("visit_parts").alias("v"), "vertex", "unit", "weight", F.lit(True).alias("at_home"), F.lit(False).alias("away")))
    visitors_of = lambda size, cells: (
        visits.select("vertex", "unit", "weight", "home", F.explode(F.filter("cells", lambda c: c.between(cells[0], cells[-1]))).alias("cell")).join(F.broadcast(size), "cell")
        .select("cell", every("home_parts").alias("h"), part("visit_parts").alias("v"), "vertex", "unit", "weight", F.lit(False).alias("at_home"),
                (F.col("home") != F.col("cell")).alias("away")))

    def tile(table: pa.Table) -> pa.Table:
        own, away = table["at_home"].to_numpy(), table["away"].to_numpy()
        ids, weights = table["vertex"].to_numpy(), table["weight"].to_numpy()
        unit = np.frombuffer(b"".join(v.as_py() for v in table["unit"]), np.float64).reshape(-1, width)
        sides = []
        for side in (np.flatnonzero(~own), np.flatnonzero(own)):
            blocks = (side[a:a + TILE] for a in range(0, len(side), TILE))
            sides.append([(k, unit[k], quantise(unit[k])) for k in blocks])
        found = [np.empty((3, 0), np.int64)]
        for k, x, of_x in sides[0]:
            for m, y, of_y in sides[1]:
                links = linked_rounded(x, of_x, y, of_y, least) & (ids[k][:, None] != ids[m])
                i, j = links.any(1), links.any(0)
                links, of_i, of_j = links[i][:, j], k[i], m[j]
                # Vectors of the cell itself also come as visitors, so they count only the links with those from elsewhere.
                from_away = np.where(away[of_i], weights[of_i], 0)
                found.append(np.concatenate([(ids[of_i], links @ weights[of_j], ids[of_i]), (ids[of_j], from_away @ links, ids[of_j])], axis=1))
                found[-1][2] = np.concatenate(_roots(links, ids[of_i], ids[of_j]))
        return pa.table(dict(zip(("vertex", "n_links", "linked"), np.concatenate(found, axis=1))))

    shuffled = {c: at_home[c] * v + visitors[c] * h for c, (h, v) in parts.items()}
    for cells in rounds_of_cells(shuffled, COPIES * n):
        size = spark.createDataFrame([(c, *parts[c]) for c in cells], "cell int, home_parts int, visit_parts int")
        (home(size).union(visitors_of(size, cells)).groupBy("cell", "h", "v").applyInArrow(tile, TILE_RESULT)
         .write.mode("append").parquet(f"{folder}/links"))
    return spark.read.schema(TILE_RESULT).parquet(f"{folder}/links")
