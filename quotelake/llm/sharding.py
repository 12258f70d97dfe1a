"""Deal documents to shards on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring; a document belongs to the shard whose
point comes next clockwise from its own hash. Each shard holds a fixed number of rows, its
bound. What overflows a full shard continues clockwise to the next shard with room. The
bounds add up to the number of documents and differ by one at most, so the shards are equal
in rows, and only overflowing rows leave the place their hash gives them.

Documents flow in whole arcs (the stretch before one virtual node), so the flow is worked out
from one count per arc, at most ``shards * nodes`` numbers. An arc's rows are numbered with a
count per ring cell and a row number within each cell; the number of cells grows with the
data, so no task orders more than a cell, and neither a large arc nor a large shard meets in one task.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID = 1 << 14  # virtual nodes sit at multiples of 1/GRID of the ring
ROWS_PER_CELL = 10_000


def ring_nodes(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(grid point, shard) of every virtual node, in ring order; a taken point moves on to the next free one."""
    taken: dict[int, int] = {}
    for replica in range(nodes):
        for shard in range(shards):
            at = int.from_bytes(blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(), "big") % GRID
            while at in taken:
                at = (at + 1) % GRID
            taken[at] = shard
    return sorted(taken.items())


def flow(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, rank after the last, shard, slot of the first).

    ``counts`` are the rows of each arc in ring order, ``owners`` the shards of their nodes.
    Home shards fill first, so a row moves only if its own shard is full.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    pieces, waiting = [], []
    for arc, n in enumerate(counts):
        home = owners[arc]
        kept = min(n, room[home] - used[home])
        if kept:
            pieces.append((arc, 0, kept, home, used[home]))
            used[home] += kept
        if n > kept:
            waiting.append((arc, kept, n))
    for arc, first, n in waiting:
        at = arc
        while first < n:
            at = (at + 1) % len(owners)
            shard = owners[at]
            moved = min(n - first, room[shard] - used[shard])
            if moved:
                pieces.append((arc, first, first + moved, shard, used[shard]))
                used[shard] += moved
                first += moved
    return pieces


def assign_shards(docs: DataFrame, shards: int = 8, nodes: int = 64,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot, moved), one row per input row.

    ``size`` is the text's UTF-8 bytes plus one (null: one), ``slot`` numbers a shard's rows
    from 0 without gaps, ``moved`` tells whether the row left its own shard because that was
    full. Null ids and repeated rows are dealt like any others; an empty table gives no rows.
    """
    if shards < 1 or nodes < 1 or shards * nodes > GRID // 4:
        raise ValueError("shards * nodes must lie between 1 and a quarter of the ring's grid")
    spark, ring = docs.sparkSession, ring_nodes(shards, nodes)
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    n = docs.count()
    fine = 1 << max(0, (n // (ROWS_PER_CELL * GRID)).bit_length())
    # Rows without an id are spread by their text, so that they aren't one point of the ring.
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text_crc32").cast("string")))
    rows = rows.withColumn("place", place).withColumn("cell", F.pmod("place", F.lit(GRID * fine)))
    earlier = Window.partitionBy("grid").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("grid", F.floor(F.col("cell") / fine))
             .withColumn("at", F.coalesce(F.sum("n").over(earlier), F.lit(0))))

    by_grid = dict(rows.groupBy(F.floor(F.col("cell") / fine)).count().collect())  # GRID numbers at most
    pieces = spark.createDataFrame(place_grid(by_grid, ring, shards),
                                   "grid long, first long, after long, shard int, slot_at long, moved boolean")
    start, end = F.greatest("at", "first"), F.least(F.col("at") + F.col("n"), F.col("after"))
    placed = (cells.join(pieces, "grid").where(start < end)
              .select("cell", (start - F.col("at")).alias("row_from"), (end - F.col("at")).alias("row_to"), "shard",
                      (F.col("slot_at") + start - F.col("first")).alias("slot_from"), "moved"))
    in_cell = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    numbered = rows.withColumn("row", F.row_number().over(in_cell) - 1)
    return (numbered.join(placed, "cell").where((F.col("row") >= F.col("row_from")) & (F.col("row") < F.col("row_to")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("slot_from") + F.col("row") - F.col("row_from")).alias("slot"), "moved"))


def place_grid(by_grid: dict[int, int], ring: list[tuple[int, int]], shards: int) -> list[tuple]:
    """Where the rows of each grid point go: (grid point, first row, row after the last, shard, slot, moved)."""
    points, owners = [p for p, _ in ring], [s for _, s in ring]
    counts, starts = [0] * len(ring), {}
    # What lies after the last node belongs to the first node's arc, and comes first in it.
    for g in sorted(by_grid, key=lambda g: (g <= points[-1], g)):
        arc = bisect_left(points, g) % len(points)
        starts[g] = (arc, counts[arc])
        counts[arc] += by_grid[g]
    by_arc: dict[int, list] = {}
    for arc, first, after, shard, slot in flow(counts, owners, shards):
        by_arc.setdefault(arc, []).append((first, after, shard, slot))
    out = []
    for g, (arc, at) in starts.items():
        for first, after, shard, slot in by_arc[arc]:
            a, b = max(first, at), min(after, at + by_grid[g])
            if a < b:
                out.append((g, a - at, b - at, shard, slot + a - first, shard != owners[arc]))
    return out
