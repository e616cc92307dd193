"""Short codes for vectors: a codebook for each part of the vector, refined by ball k-means.

Components are scaled to whole numbers, so every distance and mean is exact and reruns agree. The parts
assigned to an entry form a ball around it. Once the entries have moved, a part at distance d from its
own entry can only be as near to entries at most 2d away from that one. So

* entries more than twice the ball's radius away are no neighbours of it,
* parts in the core, nearer than half the way to the nearest neighbour, keep their entry, and
* each other part lies in a ring between two neighbours' half-way marks and is compared up to there.

Only sums, counts and radii of the balls reach the driver: as many rows as the codebooks have entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
SCALE = 256
# Scaled components are kept within this range, so that squared distances fit 64 bits.
WIDEST = 1 << 28


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, ties to the lower one, and the squared distance to it."""
    squares = np.zeros((len(points), len(entries)), np.int64)
    for at in range(points.shape[1]):
        squares += np.square(points[:, at, None] - entries[None, :, at])
    nearest = squares.argmin(axis=1)
    return nearest, squares[np.arange(len(points)), nearest]


@dataclass
class Balls:
    """Entries of one part's codebook, each with its neighbours from near to far, padded with itself."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray  # squared distances to the neighbours; padding is never reached

    @staticmethod
    def around(entries: np.ndarray, radii: np.ndarray) -> Balls:
        """`radii` bound how far each entry's points are from it."""
        gaps = np.square(entries[:, None] - entries[None]).sum(axis=2)
        never = np.iinfo(np.int64).max
        # The small excess covers the rounding of square roots.
        gaps[gaps > np.square(2 * radii * (1 + 1e-9) + 1)[:, None]] = never
        np.fill_diagonal(gaps, never)
        order = np.argsort(gaps, axis=1, kind="stable")
        return Balls(entries, order, np.take_along_axis(gaps, order, axis=1))

    def reassign(self, points: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `nearest_entries`, given the entry that each point belongs to so far."""
        best = before.copy()
        squares = np.square(points - self.entries[before]).sum(axis=1)
        reach = 4 * squares
        live = np.arange(len(points))
        for rank in range(len(self.entries) - 1):
            # At exactly half the way both entries are equally near, and the lower one wins.
            live = live[self.gaps[before[live], rank] <= reach[live]]
            if not len(live):
                break
            other = self.neighbours[before[live], rank]
            away = np.square(points[live] - self.entries[other]).sum(axis=1)
            better = (away < squares[live]) | (away == squares[live]) & (other < best[live])
            best[live[better]], squares[live[better]] = other[better], away[better]
        return best, squares


def _as_parts(vectors: pd.Series, parts: int) -> np.ndarray:
    return np.stack(vectors).astype(np.int64).reshape(len(vectors), parts, -1)


def scaled_vectors(rows: DataFrame, vector_column: str, parts: int = PARTS) -> DataFrame:
    """`rows` with `scaled`, the components times SCALE rounded down, instead of the vector.

    Rows are left out whose vector is null, holds a null or non-finite component, or has another length
    than most. That length must be a multiple of `parts`.
    """
    vector = F.col(vector_column).cast("array<double>")
    whole = rows.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0))
    usual = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    limited = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(WIDEST))), F.lit(-float(WIDEST)))).cast("int"))
    return whole.where(F.size(vector) == length).withColumn("scaled", limited).drop(vector_column)


def _assigned(rows: DataFrame, books: np.ndarray, balls: list[Balls] | None) -> DataFrame:
    """`rows` with each part's entry in `code`, one byte a part, and the summed squared distances in `error`."""
    parts = len(books)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            points = _as_parts(batch["scaled"], parts)
            if balls is None:
                found = [nearest_entries(points[:, part], books[part]) for part in range(parts)]
            else:
                before = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(-1, parts).astype(np.int64)
                found = [balls[part].reassign(points[:, part], before[:, part]) for part in range(parts)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield batch.assign(code=[code.tobytes() for code in codes], error=sum(squares for _, squares in found))

    plain = rows.drop("code", "error")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in plain.schema)
    return rows.mapInPandas(assign, f"{schema}, code binary, error long")


def _refined(rows: DataFrame, books: np.ndarray) -> tuple[np.ndarray, list[Balls]]:
    """Codebooks with each used entry moved to the mean of its points, rounded down, and the balls around them."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((parts * entries, width), np.int64)
        counts, farthest = np.zeros(parts * entries, np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            points = _as_parts(batch["scaled"], parts)
            codes = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(-1, parts)
            entry = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, entry, points.reshape(-1, width))
            np.add.at(counts, entry, 1)
            away = np.square(points - books[np.arange(parts), codes]).sum(axis=2)
            np.maximum.at(farthest, entry, away.ravel())
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"entry": used, "n": counts[used], "farthest": farthest[used], "sums": list(sums[used])})

    partial = rows.select("scaled", "code").mapInPandas(add_up, "entry int, n long, farthest long, sums array<long>")
    totals = [F.sum(F.col("sums")[at].cast("decimal(38,0)")).alias(f"sum{at}") for at in range(width)]
    moved, radii = books.reshape(-1, width).copy(), np.zeros(parts * entries)
    for row in partial.groupBy("entry").agg(F.sum("n").alias("n"), F.max("farthest").alias("farthest"), *totals).collect():
        mean = np.array([int(row[f"sum{at}"]) // row["n"] for at in range(width)])
        shift = np.sqrt(np.square(mean - moved[row["entry"]]).sum())
        moved[row["entry"]], radii[row["entry"]] = mean, np.sqrt(row["farthest"]) + shift
    moved, radii = moved.reshape(books.shape), radii.reshape(parts, entries)
    return moved, [Balls.around(*part) for part in zip(moved, radii)]


def encode_vectors(rows: DataFrame, id_column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """`rows` of `scaled_vectors` with `code` and `error`, and the codebooks: parts by entries by components.

    Codebooks start as the parts of the `entries` rows with the smallest ids. Repeated rows count as often as
    they stand there, and rows without id come last. Fewer rows make a smaller codebook; no rows, an empty one.
    """
    first = rows.orderBy(F.col(id_column).asc_nulls_last(), "scaled").select("scaled").limit(entries).collect()
    if not first:
        return rows.withColumn("code", F.lit(b"")).withColumn("error", F.lit(0).cast("long")), np.empty((parts, 0, 0), np.int64)
    books = np.array([row["scaled"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    coded = _assigned(rows, books, None).checkpoint()
    for _ in range(rounds):
        books, balls = _refined(coded, books)
        coded = _assigned(coded, books, balls).checkpoint()
    return coded, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_report(rows: DataFrame) -> DataFrame:
    """Code and error of each of `rows` (vec_id, embedding, label), the error of all rows of its label, and the codebooks' digest."""
    coded, books = encode_vectors(scaled_vectors(rows.select("vec_id", "embedding", "label"), "embedding"), "vec_id")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
