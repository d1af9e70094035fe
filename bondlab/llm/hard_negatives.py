"""Hard negatives for contrastive training, by exact inner products.

For an anchor and each of its positives (its nearest rows of the same label),
hard negatives are the best rows of other labels whose score lies in a window
below the positive's score.

Scores are integers: vectors are scaled and rounded down first.  Most of them
need not be computed.  Every row stores its angles to a few reference
directions.  By the triangle inequality on angles, those of an anchor and of
a cell of similar rows give an interval for the cosine between them; times
the norms, it bounds the score.  Only cells whose interval meets a window
that is still open are scored.

Anchors meet all rows in a grid: rows and anchors are cut into parts of
bounded size, and each task handles one part of both.  No task depends on
how many rows share a label or a vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlab.session import materialize

PART_ROWS = 1 << 14
CELL_ROWS = 256
REFERENCES = 16
REFERENCE_SAMPLE = 1024
ANGLE_SLACK = 1e-6  # covers rounding of the stored angles
MEASURED = "vec_id long, label long, vector array<long>, norm double, angles array<double>"
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _matrix(column, kind=np.float64) -> np.ndarray:
    """Equal-length lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = len(column)
    values = column.flatten().to_numpy().astype(kind)
    if rows and len(np.unique(column.value_lengths().to_numpy())) != 1:
        raise ValueError("all vectors need the same number of components")
    return values.reshape(rows, -1) if rows else np.zeros((0, 0), kind)


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Rows of ``sample`` that lie far apart, as unit vectors."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((0, sample.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def measure(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Scaled integer vectors with their norms and reference angles, stored.

    Rows with a null id or label, or any component that is null or not
    finite, are left out.  The directions come from a sample of
    ``REFERENCE_SAMPLE`` rows; they steer the search, never its result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                          & (F.size("embedding") > 0)).where(finite)
    rows = whole.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).select("vector").toArrow()["vector"]
    directions = reference_directions(_matrix(sample))

    def angles(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch["vector"])
            norms = np.linalg.norm(points, axis=1)
            cosines = points @ directions.T / np.where(norms > 0, norms, 1)[:, None]
            measured = np.arccos(np.clip(cosines, -1, 1))
            ends = np.arange(len(points) + 1, dtype=np.int32) * len(directions)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.ListArray.from_arrays(pa.array(ends), pa.array(measured.ravel()))],
                names=["vec_id", "label", "vector", "norm", "angles"])

    return materialize(rows.mapInArrow(angles, MEASURED), "measured-vectors")


class Cells:
    """Rows in cells of one label and similar direction, with bounds."""

    def __init__(self, rows: pa.Table):
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        order = np.lexsort((labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]  # an id counts once
        angles, norms = _matrix(rows["angles"])[order], rows["norm"].to_numpy()[order]
        self.ids, labels, points = ids[order], labels[order], _matrix(rows["vector"])[order]
        self.count = len(order)
        near = angles.argmin(axis=1) if angles.shape[1] else np.zeros(self.count, int)
        reach = angles.min(axis=1) if angles.shape[1] else np.zeros(self.count)
        placed = np.lexsort((reach, near, labels))
        # Of equal scores the smaller id comes first: it gets the larger tie value.
        self.tie = (self.count - 1 - np.arange(self.count))[placed].astype(np.float64)
        self.labels, self.points = labels[placed], points[placed]
        starts = np.arange(0, self.count, CELL_ROWS)
        self.spans = list(zip(starts, [*starts[1:], self.count]))
        self.low, self.high = (f.reduceat(angles[placed], starts, axis=0) for f in (np.minimum, np.maximum))
        self.least, self.most = (f.reduceat(norms[placed], starts) for f in (np.minimum, np.maximum))

    def bounds(self, cell: int, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor with a cell."""
        low, high = self.low[cell], self.high[cell]
        if angles.shape[1]:
            gap = np.maximum(angles - high, low - angles).max(axis=1)
            reach = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1)
        else:
            gap, reach = np.zeros(len(norms)), np.full(len(norms), np.pi)
        top = np.cos(np.clip(gap - ANGLE_SLACK, 0, np.pi))
        bottom = np.cos(np.clip(reach + ANGLE_SLACK, 0, np.pi))
        least, most = self.least[cell], self.most[cell]
        slack = 1 + norms * most * 1e-9
        return (norms * bottom * np.where(bottom > 0, least, most) - slack,
                norms * top * np.where(top > 0, most, least) + slack)


def best_in_window(rows: pa.Table, anchors: pa.Table, same_label: bool, keep: int) -> pa.Table:
    """The ``keep`` best rows for every window of ``anchors``.

    An anchor has one window or more, ``low`` to ``high`` (null: open).
    Scores and ids are held as one number, so that ties keep their order.
    """
    empty = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                       ("found_id", pa.int64()), ("score", pa.int64())]).empty_table()
    if not rows.num_rows or not anchors.num_rows:
        return empty
    cells = Cells(rows)
    ids, labels, norms = (anchors[c].to_numpy() for c in ("vec_id", "label", "norm"))
    points, angles, n = _matrix(anchors["vector"]), _matrix(anchors["angles"]), cells.count
    if norms.max() * cells.most.max() * n >= 2.0**52:
        raise ValueError("scores are too large to be exact: use a smaller scale")
    floor = anchors["low"].to_numpy().astype(float)
    floor = np.where(np.isnan(floor), -2.0**52, floor * n)
    ceiling = anchors["high"].to_numpy().astype(float)
    ceiling = np.where(np.isnan(ceiling), 2.0**52, ceiling * n + n)  # exclusive
    best = np.repeat(floor[:, None] - 0.5, keep, axis=1)
    for cell, (start, stop) in enumerate(cells.spans):
        own = cells.labels[start:stop]
        if same_label:
            wanted = (labels >= own[0]) & (labels <= own[-1])
        else:
            wanted = (labels != own[0]) | (labels != own[-1])
        open_ = np.flatnonzero(wanted)
        least, most = cells.bounds(cell, angles[open_], norms[open_])
        open_ = open_[(most * n + n > best[open_, 0]) & (least * n < ceiling[open_])]
        for at in range(0, len(open_), 4096):
            some = open_[at:at + 4096]
            first = np.flatnonzero(np.diff(ids[some], prepend=ids[some[0]] - 1))  # windows of an anchor share scores
            scores = points[some[first]] @ cells.points[start:stop].T
            keys = scores * n + cells.tie[start:stop]
            fitting = labels[some[first], None] == own if same_label else labels[some[first], None] != own
            keys[~fitting | (cells.ids[(n - 1 - cells.tie[start:stop]).astype(int)] == ids[some[first], None])] = -np.inf
            keys = keys[np.repeat(np.arange(len(first)), np.diff([*first, len(some)]))]
            keys[keys >= ceiling[some, None]] = -np.inf
            better = keys.max(axis=1) > best[some, 0]
            some, keys = some[better], keys[better]
            merged = np.concatenate([best[some], keys], axis=1)
            best[some] = np.sort(np.partition(merged, -keep, axis=1)[:, -keep:], axis=1)
    window, place = np.nonzero(best > floor[:, None] - 0.5)
    keys = best[window, place]
    score = np.floor(keys / n)
    found = cells.ids[(n - 1 - (keys - score * n)).astype(int)]
    taken = pa.array(window)
    return pa.table([pa.array(ids[window]), anchors["positive_id"].take(taken), anchors["positive_score"].take(taken),
                     pa.array(found), pa.array(score.astype(np.int64))], schema=empty.schema)


def _search(measured: DataFrame, anchors: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The best rows per window over all rows, part by part."""
    row_parts = -(-measured.count() // PART_ROWS) or 1
    anchor_parts = -(-anchors.count() // PART_ROWS) or 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    grid = ("row_part", "anchor_part")
    left = measured.withColumn("row_part", part(row_parts)).withColumn("anchor_part", every(anchor_parts))
    # Both sides come from one table: the aliases tell their columns apart.
    right = anchors.select(*(F.col(c).alias(c) for c in anchors.columns)).withColumn(
        "anchor_part", part(anchor_parts)).withColumn("row_part", every(row_parts))

    def search(rows, windows):
        windows = windows.sort_by([("vec_id", "ascending"), ("positive_id", "ascending")])
        return best_in_window(rows, windows, same_label, keep)

    found = left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window_percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; further
    columns are ignored.  Rows with a null or a component that is not finite
    take no part.  An id counts once, with its smallest label.  Scores are
    inner products of ``floor(scale * x)``; of equal scores the smaller id
    comes first.

    An anchor's positives are its best ``positives`` other rows of the same
    label.  Its negatives for one of them are the best ``negatives`` rows of
    other labels whose score is between the two percentages of the
    positive's score; fewer, or none, if fewer fit.
    """
    low, high = window_percent
    measured = measure(vectors, scale)
    anchors = measured.where(is_anchor).withColumn("_copy", F.row_number().over(
        Window.partitionBy("vec_id").orderBy("label"))).where(F.col("_copy") == 1).drop("_copy")
    open_ = anchors.select("*", *(F.lit(None).cast("long").alias(c) for c in
                                  ("positive_id", "positive_score", "low", "high")))
    near = materialize(_search(measured, open_, True, positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    percent = F.col("positive_score")
    windows = anchors.join(near, "vec_id").select(
        *anchors.columns, "positive_id", "positive_score", F.ceil(percent * low / 100).alias("low"),
        F.floor(percent * high / 100).alias("high"))
    return _search(measured, windows, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
