"""Whiten embedding vectors: uncorrelated components of unit variance.

Entries are first put on an integer grid, which makes counts and sums exact.  The
components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred matrix X of
distinct vectors: each step multiplies X by a right vector v and its transpose by the
resulting left vector u, in one Spark job over blocks of rows.  Both sets of vectors are
kept fully orthogonal.  The driver holds the right vectors and a small bidiagonal matrix,
whose singular value decomposition gives components and deviations.  A left vector has an
entry for each row, so it is never stored, only the v it comes from: u = X p.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.session import scratch_dir

#: Steps of the integer grid from one whole number to the next.
GRID = 64
#: Directions with less than this share of the greatest deviation have none.
FLAT = 1e-10


class Whitening(NamedTuple):
    """What whitens a vector: facts of the distinct vectors, and a row for each component."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(table: DataFrame, column: str, grid: int = GRID) -> DataFrame:
    """``vec_id`` and the entries ``x`` of each vector, rounded down to the grid, as whole numbers.

    Vectors that are null or empty or hold a null or non-finite entry are left out.
    """
    entries = F.col(column).cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return table.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(entries, lambda c: F.floor(c * grid)).alias("x"))


def _by_width(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each length, as their places and a matrix."""
    ends = vectors.offsets.to_numpy()
    flat, width = vectors.values.to_numpy(), np.diff(ends)
    for d in np.unique(width):
        at = np.flatnonzero(width == d)
        yield at, flat[ends[at][:, None] + np.arange(d)]


def write_blocks(vectors: DataFrame) -> DataFrame:
    """Each distinct vector once, in blocks of rows: their ``width``, the ``bytes`` of an entry, and the entries."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _by_width(batch.column("x")):
                kind = np.result_type(np.min_scalar_type(min(rows.min(), -1)), np.min_scalar_type(rows.max()))
                yield pa.RecordBatch.from_pydict({"width": [rows.shape[1]], "bytes": [kind.itemsize], "block": [rows.astype(f"<i{kind.itemsize}").tobytes()]})

    table = scratch_dir(vectors.sparkSession, "vectors")
    vectors.select("x").distinct().mapInArrow(pack, "width long, bytes long, block binary").write.parquet(table)
    return vectors.sparkSession.read.parquet(table)


def summed(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``work(rows)`` over all blocks; each task adds up its own before they are shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.to_pylist():
                part = work(np.frombuffer(block["block"], f"<i{block['bytes']}").reshape(-1, block["width"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    rows = blocks.mapInArrow(add, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows)])


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (a column each) and an upper bidiagonal B with X V = U B, for orthonormal U and V.

    ``multiply(w)`` returns the squared length of Xw and the product of X's transpose with it.
    The steps go on until V spans all directions in which X has any extent, so components
    of equal deviation are all found: a new direction is tried wherever a chain ends.
    """
    rng = np.random.default_rng(seed)
    right, left, images = (np.zeros((width, 0)) for _ in range(3))  # V, P and the products of X's transpose with U = X P
    main, beside, greatest = [], [], 0.0

    def apart(z: np.ndarray) -> np.ndarray:
        for _ in range(2):
            z = z - right @ (right.T @ z)
        return z

    follow, link = np.zeros(width), 0.0
    while right.shape[1] < width:
        if link <= FLAT * greatest:  # begin a chain, inside the space that X's rows span
            start = apart(rng.normal(size=width))
            follow, link = apart(multiply(start / np.linalg.norm(start))[1]), 0.0
            if np.linalg.norm(follow) <= (FLAT * greatest) ** 2:
                break
            follow /= np.linalg.norm(follow)
        w = follow - link * left[:, -1] if link else follow
        square, image = multiply(w)
        for _ in range(2):
            along = left.T @ image  # how much of Xw lies along each earlier u
            w, image, square = w - left @ along, image - images @ along, square - along @ along
        size = np.sqrt(max(square, 0.0))
        if size <= FLAT * greatest:
            break
        greatest = max(greatest, size)
        main.append(size)
        beside.append(link)
        right, left, images = (np.column_stack(pair) for pair in ((right, follow), (left, w / size), (images, image / size)))
        follow = apart(image / size - size * right[:, -1])
        link = np.linalg.norm(follow)
        greatest = max(greatest, link)
        if link:
            follow = apart(follow / link)
            follow /= np.linalg.norm(follow)
    return right, np.diag(main) + np.diag(beside[1:], 1) if main else np.zeros((0, 0))


def fit(vectors: DataFrame, most: int = 16) -> Whitening:
    """Components of the distinct vectors ``x``, by falling variance, ``most`` of them at most.

    Only the longest vectors count.  Directions without variance give no component, so equal
    vectors and an empty table give none.  One pass over the blocks is made for each dimension.
    """
    blocks = write_blocks(vectors)
    width = blocks.agg(F.max("width")).first()[0]
    if width is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    blocks = blocks.where(F.col("width") == width)
    *sums, n = summed(blocks, lambda x: np.append(x.sum(0, dtype=np.int64), len(x)), "long").tolist()
    mean = np.array(sums) / n

    def multiply(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(u @ centred, u @ u)

        *image, square = summed(blocks, both)
        return square, np.array(image)

    right, small = bidiagonalise(multiply, width)
    _, deviations, turn = np.linalg.svd(small)
    kept = int((deviations > FLAT * deviations.max(initial=0)).sum())
    components, variances = (right @ turn.T).T[: min(kept, most)], deviations[: min(kept, most)] ** 2 / n

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        white = centred @ components.T / np.sqrt(variances)
        return np.append((white.T @ white).ravel(), np.square(centred).sum())

    *gram, total = summed(blocks, spread) / n
    error = np.abs(np.reshape(gram, (len(components), -1)) - np.eye(len(components))).max(initial=0) if len(components) else 0.0
    return Whitening(n, np.array(sums, np.int64), components, variances, variances / (total or 1), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """A row for each vector ``x`` and component, from 1 on: its ``whitened`` coordinate, and facts of the fit.

    ``deviation`` is the sum over dimensions of (n * x - sum of x over the fitted vectors) squared; null if a bigint
    can't hold it.  Vectors shorter than the fitted ones have no rows.  Repeated rows are whitened each on their own.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.components)
        for batch in batches:
            for at, x in _by_width(batch.column("x")):
                if x.shape[1] != len(m.sums) or not k:
                    continue
                centred = x - m.sums / m.n
                fits = np.square(centred).sum(1) * float(m.n) ** 2 < 2.0**63
                deviation = np.square(m.n * x - m.sums).sum(1)
                white = centred @ m.components.T / np.sqrt(m.variances)
                repeat = lambda values: pa.array(np.repeat(values, k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(repeat(at)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                     repeat(np.full(len(at), m.n)), pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(white.ravel()),
                     pa.array(np.tile(m.explained, len(at))), pa.array(np.full(len(at) * k, m.identity_error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                       "explained double, identity_error double")


def whitening_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable vector."""
    vectors = on_grid(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding")
    return whiten(vectors, fit(vectors))
