"""Whitening of embeddings: coordinates along the principal components, each with variance 1.

Entries are counted in whole steps (`floor(SCALE * entry) + OFFSET`), so sums and deviations are
exact. Every partition builds the spectrum of its vectors by centred rank-one updates, and spectra
are joined by further ones, `FAN_IN` at a time. These components are then refined by the
Rayleigh-Ritz method: the covariance of all vectors along them, summed over the partitions, is a
nearly diagonal matrix, whose eigenvectors turn them into exact ones.

Rules for odd input: vectors that are null, or that hold a null, NaN or infinite entry, are left
out, and so are those whose length is not the most frequent one (of equally frequent lengths, the
longest stays); repeated rows count each time; a component along which all vectors are equal has
null coordinates and does not count in `identity_error`; a deviation beyond the range of a long is
null; without vectors there are no rows; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.spectra import Spectrum, empty_spectrum, joined, with_vector
from rankscope.llm.tables import stored

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32

FAN_IN = 16  # spectra that one task joins
ROWS = 8_192  # vectors worked on at once

# Eigenvalues below this share of the largest are rounding errors.
LEAST_SHARE = 1e-13

SPECTRUM = "part int, count long, total binary, values binary, vectors binary"


def step_counts(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries of the usable vectors in whole steps, and which vectors those are."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False)
    entries = pc.list_flatten(column.filter(pa.array(usable))).cast(pa.float64())
    entries = pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(entries).all(axis=1)
    usable[usable] = finite
    return np.floor(SCALE * entries[finite]).astype(np.int64) + OFFSET, usable


def _packed(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = [np.ascontiguousarray(a).tobytes() for a in spectrum[1:]]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([spectrum.count], pa.int64()), *[pa.array([a]) for a in arrays]],
        ["part", "count", "total", "values", "vectors"])


def _unpacked(table: pa.Table) -> Iterator[Spectrum]:
    for row in table.to_pylist():
        values = np.frombuffer(row["values"])
        yield Spectrum(row["count"], np.frombuffer(row["total"], dtype=np.int64), values,
                       np.frombuffer(row["vectors"]).reshape(len(values), -1))


def fit_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all usable vectors in `embedding`."""
    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = empty_spectrum(size)
        for batch in batches:
            for x in step_counts(batch["embedding"], size)[0]:
                found = with_vector(found, x)
        if found.count:
            yield _packed(TaskContext.get().partitionId(), found)

    def join(table: pa.Table) -> pa.Table:
        found = empty_spectrum(size)
        for spectrum in _unpacked(table.sort_by("part")):
            found = joined(found, spectrum)
        return pa.Table.from_batches([_packed(table["part"][0].as_py() // FAN_IN, found)])

    spectra = stored(vectors.select("embedding").mapInArrow(partition, SPECTRUM), "spectra")
    parts = (spectra.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(join, SPECTRUM)
        parts = -(-parts // FAN_IN)
    return next(_unpacked(spectra.toArrow()), empty_spectrum(size))


def covariance(vectors: DataFrame, size: int, spectrum: Spectrum, axes: np.ndarray) -> np.ndarray:
    """Covariance of all usable vectors along the given axes, centred first."""
    width, mean = axes.shape[1], spectrum.mean

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = (step_counts(batch["embedding"].slice(first, ROWS), size)[0] - mean) @ axes
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    sums = (vectors.select("embedding").mapInArrow(products, "products array<double>")
            .select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").toArrow())
    return sums["sum"].to_numpy().reshape(width, width) / spectrum.count


def exact_deviation(x: np.ndarray, spectrum: Spectrum) -> pa.Array:
    """Sum of (count * x - total)**2 for each vector, in whole numbers."""
    far = np.abs(x - spectrum.mean).max(initial=0) + 1
    if x.shape[1] * (far * spectrum.count) ** 2 < 2 ** 62 and spectrum.count * (2.0 * OFFSET + far) < 2 ** 62:
        return pa.array(((spectrum.count * x - spectrum.total) ** 2).sum(axis=1), pa.int64())
    sums = ((spectrum.count * x.astype(object) - spectrum.total.astype(object)) ** 2).sum(axis=1)
    return pa.array([s if s < 2 ** 63 else None for s in sums], pa.int64())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """`vec_id`, `deviation` and `whitened` (one coordinate for each component, by falling
    variance) of every usable row; `n`, `explained` (for each component) and `identity_error` are
    the same in all rows."""
    vectors = embeddings.select("vec_id", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, n long, deviation long, whitened array<double>, explained array<double>, "
              "identity_error double")
    usual = vectors.filter("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count() \
        .orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 1
    spectrum = fit_spectrum(vectors, size)
    if not spectrum.count:
        return embeddings.sparkSession.createDataFrame([], schema)
    start = np.linalg.qr(spectrum.vectors)[0]
    variances, turn = np.linalg.eigh(covariance(vectors, size, spectrum, start))
    order = np.argsort(-variances, kind="stable")[:components]
    trace = max(variances.sum(), 0)
    variances, axes = variances[order], (start @ turn)[:, order]
    real = variances > LEAST_SHARE * max(variances[0], 1e-300)
    explained = np.where(real, variances, 0) / (trace or 1)
    axes = axes / np.sqrt(np.where(real, variances, np.inf))
    spread = covariance(vectors, size, spectrum, axes[:, real]) if real.any() else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                x, usable = step_counts(part["embedding"], size)
                found = (x - spectrum.mean) @ axes
                missing = np.broadcast_to(~real, found.shape).ravel()
                whitened = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel(), mask=missing))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].filter(pa.array(usable)), exact_deviation(x, spectrum), whitened],
                    ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(rows, f"vec_id {id_type}, deviation long, whitened array<double>").select(
        "vec_id", F.lit(spectrum.count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in explained]).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """One row for each vector and component, numbered from 1."""
    rows = whiten(embeddings)
    return rows.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
        F.get("explained", "pos").alias("explained"), "identity_error")
