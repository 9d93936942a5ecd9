"""Embedding whitening with incremental PCA.

1. Each partition accumulates its vectors into a ``Spectrum`` using centred rank-one updates.
2. The spectra are tree-reduced, also with rank-one updates, so no task or process holds more than a few.
3. A second pass projects all centred vectors onto the merged axes and sums their outer products. The
   eigenvectors of that small, nearly diagonal matrix rotate the axes to remove the rounding error
   accumulated by the earlier updates (Rayleigh-Ritz).

Vectors are never shuffled and are always centred before being multiplied. A model keeps its full
spectrum, so a later fit can resume from it without rereading the earlier vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from trialmill.functions.sql import assign, identifier, aliased_columns
from trialmill.llm.batches import bounded
from trialmill.llm.spectra import Spectrum
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage, workspace
from trialmill.sinks.outputs import Output

# Number of spectra merged per task.
FAN_IN = 8
# Bytes of vectors that a partition buffers before updating its spectrum.
BLOCK_BYTES = 32 << 20
# Axes below this explained variance ratio are treated as having zero variance.
MIN_VARIANCE_RATIO = 1e-13

_SPECTRUM_SCHEMA = (
    "n bigint, mean array<double>, values array<double>, vectors array<double>"
)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the full ``spectrum`` and the retained principal ``axes``, as columns.

    ``variances`` are the population variances (divisor ``n``) along the axes, in descending order.
    ``correction`` is the largest off-diagonal covariance removed by the final pass, as a fraction of
    the total variance.
    """

    spectrum: Spectrum
    axes: np.ndarray
    variances: np.ndarray
    correction: float

    @classmethod
    def of(
        cls,
        spectrum: Spectrum,
        n_components: int | None = None,
        correction: float = 0.0,
    ) -> WhiteningModel:
        """Build a model from the leading principal axes with non-zero variance."""
        indices = np.flatnonzero(
            spectrum.values > MIN_VARIANCE_RATIO * spectrum.values.sum()
        )[::-1][:n_components]
        axes = spectrum.vectors[:, indices]
        signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes.T])
        return cls(
            spectrum, axes * signs, spectrum.values[indices] / spectrum.n, correction
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load the latest model saved in ``folder``."""
        table = Output(spark, folder).current().table("spectrum").toArrow()
        return cls.of(
            _unpack_spectrum(table, 0),
            table["n_components"][0].as_py(),
            table["correction"][0].as_py(),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as a new version in ``folder``."""
        row = {
            **_packed(self.spectrum),
            "n_components": [len(self.variances)],
            "correction": [self.correction],
        }
        with Output(spark, folder).publish() as version:
            version.write_table("spectrum", spark.createDataFrame(pa.table(row)))

    @property
    def n(self) -> int:
        return self.spectrum.n

    @property
    def mean(self) -> np.ndarray:
        return self.spectrum.mean

    @property
    def explained(self) -> np.ndarray:
        return self.variances * self.n / self.spectrum.values.sum()

    def apply(
        self, rows: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Add or replace the ``output`` column with each vector's whitened (unit-variance) coordinates.

        The output is null for vectors that fitting would exclude. All rows and other columns are preserved.
        """
        mean = self.mean
        whitening_matrix = self.axes / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            coordinates = (
                _to_matrix(vectors.drop_null(), len(mean)) - mean
            ) @ whitening_matrix
            offsets = np.append(0, np.cumsum(is_valid)) * whitening_matrix.shape[1]
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=vectors.is_null()
            )

        vector = identifier(column)
        valid_vector_expr = (
            f"IF({is_finite(vector)} AND size({vector}) = {len(mean)}, {vector}, NULL)"
        )
        return rows.withColumn(
            output, arrow_udf(project, "array<double>")(expr(valid_vector_expr))
        )


def is_finite(vector: str) -> str:
    """Return a SQL predicate that checks that a vector is non-null and contains only finite numbers."""
    # array_contains returns null when there is no match and the array contains a null.
    checks = (
        f"array_contains({vector}, double('{non_finite}'))"
        for non_finite in ("NaN", "inf", "-inf")
    )
    return f"(({' OR '.join(checks)}) <=> false)"


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    earlier: WhiteningModel | None = None,
) -> WhiteningModel:
    """Fit a whitening model on a numeric array ``column``, keeping at most ``n_components`` axes.

    Vectors are excluded if they are null or empty, contain a null or non-finite element, or differ from
    the most common length (ties go to the longest). Duplicate rows are all counted, and other columns
    are ignored. Zero-variance axes are dropped, so empty input or identical vectors yield no axes.
    Each axis's sign is chosen so that its largest-magnitude element is positive. Axes with equal
    variance form an arbitrary orthogonal basis of their subspace.

    Pass an ``earlier`` model to fit incrementally: the result also covers that model's vectors, and its
    dimension sets the required length.
    """
    vectors = rows.selectExpr(f"{identifier(column)} AS vector").where(
        is_finite("vector")
    )
    prior_spectrum = (
        earlier.spectrum
        if earlier and earlier.n
        else Spectrum.empty(_most_common_length(vectors))
    )
    dimension = len(prior_spectrum.mean)
    vectors = vectors.where(f"size(vector) = {dimension}")
    with workspace():
        new_spectrum = (
            _merge_spectra(stage(_partition_spectra(vectors, dimension)))
            if dimension
            else None
        )
    if new_spectrum is None:
        return WhiteningModel.of(prior_spectrum, n_components)

    approx = prior_spectrum.merged(new_spectrum) if prior_spectrum.n else new_spectrum
    frame = approx.mean, approx.vectors
    offset, cov = _mean_and_covariance(
        prior_spectrum.products(*frame) + _sum_products(vectors, "vector", *frame)
    )
    variances, rotation = np.linalg.eigh(cov)
    mean = approx.mean + approx.vectors @ offset
    values = approx.n * variances.clip(min=0)
    correction = np.abs(cov - np.diag(cov.diagonal())).max() / (cov.trace() or 1)
    return WhiteningModel.of(
        Spectrum(approx.n, mean, values, approx.vectors @ rotation),
        n_components,
        float(correction),
    )


def _most_common_length(vectors: DataFrame) -> int:
    length_counts = (
        vectors.groupBy(*aliased_columns(length="size(vector)"))
        .count()
        .where("length > 0")
    )
    return length_counts.selectExpr("max(struct(count, length)).length").first()[0] or 0


def _sum_products(
    rows: DataFrame, column: str, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Sum the ``Spectrum.products`` matrix across partitions. Requires at least one non-null vector."""
    width = basis.shape[1] + 1

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in bounded(batches):
            projected = (_to_matrix(batch[0], len(centre)) - centre) @ basis
            # Prepend a column of ones so that the product also contains the row count and column sums.
            augmented = np.column_stack([np.ones(len(projected)), projected])
            products += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    vectors = rows.select(identifier(column)).dropna()
    cell_sums = (
        vectors.mapInArrow(accumulate_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    return cell_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(width, width)


def _mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from summed outer products."""
    mean = sums[0, 1:] / sums[0, 0]
    return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)


def identity_error(rows: DataFrame, width: int, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
    if width == 0:
        return 0.0
    _, covariance = _mean_and_covariance(
        _sum_products(rows, column, np.zeros(width), np.eye(width))
    )
    return float(np.abs(covariance - np.eye(width)).max())


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), dimension)
    )


def _packed(spectrum: Spectrum) -> dict[str, list]:
    arrays = {
        "mean": spectrum.mean,
        "values": spectrum.values,
        "vectors": spectrum.vectors.ravel(),
    }
    return {name: [value] for name, value in {"n": spectrum.n, **arrays}.items()}


def _unpack_spectrum(table: pa.Table, row: int) -> Spectrum:
    mean, values, vectors = (
        table[name][row].values.to_numpy() for name in ("mean", "values", "vectors")
    )
    return Spectrum(
        table["n"][row].as_py(), mean, values, vectors.reshape(len(mean), len(mean))
    )


def _combine_spectra(table: pa.Table) -> Spectrum:
    """Merge spectra in partition order, so that floating-point rounding is reproducible."""
    table = table.sort_by("part")
    return reduce(
        Spectrum.merged, (_unpack_spectrum(table, row) for row in range(table.num_rows))
    )


def _partition_spectra(vectors: DataFrame, dimension: int) -> DataFrame:
    block_bytes = BLOCK_BYTES

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, buffer = Spectrum.empty(dimension), []
        for batch in bounded(batches):
            buffer.append(_to_matrix(batch[0], dimension))
            if sum(matrix.nbytes for matrix in buffer) >= block_bytes:
                spectrum, buffer = spectrum.with_rows(np.concatenate(buffer)), []
        if buffer:
            spectrum = spectrum.with_rows(np.concatenate(buffer))
        if spectrum.n:
            yield pa.record_batch(_packed(spectrum))

    return assign(
        vectors.mapInArrow(fit_partition, _SPECTRUM_SCHEMA),
        part="bigint(spark_partition_id())",
    )


def _merge_spectra(spectra: DataFrame) -> Spectrum | None:
    """Tree-reduce the spectra into one, or return None if there are none."""

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {**_packed(_combine_spectra(group)), "part": group["branch"][:1]}
        )

    n_partitions = spectra.selectExpr("max(part) + 1").first()[0]
    if n_partitions is None:
        return None
    while n_partitions > 1:
        branches = spread(assign(spectra, branch=f"part DIV {FAN_IN}"), "branch")
        spectra = branches.groupBy("branch").applyInArrow(
            merge_group, f"{_SPECTRUM_SCHEMA}, part bigint"
        )
        n_partitions = math.ceil(n_partitions / FAN_IN)
    return _combine_spectra(spectra.toArrow())
