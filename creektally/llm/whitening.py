"""PCA whitening of embeddings using MLlib's distributed block matrices.

The centred vectors are materialized once as indexed blocks of a tall matrix A. The eigenvectors of
the scatter matrix A^T A give the whitening matrix W, and the product A W projects the rows. Both
products are block matrix multiplications.

MLlib partitions a multiplication by the block grid of its *result*. With a naive layout, the
scatter matrix would be computed in one task and the projection in only a few. The blocks are
therefore spread across column groups called *lanes*, which gives both results one grid cell per
task without increasing the number of block multiplications.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from creektally.execution import materialize, release
from creektally.functions import stored_column
from creektally.llm.columns import long_array
from creektally.llm.tasks import prepare_workers
from creektally.operators.joins import union_by_name

# Target number of values per block, and of blocks multiplied per task.
BLOCK_VALUES = 2**18
BLOCKS_PER_TASK = 16
# Vectors with more dimensions than this are split into multiple column strips.
STRIP_COLUMNS = 1024

# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33
# Variances below this fraction of the largest one are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-12
_MATRIX_ARRAY_TYPE = ArrayType(MatrixUDT())


class WhiteningModel(NamedTuple):
    """A fitted transform. ``axes`` has one unit column per component, by descending variance."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


class VectorBlocks(NamedTuple):
    """``count`` vectors centred on ``centre``, stored in ``blocks`` indexed rows of ``table``.

    Each row holds ``strips`` zero-padded matrices of shape ``height`` by ``width``.
    """

    table: DataFrame
    count: int
    centre: np.ndarray
    blocks: int
    strips: int
    height: int
    width: int

    @property
    def lanes(self) -> int:
        """The side length of a square grid with one cell per task."""
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        return math.ceil(
            math.sqrt(max(self.blocks / BLOCKS_PER_TASK, min(self.blocks, parallelism)))
        )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite elements. Never null."""
    elements = vector.cast("array<double>")
    # array_contains returns null if there is no match and any element is null. Spark orders NaN
    # above every other number.
    is_finite = ~F.array_contains(elements, -math.inf) & (
        F.array_max(elements) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def whiten(
    df: DataFrame,
    num_components: int,
    vector_col: str = "embedding",
    carry: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a whitening model on all valid vectors and return the projected vectors and the model."""
    blocks = build_vector_blocks(df, vector_col, carry)
    model = fit_whitening(blocks, num_components)
    return project(blocks, model), model


def build_vector_blocks(
    df: DataFrame,
    vector_col: str = "embedding",
    carry: Sequence[str] = ("vec_id",),
    centre: np.ndarray | None = None,
) -> VectorBlocks:
    """Centre valid vectors and store them in blocks with the ``carry`` columns, without a shuffle.

    ``centre`` defaults to their mean. A vector is valid if it is finite and has the same length as
    the centre. By default this is the most common length, with ties going to the longest. Invalid
    rows are dropped and other columns are ignored. Duplicate rows and null or duplicate IDs are
    all retained.
    """
    finite_df = df.select(
        stored_column(vector_col).alias("vector"),
        F.struct(*map(stored_column, carry)).alias("carried"),
    ).where(is_finite_vector(F.col("vector")))
    length = F.array_size("vector")
    count, mean, max_partition_rows = _compute_vector_stats(
        finite_df if centre is None else finite_df.where(length == len(centre))
    )
    centre = mean if centre is None else centre
    strips = math.ceil(len(centre) / STRIP_COLUMNS)
    width = math.ceil(len(centre) / strips)
    height = min(max_partition_rows, max(width, BLOCK_VALUES // len(centre)))

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, height):
            centred = _pad_to_shape(
                _to_numpy(block["vector"]) - centre, height, strips * width
            )
            passthrough = pa.ListArray.from_arrays([0, len(block)], block["carried"])
            yield pa.record_batch(
                {"strips": _to_arrow_matrices(centred, strips), "carried": passthrough}
            )

    passthrough_type = ArrayType(finite_df.schema["carried"].dataType)
    schema = (
        StructType().add("strips", _MATRIX_ARRAY_TYPE).add("carried", passthrough_type)
    )
    blocks_df = finite_df.where(length == len(centre)).mapInArrow(
        split_into_blocks, schema
    )
    indexed_df, num_blocks = _assign_block_ids(blocks_df)
    return VectorBlocks(indexed_df, count, centre, num_blocks, strips, height, width)


def fit_whitening(blocks: VectorBlocks, num_components: int) -> WhiteningModel:
    """Fit a whitening model from the top eigenvectors of the population covariance matrix.

    Zero-variance directions cannot be whitened, so the model may have fewer components than
    requested, and has none if the input is empty or all vectors are equal. Each axis is signed so
    that its largest-magnitude element is positive. Tied variances may yield any orthogonal axes.
    """
    if num_components < 1:
        raise ValueError("There must be at least one component")
    mean = blocks.centre
    covariance = (
        _compute_scatter_matrix(blocks) / blocks.count
        if blocks.count
        else np.zeros([len(mean)] * 2)
    )
    variances, axes = np.linalg.eigh(covariance)
    noise_floor = max(
        _VARIANCE_TOLERANCE * variances[-1],
        (_VARIANCE_TOLERANCE * np.linalg.norm(mean)) ** 2,
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:num_components]
    axes = axes[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(len(top_indices))])
    return WhiteningModel(
        blocks.count, mean, axes, variances[top_indices], float(covariance.trace())
    )


def project(blocks: VectorBlocks, model: WhiteningModel) -> DataFrame:
    """Return one row per vector with its passthrough columns and its ``whitened`` projection.

    An existing ``whitened`` column is replaced. To whiten vectors that the model was not fitted on,
    build their blocks with the model's mean as the centre.
    """
    if not np.array_equal(blocks.centre, model.mean):
        raise ValueError("The vectors must be centred on the whitening's mean")
    num_components = len(model.variances)
    passthrough_df = blocks.table.select("block", "carried")
    if blocks.count and num_components:
        projected_df = _project_blocks(blocks, model).join(passthrough_df, "block")
    else:
        projected_df = passthrough_df.withColumn(
            "values", F.array().cast("array<double>")
        )
    column_offsets = long_array(
        [n * blocks.height for n in range(num_components)]
    ).cast("array<int>")

    def add_whitened_field(record: Column, index: Column) -> Column:
        whitened = F.transform(
            column_offsets, lambda offset: F.col("values")[offset + index]
        )
        return record.withField("whitened", whitened)

    return projected_df.select(F.inline(F.transform("carried", add_whitened_field)))


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between covariance and identity, or 0 if empty."""

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centred = (_to_numpy(batch["vector"]) - mean for batch in batches)
        scatter = sum(
            (matrix.T @ matrix for matrix in centred), np.zeros([len(mean)] * 2)
        )
        yield pa.record_batch({"values": [scatter.ravel()]})

    vectors_df = df.select(stored_column(vector_col).alias("vector")).where(
        "size(vector) > 0"
    )
    count, mean, _ = _compute_vector_stats(vectors_df)
    if not count:
        return 0.0
    covariance = (
        _sum_arrays(
            vectors_df.mapInArrow(compute_partial_scatter, "values array<double>")
        )
        / count
    )
    return float(np.abs(covariance - np.eye(len(mean)).ravel()).max())


def _compute_vector_stats(vectors_df: DataFrame) -> tuple[int, np.ndarray, int]:
    """Return the count, mean and max rows per partition for vectors of the most common length."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums = Counter(), {}
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                values = _to_numpy(batch["vector"].filter(lengths == length))
                counts[length] += len(values)
                sums[length] = sums.get(length, 0) + values.sum(axis=0)
        for length, count in counts.items():
            yield pa.record_batch(
                {"length": [length], "count": [count], "values": [sums[length]]}
            )

    prepare_workers(vectors_df.sparkSession)
    partials_df = materialize(
        vectors_df.select("vector").mapInArrow(
            aggregate_partition, "length long, count long, values array<double>"
        )
    )
    length_stats = F.struct(F.sum("count"), "length", F.max("count")).alias("tally")
    modal_length_stats = (
        partials_df.groupBy("length").agg(length_stats).agg(F.max("tally")).first()[0]
    )
    count, length, max_partition_rows = modal_length_stats or (0, 1, 1)
    mean = (
        _sum_arrays(partials_df.where(F.col("length") == length)) / count
        if count
        else np.zeros(length)
    )
    release(partials_df)
    return count, mean, max_partition_rows


def _assign_block_ids(blocks_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the blocks and assign consecutive IDs. Small row groups limit reader memory."""
    with_ids_df = blocks_df.withColumn("place", F.monotonically_increasing_id())
    materialized_df = materialize(
        with_ids_df, **{"parquet.block.row.count.limit": BLOCKS_PER_TASK}
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    block_id = long_array(offsets)[partition_id] + F.col("place") % 2**_ROW_BITS
    return materialized_df.withColumn("block", block_id), sum(partition_sizes.values())


def _compute_scatter_matrix(blocks: VectorBlocks) -> np.ndarray:
    """Compute A^T A by summing over (left, right) lane pairs, which cover disjoint blocks."""
    strips = blocks.strips
    width = blocks.width
    lanes = blocks.lanes
    left = _to_block_matrix(blocks, row="block", lane=f"block % {lanes}")
    right = _to_block_matrix(blocks, row="block", lane=f"block div {lanes} % {lanes}")
    offset = F.expr(f"(row % {strips} * {strips} + column % {strips}) * {width**2}")
    partials_df = _matrix_blocks_to_df(left.transpose().multiply(right))
    totals = _sum_arrays(partials_df, offset)
    partials_df.rdd.cleanShuffleDependencies(blocking=True)
    grid = totals.reshape(strips, strips, width, width)
    padded_scatter = np.block([[submatrix.T for submatrix in row] for row in grid])
    return padded_scatter[: len(blocks.centre), : len(blocks.centre)]


def _project_blocks(blocks: VectorBlocks, model: WhiteningModel) -> DataFrame:
    """Multiply the blocks by a block-diagonal matrix that repeats the whitening matrix per lane."""
    strips = blocks.strips
    width = blocks.width
    lanes = blocks.lanes
    num_components = len(model.variances)
    weights = _pad_to_shape(
        model.axes / np.sqrt(model.variances), strips * width, num_components
    )

    def generate_weight_blocks(lane: int) -> Iterator[tuple]:
        for strip, submatrix in enumerate(np.vsplit(weights, strips)):
            yield (lane * strips + strip, lane), DenseMatrix(
                *submatrix.shape, submatrix.ravel(order="F")
            )

    lanes_rdd = blocks.table.sparkSession.sparkContext.parallelize(range(lanes), lanes)
    shape = width, num_components, lanes * len(weights), lanes * num_components
    input_matrix = _to_block_matrix(
        blocks, row=f"block div {lanes}", lane=f"block % {lanes}", per_row=lanes
    )
    product = input_matrix.multiply(
        BlockMatrix(lanes_rdd.flatMap(generate_weight_blocks), *shape)
    )
    return _matrix_blocks_to_df(product).selectExpr(
        f"row * {lanes} + column AS block", "values"
    )


def _to_block_matrix(
    blocks: VectorBlocks, row: str, lane: str, per_row: int = 1
) -> BlockMatrix:
    """Build a BlockMatrix, positioning each block by the ``row`` and ``lane`` SQL expressions."""
    blocks_df, lanes = blocks.table, blocks.lanes
    index_expr = (
        f"struct({row} AS row, ({lane}) * {blocks.strips} + pos AS column) AS place"
    )
    cells_df = blocks_df.select("block", F.posexplode("strips")).selectExpr(
        index_expr, "col"
    )
    # A multiplication gets one task per input partition, so add empty ones to keep tasks small.
    if (missing_partitions := lanes**2 - cells_df.rdd.getNumPartitions()) > 0:
        cells_df = union_by_name(
            [
                cells_df,
                blocks_df.sparkSession.range(0, 1, 1, missing_partitions)
                .where("id < 0")
                .select(),
            ]
        )
    block_shape = blocks.height, blocks.width
    matrix_shape = (
        math.ceil(blocks.blocks / per_row) * blocks.height,
        lanes * blocks.strips * blocks.width,
    )
    # Pass the DataFrame directly to MLlib, because its Python constructor would box every value.
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", cells_df, *block_shape, *matrix_shape),
        *block_shape,
    )


def _matrix_blocks_to_df(matrix: BlockMatrix) -> DataFrame:
    """Return a DataFrame with each block's ``row``, ``column`` and column-major ``values``."""
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    )
    return blocks_df.select("_1.*", F.unwrap_udt("_2")["values"]).toDF(
        "row", "column", "values"
    )


def _sum_arrays(df: DataFrame, first: Column | int = 0) -> np.ndarray:
    """Sum the ``values`` arrays element-wise, with each array starting at offset ``first``."""
    exploded_df = df.select(F.lit(first).alias("first"), F.posexplode("values"))
    totals_df = exploded_df.groupBy(F.expr("first + pos AS entry")).agg(
        F.sum("col").alias("total")
    )
    return totals_df.toArrow().sort_by("entry")["total"].to_numpy()


def _rebatch(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``length`` rows. Only the last batch may be shorter."""
    buffer, remaining = [], length
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            remaining = length
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < length:
        yield pa.concat_batches(buffer)


def _to_numpy(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _to_arrow_matrices(values: np.ndarray, strips: int) -> pa.Array:
    """Encode the column strips as one Arrow list of dense matrices in Spark's MatrixUDT layout."""
    num_rows = len(values)
    num_cols = values.shape[1] // strips
    metadata = {
        "type": 1,
        "numRows": num_rows,
        "numCols": num_cols,
        "isTransposed": False,
    }
    matrices = [
        metadata | {"values": strip.ravel(order="F")}
        for strip in np.hsplit(values, strips)
    ]
    return pa.array([matrices], to_arrow_type(_MATRIX_ARRAY_TYPE))


def _pad_to_shape(values: np.ndarray, rows: int, columns: int) -> np.ndarray:
    return np.pad(values, [(0, rows - values.shape[0]), (0, columns - values.shape[1])])
