"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned into shards of bounded size, each with its own tree. Every block of
queries searches every tree, and only the top k results of each search are shuffled and merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from domicile.llm.frames import ship_package
from domicile.llm.mtree import MTree, BestFirstSearch
from domicile.operators.lineage import materialize

# Number of queries that traverse a tree together.
QUERY_BATCH_SIZE = 512
# The inner product of two vectors with norms below this limit cannot overflow a long.
MAX_VECTOR_NORM = 3e9


def quantize_vector(column: str, scale: float = 256) -> Column:
    """Quantize each vector component x to floor(`scale` * x).

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large
    that its scores could overflow a long.
    """
    scaled = transform(column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < MAX_VECTOR_NORM**2, transform(scaled, lambda x: floor(x))
    )


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Build a (`shard`, `tree`) index of (`vec_id`, `vector`) rows quantized by `quantize_vector`.

    Rows with a null id or vector are skipped, and other columns are ignored. Duplicate rows are
    all indexed. The result can be written as Parquet and searched later.
    """
    ship_package(vectors.sparkSession)
    valid_df = _select_valid_vectors(vectors)
    num_shards = math.ceil(vectors.count() / shard_rows) or 1

    def build_tree(key: tuple, group: pa.Table) -> pa.Table:
        tree = MTree.build(group["vec_id"].to_numpy(), _to_matrix(group["vector"]))
        return pa.table({"shard": [key[0].as_py()], "tree": [tree.to_bytes()]})

    shard_id = pmod(xxhash64("vec_id", "vector", spark_partition_id()), lit(num_shards))
    shards = valid_df.withColumn("shard", shard_id).groupBy("shard")
    return materialize(
        shards.applyInArrow(build_tree, "shard long, tree binary"), "vector-index"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` top inner products per query as (`query_id`, `rank`, `vec_id`, `score`).

    `queries` has the same schema as the input to `build_index`. Rows with the query's own id are
    excluded. Ranks start at 1, and ties are broken by ascending `vec_id`. Vectors of different
    lengths are zero-padded. Query rows are deduplicated; different vectors with the same id are
    ranked separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.sparkSession
    ship_package(spark)
    queries = (
        _select_valid_vectors(queries)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_cell(trees: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((4, 0), np.int64)]
        for tree in map(MTree.from_bytes, trees["tree"].to_pylist()):
            for batch in block.combine_chunks().to_batches(QUERY_BATCH_SIZE):
                ids = batch["vec_id"].to_numpy()
                variants = batch["variant"].to_numpy()
                top_k = BestFirstSearch(
                    tree, ids, _to_matrix(batch["vector"], tree.vectors.shape[1]), k
                )
                query_idx, rank = np.nonzero(top_k.best >= 0)
                hits = (
                    tree.ids[top_k.best[query_idx, rank]],
                    top_k.scores[query_idx, rank],
                )
                results.append(np.stack([ids[query_idx], variants[query_idx], *hits]))
        return pa.table(
            [*np.hstack(results)], ["query_id", "variant", "vec_id", "score"]
        )

    def replicate_to_cells(df: DataFrame, first_cell: Column, count: int, step: int):
        cells = sequence(first_cell, first_cell + (count - 1) * step, lit(step))
        # Each (shard, query block) cell is CPU-heavy for its size, so prevent partition coalescing.
        num_partitions = min(
            num_shards * num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return (
            df.withColumn("cell", explode(cells))
            .repartition(num_partitions, "cell")
            .groupBy("cell")
        )

    block_id = pmod(xxhash64("vec_id", "variant"), lit(num_blocks))
    cells = replicate_to_cells(index, col("shard"), num_blocks, num_shards).cogroup(
        replicate_to_cells(queries, block_id * num_shards, num_shards, 1)
    )
    hits = cells.applyInArrow(
        search_cell, "query_id long, variant long, vec_id long, score long"
    )
    window = Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows in the smallest dtype, zero-padded or truncated to `width`."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    dtype = np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1)
    matrix = np.zeros((len(sizes), sizes.max(initial=width or 0)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]
