"""Sum the predictions of fitted trees for each row.

A small ensemble is broadcast. A larger one stays in a DataFrame, and slices of rows are cross joined with packs
(batches) of trees. If that would duplicate too much work, feature vectors are first deduplicated across the whole
table. Those vectors are routed to individual branches only when a single tree is too large for one task.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from threading import Semaphore

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tabflow.models.passes import as_matrix, coalesce_batches, num_tasks_for_groups
from tabflow.models.trees.ranked import Ranked
from tabflow.models.trees.rules import LEAF, NODE_BYTES, Tree
from tabflow.operators.lookup import get_broadcast_threshold, lookup_join
from tabflow.stages import Stage
from tabflow.workspace import collect_at_most, materialize

ROWS_PER_SLICE = 200_000
BYTES_PER_SLICE = 32 * 2**20
# Approximate size of one pack of whole trees, and of all the packs held by one task.
BYTES_PER_PACK = 4 * 2**20
TREE_BYTES_PER_TASK = 32 * 2**20
# Above this node count, reading a tree costs about as much as scoring a slice of rows with it.
SMALL_TREE_NODES = 100_000
# Above both this row count and this total of tree levels, rescoring a vector in each slice costs more than a join.
FEW_ROWS, FEW_LEVELS = 2_000_000, 5_000
# Maximum number of distinct vectors, and of feature values, that a task scores at once.
VECTORS_PER_TASK = 1_500_000
VALUES_PER_TASK = 16_000_000
MAX_MODELS = 100_000
# Trunks are always sent to every task. They have about two nodes per task-sized group of cells.
MAX_TRUNK_BYTES = 2**30

_VECTOR_COLUMN = "_vector"
_PART_COLUMNS = ("tree", "bundle", "nodes")
_IS_TRUNK_CONDITION = "bundle IS NULL"
# Limit concurrent broadcasts. A grid search scores dozens of models at once, which fit the heap only individually.
_TRANSFER_SEMAPHORE = Semaphore(2)


@dataclass(eq=False)
class Ensemble(Stage):
    """The ``parts`` of one model's trees, in the format described in ``growth``, with their size statistics."""

    parts: DataFrame
    trees: int
    depth: int
    node_count: int
    trunk_bytes: int

    @classmethod
    def by_model(cls, parts: DataFrame) -> dict[tuple[int, int], "Ensemble"]:
        """Return an ensemble for each (variant, fold) pair that has at least one tree."""
        is_trunk = expr(_IS_TRUNK_CONDITION)
        num_nodes = floor(octet_length("nodes") / NODE_BYTES)
        stats_df = parts.groupBy("variant", "fold").agg(
            count_distinct(when(~is_trunk, col("tree"))).alias("trees"),
            F.max("depth").alias("depth"),
            # Exclude trunk leaves, which are already counted as branch roots.
            F.sum(when(is_trunk, floor(num_nodes / 2)).otherwise(num_nodes)).alias(
                "node_count"
            ),
            F.sum(when(is_trunk, octet_length("nodes"))).alias("trunk_bytes"),
        )
        ensembles = {}
        for stats in collect_at_most(
            stats_df.filter("trees > 0"), MAX_MODELS, "models"
        ).to_pylist():
            variant = stats.pop("variant")
            fold = stats.pop("fold")
            ensembles[variant, fold] = cls(
                parts.filter(f"variant = {variant} AND fold = {fold}"), **stats
            )
        return ensembles

    def select(self, trees: range) -> "Ensemble":
        """Return an ensemble of only the trees with these indices. At least one tree must be selected."""
        # Trees that share a bundle also share its trunk, which is stored under the first tree's index.
        is_trunk = expr(_IS_TRUNK_CONDITION)
        tree = col("tree")
        first_trunk = (
            self.parts.filter(is_trunk & (tree <= trees[0])).agg(F.max(tree)).first()[0]
        )
        is_selected = tree.between(trees[0], trees[-1]) | (
            is_trunk & (tree == first_trunk)
        )
        (selected,) = self.by_model(self.parts.filter(is_selected)).values()
        return selected

    def portions(self) -> Iterator["Ensemble"]:
        """Split the trees, in order, into chunks within the broadcast limit. An oversized tree gets its own chunk."""
        limit = get_broadcast_threshold(self.parts.sparkSession)
        sizes = (
            self.parts.filter(f"NOT {_IS_TRUNK_CONDITION}")
            .groupBy("tree")
            .agg(F.sum(octet_length("nodes") + NODE_BYTES))
        )
        chunks, remaining_bytes = [], 0
        for tree, size in sorted(sizes.take(self.trees)):
            if size > remaining_bytes:
                chunks.append([])
                remaining_bytes = limit
            chunks[-1].append(tree)
            remaining_bytes -= size
        return (self.select(range(chunk[0], chunk[-1] + 1)) for chunk in chunks)

    def gains(self, features: int) -> list[float]:
        """Return each feature's weighted impurity decrease, summed as decimals so the result is order-independent."""
        gains_df = self.parts.select(posexplode("gains").alias("feature", "gain"))
        totals = dict(
            gains_df.groupBy("feature")
            .agg(F.sum(col("gain").cast("decimal(28, 4)")))
            .take(features)
        )
        return [float(totals.get(feature, 0)) for feature in range(features)]

    def with_sum(self, df: DataFrame, vector: Column, output: str) -> DataFrame:
        """Add an ``output`` column with the sum of all trees' predictions for each row's ``vector``."""
        size = self.node_count * NODE_BYTES
        # Broadcasts accumulate while many models are in use, so prefer joins. Streaming input can only use a broadcast.
        broadcast_parts = (
            self.broadcast() if size <= BYTES_PER_PACK or df.isStreaming else None
        )
        if broadcast_parts is None:
            trees_fit = size <= self.trees * TREE_BYTES_PER_TASK
            if trees_fit and self._suits_slices(df):
                return self._with_sum_by_slices(
                    df.withColumn(_VECTOR_COLUMN, vector).drop(output), output
                )
            # Use a string join key: the cast is lossless, and Spark sorts strings much faster than arrays of doubles.
            rows = materialize(
                df.withColumn(_VECTOR_COLUMN, vector.cast("string")).drop(output)
            )
            x = split(btrim(_VECTOR_COLUMN, lit("[]")), ",").cast("array<double>")
            vectors = rows.select(_VECTOR_COLUMN).distinct().withColumn("x", x)
            sums = (
                self._sums_at_trees(vectors)
                if trees_fit
                else self._sums_at_branches(vectors)
            )
            return lookup_join(
                rows, sums.drop("x").toDF(_VECTOR_COLUMN, output), _VECTOR_COLUMN
            ).drop(_VECTOR_COLUMN)

        def sum_predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in _buffer_batches(batches):
                vectors, inverse = Ranked.of(
                    as_matrix(pa.chunked_array(chunk))
                ).distinct()
                yield pa.array(sum(predict_per_tree(broadcast_parts, vectors))[inverse])

        return df.withColumn(output, arrow_udf(sum_predictions, "double")(vector))

    def broadcast(self) -> Broadcast | None:
        """Broadcast the whole ensemble for ``predict_per_tree``, or return None if it exceeds the broadcast limit."""
        spark = self.parts.sparkSession
        if self.node_count * NODE_BYTES > get_broadcast_threshold(spark):
            return None
        with _TRANSFER_SEMAPHORE:
            return spark.sparkContext.broadcast(
                self.parts.select(*_PART_COLUMNS).toArrow().to_pylist()
            )

    def _suits_slices(self, df: DataFrame) -> bool:
        if self.node_count > self.trees * SMALL_TREE_NODES:
            return False
        return self.trees * self.depth <= FEW_LEVELS or df.count() <= FEW_ROWS

    def _with_sum_by_slices(self, rows: DataFrame, output: str) -> DataFrame:
        """Materialize the rows once as slices and cross join them with tree packs, without copying either side."""

        def serialize_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in map(pa.Table.from_batches, _buffer_batches(batches)):
                vectors, inverse = Ranked.of(
                    as_matrix(chunk[_VECTOR_COLUMN])
                ).distinct()
                table = chunk.drop_columns(_VECTOR_COLUMN).append_column(
                    _VECTOR_COLUMN, [inverse]
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    table.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as writer:
                    writer.write_table(table)
                yield pa.record_batch(
                    {
                        "vectors": [vectors.to_bytes()],
                        "rows": [sink.getvalue().to_pybytes()],
                    }
                )

        def sum_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = (
                batch.slice(row, 1).to_pylist()[0]
                for batch in batches
                for row in range(len(batch))
            )
            for (slice_id, vector_bytes), group in groupby(
                pairs, lambda pair: (pair["slice"], pair["vectors"])
            ):
                vectors = Ranked.from_bytes(vector_bytes)
                sums = sum(
                    vectors.through(tree)
                    for pair in group
                    for tree in _assemble_trees(pair["parts"])
                )
                yield pa.record_batch({"slice": [slice_id], "sums": [sums.tobytes()]})

        def attach_predictions(
            serialized: pa.Table, partial_sums: pa.Table
        ) -> pa.Table:
            table = pa.ipc.open_stream(serialized["rows"][0].as_py()).read_all()
            sums = sum(
                np.frombuffer(partial.as_py()) for partial in partial_sums["sums"]
            )
            return table.drop_columns(_VECTOR_COLUMN).append_column(
                output, [sums[table[_VECTOR_COLUMN].to_numpy()]]
            )

        spark = rows.sparkSession
        size = self.node_count * NODE_BYTES
        slices_df = rows.mapInArrow(serialize_slices, "vectors binary, rows binary")
        slices_df = materialize(
            slices_df.withColumn("slice", monotonically_increasing_id())
        )
        partition_ids_df = slices_df.select(spark_partition_id().alias("home"))
        num_slices, partitions = partition_ids_df.agg(
            F.count("*"), count_distinct("home")
        ).first()

        shards_for_cores = min(
            2 * spark.sparkContext.defaultParallelism / max(partitions, 1),
            size / BYTES_PER_PACK,
        )
        num_shards = math.ceil(max(size / TREE_BYTES_PER_TASK, shards_for_cores))
        packs_df = self._packs(
            num_shards * math.ceil(size / num_shards / BYTES_PER_PACK), num_shards
        )
        pairs_df = slices_df.drop("rows").crossJoin(
            packs_df.hint("shuffle_replicate_nl")
        )
        sides = slices_df.drop("vectors"), pairs_df.mapInArrow(
            sum_predictions, "slice long, sums binary"
        )
        serialized, partial_sums = (
            side.repartition(num_tasks_for_groups(spark, num_slices), "slice").groupBy(
                "slice"
            )
            for side in sides
        )
        schema = StructType(
            [*rows.drop(_VECTOR_COLUMN).schema, StructField(output, DoubleType())]
        )
        return serialized.cogroup(partial_sums).applyInArrow(attach_predictions, schema)

    def _packs(self, count: int, partitions: int) -> DataFrame:
        """Group the trees into ``count`` packs, each a single row holding all ``parts`` of its trees."""
        keyed_df = self.parts.select(
            (col("tree") % count).alias("pack"), struct(*_PART_COLUMNS).alias("part")
        )
        return (
            keyed_df.repartitionById(partitions, "pack")
            .groupBy("pack")
            .agg(collect_list("part").alias("parts"))
        )

    def _sums_at_trees(self, vectors: DataFrame) -> DataFrame:
        """Sum predictions per vector. Each task holds one large slice of vectors and scores it one tree at a time."""

        def serialize_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty := list(filter(len, batches)):
                sorted_vectors, inverse = Ranked.of(
                    as_matrix(pa.Table.from_batches(non_empty)["x"])
                ).distinct()
                payload = {
                    "vectors": [sorted_vectors.to_bytes()],
                    "places": [inverse.astype(np.int32).tobytes()],
                }
                yield pa.record_batch({"first": non_empty[0]["vector"][:1], **payload})

        def sum_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            )
            for first_id, group in groupby(
                pairs, lambda pair: pair["first"][0].as_py()
            ):
                first_pair = next(group)
                sorted_vectors = Ranked.from_bytes(first_pair["vectors"][0].as_py())
                inverse = np.frombuffer(first_pair["places"][0].as_py(), np.int32)
                packs = (
                    pair["parts"][0].as_py() for pair in chain([first_pair], group)
                )
                sums = sum(
                    sorted_vectors.through(tree)
                    for parts in packs
                    for tree in _assemble_trees(parts)
                )
                yield pa.record_batch(
                    {
                        "vector": first_id + np.arange(len(inverse)),
                        "value": sums[inverse],
                    }
                )

        vectors = materialize(vectors)
        num_vectors, num_values = vectors.agg(F.count("*"), F.sum(F.size("x"))).first()
        num_slices = math.ceil(
            max(1, num_vectors / VECTORS_PER_TASK, (num_values or 0) / VALUES_PER_TASK)
        )
        # Vector IDs are consecutive within each partition.
        indexed_df = vectors.repartition(num_slices, _VECTOR_COLUMN).withColumn(
            "vector", monotonically_increasing_id()
        )
        indexed_df = materialize(indexed_df)
        slices_df = materialize(
            indexed_df.mapInArrow(
                serialize_vectors, "first long, vectors binary, places binary"
            )
        )
        packs_df = self._in_shares(
            math.ceil(
                2 * vectors.sparkSession.sparkContext.defaultParallelism / num_slices
            )
        )
        # Spark keeps the right side of this join in memory and streams the left.
        sums_df = packs_df.crossJoin(slices_df.hint("shuffle_replicate_nl")).mapInArrow(
            sum_predictions, "vector long, value double"
        )
        return indexed_df.join(sums_df.groupBy("vector").sum("value"), "vector").drop(
            "vector"
        )

    def _in_shares(self, num_shards: int) -> DataFrame:
        """Return packs in at most ``num_shards`` partitions. A large tree stored as a single part is its own pack."""
        size = self.node_count * NODE_BYTES
        if (
            self.trunk_bytes <= self.trees * NODE_BYTES
            and self.node_count > self.trees * SMALL_TREE_NODES
        ):
            packs_df = self.parts.filter(f"NOT {_IS_TRUNK_CONDITION}").select(
                array(struct(*_PART_COLUMNS)).alias("parts")
            )
        else:
            num_packs = min(
                self.trees,
                num_shards * math.ceil(2 * size / num_shards / TREE_BYTES_PER_TASK),
            )
            packs_df = self._packs(num_packs, num_packs)
        return packs_df.coalesce(num_shards)

    def _sums_at_branches(self, vectors: DataFrame) -> DataFrame:
        """Route the vectors through the trunks in one pass, then cogroup each bundle with slices of its vectors."""
        if self.trunk_bytes > MAX_TRUNK_BYTES:
            raise ValueError(
                "The trunks are too large to broadcast; grow fewer trees or raise task_rows"
            )
        trunks = (
            self.parts.filter(_IS_TRUNK_CONDITION)
            .select("nodes")
            .toArrow()["nodes"]
            .to_pylist()
        )

        def route_to_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                x = as_matrix(batch["x"])
                for trunk in map(Tree.from_bytes, trunks):
                    yield batch.append_column(
                        "bundle", pa.array(trunk.values(x).astype(np.int64))
                    )

        def score_slice(vector_slice: pa.Table, branches: pa.Table) -> pa.Table:
            x = as_matrix(vector_slice["x"]) if len(vector_slice) else np.empty((0, 1))
            predictions = (
                Tree.from_bytes(nodes.as_py()).values(x) for nodes in branches["nodes"]
            )
            return pa.table(
                {
                    "vector": vector_slice["vector"],
                    "value": sum(predictions, np.zeros(len(x))),
                }
            )

        indexed_df = materialize(
            vectors.withColumn("vector", monotonically_increasing_id())
        )
        routed_df = indexed_df.select("x", "vector").mapInArrow(
            route_to_bundles, "x array<double>, vector long, bundle long"
        )
        slice_counts_df = materialize(
            routed_df.groupBy("bundle").agg(
                ceil(F.count("*") / ROWS_PER_SLICE).alias("slices")
            )
        )
        vector_side = lookup_join(
            routed_df, slice_counts_df, "bundle", 8 * self.trunk_bytes
        )
        vector_side = vector_side.withColumn(
            "slice", pmod(xxhash64("vector"), col("slices"))
        )
        branch_side = lookup_join(
            self.parts.select("bundle", "nodes"),
            slice_counts_df,
            "bundle",
            8 * self.trunk_bytes,
        )
        branch_side = branch_side.withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )

        # This stage is compute-heavy for its input size, so derive the task count from the number of groups.
        keys = ["bundle", "slice"]
        num_groups = slice_counts_df.agg(F.sum("slices")).first()[0] or 0
        num_tasks = num_tasks_for_groups(slice_counts_df.sparkSession, 2 * num_groups)
        vector_side, branch_side = (
            side.repartition(num_tasks, *keys).groupBy(*keys)
            for side in (vector_side, branch_side)
        )
        sums_df = vector_side.cogroup(branch_side).applyInArrow(
            score_slice, "vector long, value double"
        )
        return indexed_df.join(sums_df.groupBy("vector").sum("value"), "vector").drop(
            "vector"
        )


def predict_per_tree(
    broadcast_parts: Broadcast, x: np.ndarray | Ranked
) -> Iterator[np.ndarray]:
    """Yield the predictions for the rows of ``x`` from each tree of a broadcast ensemble, in tree order."""
    return map(
        (x if isinstance(x, Ranked) else Ranked.of(x)).through,
        _assemble_trees(broadcast_parts.value),
    )


def _assemble_trees(parts: Iterable[dict]) -> Iterator[Tree]:
    """Reassemble trees from their trunk and branch parts, in tree order."""
    by_tree = defaultdict(dict)
    for part in parts:
        by_tree[part["tree"]][part["bundle"]] = Tree.from_bytes(part["nodes"])
    for _, by_bundle in sorted(by_tree.items()):
        trunk = by_bundle.pop(None, None)
        if len(by_bundle) > 1:
            yield trunk.grafted(
                [
                    by_bundle[int(bundle)]
                    for bundle in trunk.number[trunk.feature == LEAF]
                ]
            )
        else:
            yield from by_bundle.values()


def _buffer_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[list[Batch]]:
    """Coalesce batches into larger slices so that more rows can be deduplicated before scoring."""
    return coalesce_batches(batches, ROWS_PER_SLICE, BYTES_PER_SLICE)
