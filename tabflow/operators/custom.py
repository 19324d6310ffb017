"""Apply user-defined Python functions to values, rows and groups.

Data is transferred to Python in Arrow batches, with nulls passed as ``None``. Prefer built-in column expressions
where possible, as these operators are slower.
"""

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructType

from tabflow.operators.lookup import lookup_join
from tabflow.segments import bounds_from_counts

STATES_PER_TASK = 100_000
BATCH_ROWS = 10_000
MAX_DISTINCT_VALUES = 1_000_000


def apply_to_values(
    column: Column | str, func: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply ``func(value)`` to every value in a column, including nulls."""
    return _map_batches(func, result_type)(column)


def apply_to_rows(
    columns: Sequence[str],
    func: Callable[..., Any],
    result_type: DataType | str,
    args: Sequence[Any] = (),
) -> Column:
    """Apply ``func(row, *args)`` to every row, where ``row`` is a dictionary of the given columns."""
    return _map_batches(lambda row: func(row, *args), result_type)(struct(*columns))


@dataclass(frozen=True)
class Reduction:
    """A three-step aggregation that avoids loading an entire group into one task's memory.

    ``summarize`` converts a batch of a group's values into a partial state, which can be any small picklable object.
    ``merge`` combines two states in any order, and ``finish`` converts the final state into the result.
    """

    summarize: Callable[[list], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]

    @classmethod
    def of_counts(
        cls, func: Callable[[Counter], Any], max_distinct: int = MAX_DISTINCT_VALUES
    ) -> "Reduction":
        """Build a reduction that needs all values at once, such as a median. ``func`` receives the value counts.

        State size depends on a group's cardinality, not its row count. A group with more than ``max_distinct``
        distinct values fails the job with a clear error before the task can run out of memory.
        """

        def check_cardinality(counts: Counter) -> Counter:
            if len(counts) > max_distinct:
                raise ValueError(
                    f"A group has over {max_distinct} distinct values; reduce it with a smaller state"
                )
            return counts

        def merge(acc: Counter, other: Counter) -> Counter:
            acc.update(other)
            return check_cardinality(acc)

        return cls(lambda values: check_cardinality(Counter(values)), merge, func)


def reduce_groups(
    df: DataFrame,
    key: str,
    column: str,
    reduction: Reduction,
    result_type: DataType | str,
    output: str,
) -> DataFrame:
    """Return one aggregated row per non-null key. Rows are pre-aggregated map-side, so only states are shuffled."""
    key_type = df.schema[key].dataType
    state_schema = StructType().add(key, key_type).add("_state", BinaryType())
    result_schema = (
        StructType().add(key, key_type).add(output, _parse_data_type(result_type))
    )
    state_arrow_schema = to_arrow_schema(state_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            (group, pickle.dumps(state))
            for group, state in _partial_states(batches, reduction)
        )
        return _to_batches(pairs, state_arrow_schema)

    def finalize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = groupby(
            (pair for batch in batches for pair in _iter_pairs(batch)), itemgetter(0)
        )
        merged = (
            (group, reduce(reduction.merge, (pickle.loads(state) for _, state in run)))
            for group, run in runs
        )
        return _to_batches(
            ((group, reduction.finish(state)) for group, state in merged),
            result_arrow_schema,
        )

    values = df.select(key, col(column).alias("_value")).dropna(subset=[key])
    return (
        values.mapInArrow(pre_aggregate, state_schema)
        .repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(finalize, result_schema)
    )


def with_group_reduction(
    df: DataFrame,
    key: str,
    column: str,
    reduction: Reduction,
    result_type: DataType | str,
    output: str,
) -> DataFrame:
    """Join the result of ``reduce_groups`` back onto every row of its group."""
    return lookup_join(
        df, reduce_groups(df, key, column, reduction, result_type, output), key
    )


def _parse_data_type(declared: DataType | str) -> DataType:
    return DataType.fromDDL(declared) if isinstance(declared, str) else declared


def _map_batches(
    func: Callable[[Any], Any], result_type: DataType | str
) -> Callable[..., Column]:
    data_type = _parse_data_type(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [func(value) for value in _to_python_values(values)], arrow_type
        )

    return arrow_udf(apply, data_type)


def _partial_states(
    batches: Iterable[pa.RecordBatch], reduction: Reduction
) -> Iterator[tuple[Any, Any]]:
    """Yield a partition's (key, partial state) pairs, flushing when the state or row count reaches its limit."""
    states, rows_since_flush = {}, 0
    for batch in batches:
        keys = batch[0].dictionary_encode()
        codes = keys.indices.to_numpy()
        values = _to_python_values(batch[1].take(np.argsort(codes, kind="stable")))
        group_bounds = pairwise(bounds_from_counts(np.bincount(codes)).tolist())
        for group, (start, end) in zip(
            _to_python_values(keys.dictionary), group_bounds
        ):
            state = reduction.summarize(values[start:end])
            states[group] = (
                reduction.merge(states[group], state) if group in states else state
            )
        rows_since_flush += len(values)
        if len(states) >= STATES_PER_TASK or rows_since_flush >= MAX_DISTINCT_VALUES:
            yield from states.items()
            states, rows_since_flush = {}, 0
    yield from states.items()


def _to_python_values(values: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, but several times faster for numbers, strings and structs of them."""
    if pa.types.is_struct(values.type) and not values.null_count:
        names = [field.name for field in values.type]
        return [
            dict(zip(names, row))
            for row in zip(*map(_to_python_values, values.flatten()))
        ]
    if (
        pa.types.is_integer(values.type)
        or pa.types.is_floating(values.type)
        or pa.types.is_string(values.type)
    ):
        objects = np.full(len(values), None)
        objects[np.asarray(values.is_valid())] = np.asarray(values.drop_null())
        return objects.tolist()
    return values.to_pylist()


def _iter_pairs(batch: pa.RecordBatch) -> Iterator[tuple[Any, Any]]:
    return zip(*map(_to_python_values, batch.columns))


def _to_batches(
    pairs: Iterator[tuple[Any, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(pairs, BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
            schema,
        )
