"""Bin-pack documents into training sequences, splitting only documents that exceed the sequence length.

A global packing plan, which aims to minimize the number of sequences, is computed from the histogram of piece lengths.
Each piece is then ranked across all partitions among pieces of the same length, and its rank determines its sequence.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tabflow.llm.corpus import materialize, temp_column_name
from tabflow.llm.packing_plan import Slot, plan_packing
from tabflow.llm.tokens import Encoder
from tabflow.operators.ordering import add_row_numbers
from tabflow.workspace import collect_at_most, create_local_dataframe

SEQUENCE_TOKENS = 4096
LARGE_PIECE_FRACTION = 1 / 3
LENGTH_GROUPS = 256


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and split documents with ``Encoder.pieces``, then assign each piece a ``sequence_id`` and ``offset``.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces one piece containing
    only the end token, and long text is split into as many pieces as needed. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    return pack_pieces(encoder.pieces(docs, capacity), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    large_fraction: float = LARGE_PIECE_FRACTION,
    num_groups: int = LENGTH_GROUPS,
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces longer than ``large_fraction`` of the capacity are rounded up into ``num_groups`` length groups and packed
    optimally; see ``packing_plan``. Pieces of equal length are assigned in ``doc_id``, ``piece`` order.
    """
    row_id_col = temp_column_name()
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    length_counts = collect_at_most(
        pieces.groupBy("length").count(), capacity, "distinct piece lengths"
    )
    slots = plan_packing(
        dict(zip(*length_counts.to_pydict().values())),
        capacity,
        large_fraction,
        num_groups,
    )
    # Safe to broadcast: the capacity bounds the number of slots, regardless of the number of pieces.
    slots = broadcast(
        create_local_dataframe(
            pieces.sparkSession,
            slots,
            ", ".join(f"{name} long" for name in Slot._fields),
        )
    )

    # Sort only the ranking columns, then join the resulting positions back to the token ids.
    sort_cols = ["doc_id", "piece", row_id_col]
    ranked = add_row_numbers(
        pieces.select("length", *sort_cols), sort_cols, "rank", within=["length"]
    )
    candidate_slots = ranked.join(slots, "length").withColumn(
        "place", col("rank") - col("first_rank")
    )
    positions = candidate_slots.filter(
        "place >= 0 AND place < per_sequence * sequences"
    ).selectExpr(
        row_id_col,
        "first_sequence + place DIV per_sequence AS sequence_id",
        "offset + place % per_sequence * length AS offset",
    )
    return pieces.join(positions, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    aggregations = [
        flatten(pieces.ids).alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces["length"].alias("lengths"),
    ]
    return packed_pieces.groupBy("sequence_id").agg(*aggregations)
