"""Maintain each passenger's latest record from the feed, along with incremental aggregates over those records.

A correction must retract the contribution of the passenger's previous record. Each micro-batch therefore looks up
its passengers' previous records in the stored table, which is sorted by ID, and writes only the delta.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabflow.functions.categories import flag
from tabflow.operators.relational import union_with_tag
from tabflow.passengers.feed import current_records
from tabflow.passengers.group_features import EVENTS, outcome_events
from tabflow.passengers.row_features import person_type
from tabflow.passengers.tables import ID, LABEL, LABELLED, SCHEMAS, VERSION_SCHEMA
from tabflow.sources.stored import KeyedTable
from tabflow.streaming.job import StreamJob
from tabflow.workspace import materialize


class CurrentPassengers(StreamJob):
    """Stores the latest record for each passenger. A late-arriving older version never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.current = KeyedTable(
            spark,
            f"{self.folder}/current",
            SCHEMAS["passenger_feed"],
            [ID],
            current_records,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.current.read().select(*LABELLED.names, "record_id")


class CurrentTotals(StreamJob):
    """Maintains counts of the current records matching each condition, grouped by ``keys``.

    Stored records keep only their ID and version columns, the keys and the columns used by the conditions (``need``).
    """

    keys: tuple[str, ...]
    need: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        record_schema = (
            f"{VERSION_SCHEMA}, {LABELLED.only(ID, *self.keys, *self.need).ddl}"
        )
        self.current = KeyedTable(
            spark, f"{self.folder}/current", record_schema, [ID], current_records
        )
        totals_schema = ", ".join(
            [
                LABELLED.only(*self.keys).ddl,
                *(f"{name} bigint" for name in self.conditions()),
            ]
        )
        self.totals = KeyedTable(
            spark, f"{self.folder}/totals", totals_schema, self.keys, self._add_up
        )

    @abstractmethod
    def conditions(self) -> dict[str, Column]:
        """Return the conditions to count, keyed by output column name."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = materialize(self.current.read_keys(batch_df))
        updated_df = current_records(
            previous_df.unionByName(batch_df.select(*previous_df.columns))
        )
        signed_df = union_with_tag({1: updated_df, -1: previous_df}, "sign")
        deltas = {
            name: col("sign") * flag(condition)
            for name, condition in self.conditions().items()
        }
        # Write the totals first: until they are committed, a replay must still be able to read the previous records.
        self.totals.upsert(signed_df.withColumns(deltas), batch_id)
        self.current.upsert(batch_df, batch_id)

    def _add_up(self, delta_df: DataFrame) -> DataFrame:
        count_columns = (name for name in delta_df.columns if name not in self.keys)
        return delta_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )


class SurvivalRates(CurrentTotals):
    """Maintains survival rates by sex and class for passengers whose current record is labelled."""

    keys = ("sex", "pclass")
    need = (LABEL,)

    def conditions(self) -> dict[str, Column]:
        return {"passengers": col(LABEL).isNotNull(), "survivors": col(LABEL) == 1}

    def read(self) -> DataFrame:
        rate = (col("survivors") / col("passengers")).alias("survival_rate")
        return (
            self.totals.read()
            .filter(col("passengers") > 0)
            .select(*self.keys, "passengers", "survivors", rate)
        )


class TicketGroups(CurrentTotals):
    """Maintains group size and outcome flags per ticket. Events are stored as counts so corrections can clear flags."""

    keys = ("ticket",)
    need = (LABEL, "sex", "age", "sibsp", "parch")

    def conditions(self) -> dict[str, Column]:
        return {"members": lit(True), **outcome_events(person_type())}

    def read(self) -> DataFrame:
        flags = (flag(col(event) > 0).alias(event) for event in EVENTS)
        return (
            self.totals.read()
            .filter(col("members") > 0)
            .select("ticket", "members", *flags)
        )
