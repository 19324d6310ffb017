import pytest
from pyspark.sql.functions import col

from tabflow.operators import groups
from tabflow.operators.lookup import lookup_join
from tabflow.workspace import create_local_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark):
    keys = ["a", "a", "a", "b", "c", "c", None]
    amounts = [30.0, 20.0, None, None, 6.0, 8.0, 1.0]
    return create_local_dataframe(
        spark, zip(range(7), keys, amounts), "id int, key string, amount double"
    )


def test_member_share_divides_amount_by_non_null_count(table):
    shares_df = groups.with_member_share(table, "key", "amount", "holders", "share")
    expected = [(2, 15), (2, 10), (2, None), (0, None), (2, 3), (2, 4), (None, None)]
    assert [row[3:] for row in collect_sorted_rows(shares_df)] == expected


def test_rare_groups_get_sentinel_code_without_renumbering_others(table):
    encoded_df = groups.with_group_code(
        groups.aggregate_event_flags(table, "key", {"dear": col("amount") > 25}),
        "key",
        "code",
        2,
    )
    assert collect_sorted_rows(encoded_df) == [
        ("a", 3, 1, 0),
        ("b", 1, 0, -1),
        ("c", 2, 0, 2),
    ]


def test_leave_one_out_flag_excludes_current_row(table):
    sources_df = groups.event_sources(
        table, "key", {"odd": col("amount").isin(30, 6, 8, 1)}, col("id")
    )
    flags_df = lookup_join(table, sources_df, "key").select(
        "id", groups.occurs_in_other_unit(col("odd"), col("id"))
    )
    assert [flag for _, flag in collect_sorted_rows(flags_df)] == [0, 1, 1, 0, 1, 1, 0]
