"""DuckDB reference queries used by the tests to verify ``groups``."""

from tabflow.plans.row_features_sql import COMBINED_SQL
from tabflow.plans.splits_sql import KFOLD_ASSIGN_SQL

EVENTS_SQL = f"""
SELECT *, lower(split_part(full_name, ',', 1)) AS surname,
       split = 'train' AND coalesce(age >= 18, true) AND (parch > 0 OR sibsp > 0) AS adult_with_family,
       (adult_with_family AND survived = 0 AND sex = 'female')::INT AS perishing_women,
       (adult_with_family AND survived = 1 AND sex <> 'female')::INT AS surviving_men
FROM ({COMBINED_SQL})
"""


def _groups_sql(key: str) -> str:
    return f"""
    SELECT {key}, count(*) AS members,
           CASE WHEN members = 1 THEN 0 WHEN members <= 4 THEN 1 WHEN members <= 20 THEN 2 END AS size_band,
           CASE WHEN members < 3 THEN -1 ELSE row_number() OVER (ORDER BY {key}) - 1 END AS {key}_code,
           max(perishing_women) AS perishing_women, max(surviving_men) AS surviving_men
    FROM ({EVENTS_SQL})
    GROUP BY {key}
    """


def _leave_out_flags_sql(holdout_key: str) -> str:
    """Build SQL for the four outcome flags, each 1 if the group has that event outside the row's ``holdout_key``."""
    return ", ".join(
        f"(sum({event}) OVER (PARTITION BY {key}) > sum({event}) OVER (PARTITION BY {key}, {holdout_key}))::INT"
        f" AS {key}_{event}"
        for key in ("ticket", "surname")
        for event in ("perishing_women", "surviving_men")
    )


TICKET_GROUPS_SQL = _groups_sql("ticket")

SURNAME_GROUPS_SQL = _groups_sql("surname")

GROUP_FLAGS_LEAVE_ONE_OUT_SQL = f"""
SELECT split, passenger_id, {_leave_out_flags_sql("split, passenger_id")} FROM ({EVENTS_SQL})
"""

GROUP_FLAGS_OUT_OF_FOLD_SQL = f"""
SELECT passenger_id, fold, {_leave_out_flags_sql("fold")}
FROM ({EVENTS_SQL}) JOIN ({KFOLD_ASSIGN_SQL}) USING (passenger_id)
WHERE split = 'train'
"""
