"""DuckDB reference queries used by the tests to verify ``custom_rules``."""

from tabflow.plans.row_features_sql import CABIN_FEATURES_SQL, COMBINED_SQL

CUSTOM_VALUE_RULE_SQL = f"""
SELECT split, passenger_id, cabin, cabin_parity::VARCHAR AS cabin_type
FROM ({COMBINED_SQL}) JOIN ({CABIN_FEATURES_SQL}) USING (split, passenger_id)
"""

CUSTOM_ROW_RULE_SQL = f"""
SELECT split, passenger_id,
       CASE WHEN fare IS NULL OR pclass NOT BETWEEN 1 AND 3 THEN NULL
            WHEN fare - avg(fare) OVER (PARTITION BY pclass) > 1e-9 THEN 'Pclass' || pclass || '_High'
            ELSE 'Pclass' || pclass || '_Low' END AS fare_category
FROM ({COMBINED_SQL})
"""

CUSTOM_GROUP_REDUCTION_SQL = f"""
SELECT split, passenger_id, ticket, avg(age) OVER (PARTITION BY ticket) AS group_age FROM ({COMBINED_SQL})
"""
