"""DuckDB reference queries used by the tests to verify ``splits``."""

KFOLD_ASSIGN_SQL = """
SELECT passenger_id, (ntile(3) OVER (ORDER BY passenger_id) - 1)::INT AS fold FROM train_passengers
"""

STRATIFIED_KFOLD_ASSIGN_SQL = """
SELECT passenger_id, survived, (ntile(10) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS fold
FROM train_passengers
"""
