"""DuckDB reference queries used by the tests to verify ``preparation``."""

from tabflow.plans.row_features_sql import COMBINED_SQL

POSITION_SQL = "row_number() OVER (ORDER BY split = 'test', passenger_id)"


def ordinal_encode_sql(column: str, order_by: str) -> str:
    """Return SQL for the zero-based dense rank by ``order_by`` of rows with a non-null ``column``; nulls map to -1."""
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {column} IS NULL, {order_by}) - 1 END"


def first_seen_sql(source_sql: str, *columns: str) -> str:
    """Return a query that adds ``<column>_seen``, the row position of each value's first occurrence."""
    first_seen_exprs = ", ".join(
        f"min(place) OVER (PARTITION BY {column}) AS {column}_seen"
        for column in columns
    )
    return f"SELECT *, {first_seen_exprs} FROM (SELECT *, {POSITION_SQL} AS place FROM ({source_sql}))"


def standard_score_sql(expr: str) -> str:
    """Return SQL for the z-score of ``expr`` using training set statistics; nulls and zero variance yield 0."""
    train_window = "FILTER (WHERE split = 'train') OVER ()"
    return f"coalesce(({expr} - avg({expr}) {train_window}) / nullif(stddev_pop({expr}) {train_window}, 0), 0)"


IMPUTE_CONSTANTS_SQL = f"""
SELECT split, passenger_id, coalesce(p.fare, 8.05) AS fare, coalesce(p.cabin, 'U0') AS cabin,
       (p.fare IS NULL)::INT + (p.cabin IS NULL)::INT AS filled_values
FROM ({COMBINED_SQL}) p
"""

IMPUTE_PORT_MODE_SQL = f"""
WITH passengers AS ({COMBINED_SQL}),
commonest AS (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT split, passenger_id, coalesce(p.embarked, (SELECT * FROM commonest)) AS embarked,
       p.embarked IS NULL AS was_missing
FROM passengers p
"""

IMPUTE_FARE_CLASS_MEAN_SQL = f"""
SELECT split, passenger_id, coalesce(p.fare, avg(p.fare) OVER (PARTITION BY pclass)) AS fare,
       p.fare IS NULL AS was_missing
FROM ({COMBINED_SQL}) p
"""

FARE_SHARES_SQL = f"""
SELECT *, count(paid) OVER (PARTITION BY ticket) AS holders, paid / holders AS fare_share
FROM (SELECT *, coalesce(fare, avg(fare) OVER (PARTITION BY pclass)) AS paid FROM ({COMBINED_SQL}))
"""

FARE_PER_PERSON_SQL = (
    f"SELECT split, passenger_id, holders, fare_share FROM ({FARE_SHARES_SQL})"
)

CLASS_FARE_BANDS_SQL = f"""
SELECT split, passenger_id, fare_share, class_mean,
       'Pclass' || pclass || CASE is_high WHEN true THEN '_High' WHEN false THEN '_Low' END AS class_band,
       2 * pclass - 1 - is_high::INT AS band_code
FROM (
    SELECT *, avg(fare_share) OVER (PARTITION BY pclass) AS class_mean,
           CASE WHEN pclass BETWEEN 1 AND 3 THEN fare_share - class_mean > 1e-9 END AS is_high
    FROM ({FARE_SHARES_SQL})
)
"""

FARE_QUANTILE_BINS_SQL = f"""
WITH shares AS ({FARE_SHARES_SQL}),
edged AS (SELECT *, (SELECT quantile_cont(fare_share, [0, 0.2, 0.4, 0.6, 0.8, 1]) FROM shares) AS edges FROM shares)
SELECT split, passenger_id, fare_share,
       (fare_share - edges[2] > 1e-9)::INT + (fare_share - edges[3] > 1e-9)::INT
           + (fare_share - edges[4] > 1e-9)::INT + (fare_share - edges[5] > 1e-9)::INT AS fare_bin,
       edges[fare_bin + 1] AS bin_low, edges[fare_bin + 2] AS bin_high
FROM edged
"""

ENCODE_FIRST_SEEN_SQL = f"""
SELECT split, passenger_id,
       {ordinal_encode_sql("embarked", "embarked_seen")} AS embarked_code,
       {ordinal_encode_sql("sex", "sex_seen")} AS sex_code,
       {ordinal_encode_sql("cabin", "cabin_seen")} AS cabin_code,
       {ordinal_encode_sql("ticket", "ticket_seen")} AS ticket_code
FROM ({first_seen_sql(COMBINED_SQL, "embarked", "sex", "cabin", "ticket")})
"""

ENCODE_SORTED_SQL = f"""
SELECT split, passenger_id,
       {ordinal_encode_sql("embarked", "embarked")} AS embarked_code,
       {ordinal_encode_sql("cabin", "cabin")} AS cabin_code,
       {ordinal_encode_sql("ticket", "ticket")} AS ticket_code
FROM ({COMBINED_SQL})
"""


def _indicator_list_sql(column: str) -> str:
    levels_sql = f"SELECT DISTINCT {column} AS level FROM train_passengers WHERE {column} IS NOT NULL"
    return f"(SELECT coalesce(list((level IS NOT DISTINCT FROM p.{column})::INT ORDER BY level), []) FROM ({levels_sql}))"


ONE_HOT_FITTED_SQL = f"""
SELECT split, passenger_id,
       {_indicator_list_sql("embarked")} AS embarked_hot,
       {_indicator_list_sql("pclass")} AS pclass_hot,
       {_indicator_list_sql("sex")} AS sex_hot
FROM ({COMBINED_SQL}) p
"""

STANDARD_SCALE_SQL = f"""
SELECT split, passenger_id,
       CASE WHEN age IS NOT NULL THEN {standard_score_sql("age")} END AS age_scaled,
       CASE WHEN fare IS NOT NULL THEN {standard_score_sql("fare")} END AS fare_scaled,
       {standard_score_sql("length(full_name)")} AS name_length_scaled
FROM ({COMBINED_SQL})
"""
