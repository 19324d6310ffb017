"""DuckDB reference queries used by the tests to verify ``profiling``."""

from collections.abc import Iterable

from tabflow.passengers.tables import LABELLED, UNLABELLED
from tabflow.plans.preparation_sql import CLASS_FARE_BANDS_SQL
from tabflow.plans.row_features_sql import (
    CABIN_FEATURES_SQL,
    COMBINED_SQL,
    FAMILY_FEATURES_SQL,
    PERSON_TYPES_SQL,
    TITLE_FEATURES_SQL,
)


def _union_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


SURVIVAL_BY_CLASS_BAND_SQL = f"""
SELECT class_band, count(*) AS passengers, sum(survived)::BIGINT AS survivors, avg(survived) AS survival_rate,
       avg(fare_share) AS mean_share
FROM ({CLASS_FARE_BANDS_SQL}) JOIN train_passengers USING (passenger_id)
WHERE split = 'train' AND class_band IS NOT NULL
GROUP BY class_band
"""

TABLE_PROFILE_SQL = _union_sql(
    f"""SELECT '{split}' AS split, '{field.name}' AS column_name, {position} AS column_no,
               '{field.data_type}' AS data_type, count(*) AS row_count, count({field.name}) AS non_null,
               avg(({field.name} IS NULL)::INT) AS null_share
        FROM {split}_passengers"""
    for split, schema in (("train", LABELLED), ("test", UNLABELLED))
    for position, field in enumerate(schema.fields, start=1)
)


def _summary_sql(condition: str, *columns: str) -> str:
    return _union_sql(
        f"""SELECT '{name}' AS column_name, count(x) AS non_null, avg(x) AS mean, stddev_samp(x) AS std,
                   min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
                   quantile_cont(x, 0.75) AS q75, max(x) AS max_value
            FROM (SELECT {name}::DOUBLE AS x FROM ({COMBINED_SQL}) WHERE {condition})"""
        for name in columns
    )


NUMERIC_SUMMARY_SQL = _summary_sql(
    "true", "survived", "pclass", "age", "sibsp", "parch", "fare"
)

MISSING_AGE_CONTRAST_SQL = _union_sql(
    f"SELECT '{name}' AS age, * FROM ({_summary_sql(condition, 'survived', 'pclass', 'sibsp', 'parch', 'fare')})"
    for name, condition in (("known", "age IS NOT NULL"), ("missing", "age IS NULL"))
)

SURVIVAL_BY_SEGMENT_SQL = """
SELECT sex, pclass, embarked, count(*) AS passengers, avg(survived) AS survival_rate, count(age) AS known_ages,
       avg(age) AS mean_age
FROM train_passengers WHERE embarked IS NOT NULL GROUP BY ALL
"""

SCATTER_POINTS_SQL = """
SELECT survived, 5 * floor(fare / 5) AS cell_start, count(*) AS frequency
FROM train_passengers WHERE fare IS NOT NULL GROUP BY ALL
"""

VALUE_COUNTS_SQL = _union_sql(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS item, count(*) AS frequency,
               row_number() OVER (ORDER BY count(*) DESC, {name}::VARCHAR) AS rank_no
        FROM train_passengers WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("survived", "pclass", "embarked", "ticket")
)

COLUMN_MODES_SQL = _union_sql(
    f"""SELECT '{name}' AS column_name, first({name} ORDER BY n DESC, {name})::VARCHAR AS mode_value,
               coalesce(max(n), 0) AS frequency
        FROM (SELECT {name}, count(*) AS n FROM ({COMBINED_SQL}) WHERE {name} IS NOT NULL GROUP BY 1)"""
    for name in ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")
)

SURVIVAL_RATES_SQL = f"""
WITH categories AS (
    SELECT survived, sex, pclass::VARCHAR AS pclass, embarked, title_group, family_label, person_type, deck
    FROM ({COMBINED_SQL})
    JOIN ({TITLE_FEATURES_SQL}) USING (split, passenger_id)
    JOIN ({FAMILY_FEATURES_SQL}) USING (split, passenger_id)
    JOIN ({PERSON_TYPES_SQL}) USING (split, passenger_id)
    JOIN ({CABIN_FEATURES_SQL}) USING (split, passenger_id)
    WHERE split = 'train'
)
SELECT feature, item, sum(survived)::BIGINT AS survivors, sum(1 - survived)::BIGINT AS deaths,
       avg(survived) AS survival_rate
FROM categories UNPIVOT (item FOR feature IN (sex, pclass, embarked, title_group, family_label, person_type, deck))
GROUP BY feature, item
"""

CLASS_MEANS_PER_ROW_SQL = f"""
SELECT split, passenger_id, pclass, avg(age) OVER same_class AS mean_age, avg(sibsp) OVER same_class AS mean_sibsp,
       avg(parch) OVER same_class AS mean_parch, avg(fare) OVER same_class AS mean_fare,
       count(age) OVER same_class AS known_ages
FROM ({COMBINED_SQL})
WINDOW same_class AS (PARTITION BY pclass)
"""

LARGEST_GROUPS_SQL = _union_sql(
    f"""SELECT '{kind}' AS group_kind, (row_number() OVER (ORDER BY count(*) DESC, {key}))::INT AS rank_no,
               {key} AS group_key, count(*) AS members, count(survived) AS labelled, avg(survived) AS survival_rate
        FROM ({COMBINED_SQL}) GROUP BY {key} QUALIFY rank_no <= 30"""
    for kind, key in (
        ("ticket", "ticket"),
        ("surname", "lower(split_part(full_name, ',', 1))"),
    )
)


def density_by_class_sql(column: str) -> str:
    """Return a query for the exact kernel density estimate of ``column`` per class among labelled passengers."""
    return f"""
    WITH known AS (SELECT pclass, {column} AS x, count(*) AS n FROM train_passengers WHERE x IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT pclass, stddev_samp({column}) * pow(count({column}), -0.2) AS h, min({column}) AS low,
               max({column}) - low AS r, unnest(range(1000))::INT AS point_no
        FROM train_passengers GROUP BY pclass HAVING max({column}) > min({column})
    )
    SELECT pclass, point_no, low - r / 2 + point_no * 2 * r / 999 AS {column},
           sum(n * exp(-pow((low - r / 2 + point_no * 2 * r / 999 - x) / h, 2) / 2))
               / (sum(n) * h * sqrt(2 * pi())) AS density
    FROM grid JOIN known USING (pclass)
    GROUP BY pclass, point_no, low, r, h
    """


AGE_DENSITY_BY_CLASS_SQL = f"""
SELECT * REPLACE (CASE WHEN density < 1e-30 THEN 0 ELSE density END AS density) FROM ({density_by_class_sql("age")})
"""

PASSENGER_PROFILE_REPORT_SQL = f"""
WITH densities AS ({AGE_DENSITY_BY_CLASS_SQL})
SELECT 'rows' AS section, 'all' AS item, '' AS detail, count(*)::DOUBLE AS figure FROM train_passengers
UNION ALL
SELECT 'non_null', column_name, '', non_null FROM ({TABLE_PROFILE_SQL}) WHERE split = 'train'
UNION ALL
SELECT 'counts', column_name, item, frequency FROM ({VALUE_COUNTS_SQL}) WHERE column_name <> 'ticket'
UNION ALL
SELECT 'sex_outcome', sex, survived::VARCHAR, count(*) FROM train_passengers GROUP BY ALL
UNION ALL
SELECT 'sex_rate', sex, '', avg(survived) FROM train_passengers GROUP BY sex
UNION ALL
SELECT 'age_outcome', survived::VARCHAR, floor(age)::BIGINT::VARCHAR, count(*)
FROM train_passengers WHERE age IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'age_grid', pclass::VARCHAR, point_no::VARCHAR, age FROM densities
UNION ALL
SELECT 'age_density', pclass::VARCHAR, point_no::VARCHAR, density FROM densities
"""
