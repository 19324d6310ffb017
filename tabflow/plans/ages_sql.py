"""DuckDB reference query used by the tests to verify ``ages.age_estimate_errors``."""

from tabflow.plans.row_features_sql import TITLE_FEATURES_SQL
from tabflow.plans.splits_sql import KFOLD_ASSIGN_SQL

_OTHER_FOLDS_SQL = "ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"

AGE_ESTIMATE_ERRORS_SQL = f"""
WITH estimates AS (
    SELECT fold, age,
           avg(age) OVER ({_OTHER_FOLDS_SQL}) AS overall,
           coalesce(avg(age) OVER (PARTITION BY pclass {_OTHER_FOLDS_SQL}), overall) AS class,
           coalesce(CASE WHEN title_group IS NOT NULL
                         THEN avg(age) OVER (PARTITION BY title_group {_OTHER_FOLDS_SQL}) END, overall) AS title
    FROM train_passengers
    JOIN ({KFOLD_ASSIGN_SQL}) USING (passenger_id)
    JOIN ({TITLE_FEATURES_SQL}) USING (passenger_id)
    WHERE split = 'train' AND age IS NOT NULL
)
SELECT estimator, fold, count(*) AS scored_rows, -avg(pow(estimate - age, 2)) AS neg_mse
FROM estimates UNPIVOT (estimate FOR estimator IN (overall, class, title))
GROUP BY estimator, fold
"""
