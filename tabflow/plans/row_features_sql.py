"""DuckDB reference queries used by the tests to verify ``row_features``."""

COMBINED_SQL = """
SELECT 'train' AS split, * FROM train_passengers
UNION ALL BY NAME
SELECT 'test' AS split, * FROM test_passengers
"""

NAME_FEATURES_SQL = rf"""
SELECT split, passenger_id,
       lower(split_part(full_name, ',', 1)) AS surname,
       regexp_extract_all(full_name, ', ([^.]*)\.', 1)[1] AS title,
       regexp_extract_all(full_name, ' ([A-Za-z]+)\.', 1)[1] AS title_word,
       length(full_name)::INT AS name_length
FROM ({COMBINED_SQL})
"""

TITLE_FEATURES_SQL = f"""
SELECT split, passenger_id,
       CASE WHEN title IN ('Capt', 'Col', 'Major', 'Dr', 'Rev') THEN 'Officer'
            WHEN title IN ('Don', 'Dona', 'Sir', 'Lady', 'the Countess') THEN 'Royal'
            WHEN title IN ('Mme', 'Ms', 'Mrs') THEN 'Mrs'
            WHEN title IN ('Mlle', 'Miss') THEN 'Miss'
            WHEN title = 'Mr' THEN 'Mr'
            WHEN title IN ('Master', 'Jonkheer') THEN 'Master' END AS title_group,
       CASE WHEN title_word = 'Mr' THEN 1
            WHEN title_word IN ('Miss', 'Mlle', 'Ms') THEN 2
            WHEN title_word IN ('Mrs', 'Mme') THEN 3
            WHEN title_word = 'Master' THEN 4
            WHEN title_word = 'Dr' THEN 5
            WHEN title_word = 'Rev' THEN 6
            WHEN title_word IN ('Capt', 'Col', 'Major') THEN 7
            WHEN title_word IN ('Don', 'Dona', 'Sir') THEN 9
            WHEN title_word IN ('Lady', 'Countess', 'Jonkheer') THEN 10 END AS title_code
FROM ({NAME_FEATURES_SQL})
"""

TICKET_FEATURES_SQL = rf"""
SELECT split, passenger_id,
       CASE WHEN regexp_full_match(tokens[1], '[0-9]+') THEN 'U0' ELSE tokens[1] END AS ticket_prefix,
       CASE WHEN len(tokens) = 1 AND regexp_full_match(tokens[1], '[+-]?[0-9]+(\.[0-9]+)?')
            THEN tokens[1]::DOUBLE ELSE 0 END AS ticket_number
FROM (SELECT *, regexp_extract_all(ticket, '[^ \t\n\v\f\r]+') AS tokens FROM ({COMBINED_SQL}))
"""

CABIN_FEATURES_SQL = f"""
SELECT split, passenger_id,
       coalesce(nullif(substring(cabin, 1, 1), ''), '0') AS deck,
       CASE WHEN last_digit IN ('0', '2', '4', '6', '8') THEN 2 WHEN last_digit <> '' THEN 1 ELSE 0 END AS cabin_parity,
       coalesce(cabin <> 'U0', false)::INT AS has_cabin,
       CASE WHEN cabin IS NULL THEN 'No' ELSE 'Yes' END AS cabin_known
FROM (SELECT *, right(regexp_extract(cabin, '[0-9]+'), 1) AS last_digit FROM ({COMBINED_SQL}))
"""

FAMILY_FEATURES_SQL = f"""
SELECT split, passenger_id, family_size,
       CASE WHEN family_size <= 1 THEN 'Single' WHEN family_size <= 4 THEN 'Small_Family'
            ELSE 'Large_Family' END AS family_label,
       CASE WHEN family_size <= 1 THEN 1 WHEN family_size <= 4 THEN 2 ELSE 0 END AS family_code,
       CASE WHEN family_size = 1 THEN 0 WHEN family_size BETWEEN 2 AND 4 THEN 1
            WHEN family_size BETWEEN 5 AND 20 THEN 2 END AS family_band
FROM (SELECT *, sibsp::BIGINT + parch + 1 AS family_size FROM ({COMBINED_SQL}))
"""

PERSON_TYPES_SQL = f"""
SELECT split, passenger_id,
       CASE WHEN age < 18 THEN 'child' WHEN sex = 'female' THEN 'female_adult' ELSE 'male_adult' END AS person_type,
       (person_type = 'child')::INT AS child,
       (person_type = 'female_adult')::INT AS female_adult,
       (person_type = 'male_adult')::INT AS male_adult,
       (parch > 0 OR sibsp > 0)::INT AS with_family
FROM ({COMBINED_SQL})
"""

FILTER_PASSENGERS_SQL = """
SELECT passenger_id, survived, sex, embarked AS port, trunc(age)::BIGINT AS whole_age
FROM train_passengers
WHERE (age < 18 OR sex = 'female') AND (parch > 0 OR sibsp > 0) AND embarked IS DISTINCT FROM 'S'
"""
