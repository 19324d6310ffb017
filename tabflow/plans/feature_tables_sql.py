"""DuckDB reference queries used by the tests to verify ``feature_tables``."""

from tabflow.plans.groups_sql import SURNAME_GROUPS_SQL, TICKET_GROUPS_SQL
from tabflow.plans.preparation_sql import (
    CLASS_FARE_BANDS_SQL,
    FARE_QUANTILE_BINS_SQL,
    IMPUTE_PORT_MODE_SQL,
    ordinal_encode_sql,
    first_seen_sql,
    standard_score_sql,
)
from tabflow.plans.row_features_sql import (
    CABIN_FEATURES_SQL,
    COMBINED_SQL,
    FAMILY_FEATURES_SQL,
    NAME_FEATURES_SQL,
    PERSON_TYPES_SQL,
    TICKET_FEATURES_SQL,
    TITLE_FEATURES_SQL,
)

BASIC_FEATURE_TABLE_SQL = f"""
SELECT split, passenger_id, survived, sibsp, parch,
       (cabin IS NULL)::INT AS cabin_no, (cabin IS NOT NULL)::INT AS cabin_yes,
       (embarked IS NOT DISTINCT FROM 'C')::INT AS embarked_c,
       (embarked IS NOT DISTINCT FROM 'Q')::INT AS embarked_q,
       (embarked IS NOT DISTINCT FROM 'S')::INT AS embarked_s,
       (pclass = 1)::INT AS pclass_1, (pclass = 2)::INT AS pclass_2, (pclass = 3)::INT AS pclass_3,
       (sex = 'female')::INT AS sex_female, (sex = 'male')::INT AS sex_male,
       {standard_score_sql("age")} AS age_scaled,
       {standard_score_sql("coalesce(fare, 0)")} AS fare_scaled
FROM ({COMBINED_SQL})
"""

FEATURE_MATRIX_BY_PATTERN_SQL = f"""
SELECT split, passenger_id, survived AS label,
       [sibsp, parch, cabin_no, cabin_yes, embarked_c, embarked_q, embarked_s, pclass_1, pclass_2, pclass_3,
        sex_female, sex_male, age_scaled, fare_scaled]::DOUBLE[] AS features
FROM ({BASIC_FEATURE_TABLE_SQL})
"""

_ROW_FEATURES_SQL = f"""
SELECT * FROM ({COMBINED_SQL})
JOIN ({NAME_FEATURES_SQL}) USING (split, passenger_id)
JOIN ({TITLE_FEATURES_SQL}) USING (split, passenger_id)
JOIN ({TICKET_FEATURES_SQL}) USING (split, passenger_id)
JOIN ({CABIN_FEATURES_SQL}) USING (split, passenger_id)
JOIN ({FAMILY_FEATURES_SQL}) USING (split, passenger_id)
JOIN ({PERSON_TYPES_SQL}) USING (split, passenger_id)
"""

_UNCODED_JOINT_SQL = f"""
SELECT p.*, ports.embarked AS port, bins.fare_share, fare_bin, band_code
FROM ({_ROW_FEATURES_SQL}) p
JOIN ({IMPUTE_PORT_MODE_SQL}) ports USING (split, passenger_id)
JOIN ({FARE_QUANTILE_BINS_SQL}) bins USING (split, passenger_id)
JOIN ({CLASS_FARE_BANDS_SQL}) USING (split, passenger_id)
"""

JOINT_FEATURE_TABLE_SQL = f"""
SELECT split, passenger_id, survived, age,
       {ordinal_encode_sql("port", "port_seen")}::INT AS port_code,
       {ordinal_encode_sql("sex", "sex_seen")}::INT AS sex_code,
       {ordinal_encode_sql("pclass", "pclass_seen")}::INT AS class_code,
       {ordinal_encode_sql("title_group", "title_group_seen")}::INT AS title_group_code,
       {ordinal_encode_sql("fare_bin", "fare_bin_seen")}::INT AS fare_bin_code,
       {ordinal_encode_sql("ticket_prefix", "ticket_prefix_seen")} AS ticket_prefix_code,
       name_length, fare_share, band_code, family_size, family_code, has_cabin
FROM ({first_seen_sql(_UNCODED_JOINT_SQL, "port", "sex", "pclass", "title_group", "fare_bin", "ticket_prefix")})
"""

GROUP_FEATURE_TABLE_SQL = f"""
SELECT split, passenger_id, survived, age, pclass, sibsp, parch, coalesce(p.fare, 8.05) AS fare,
       (sex = 'female')::INT AS female, (sex = 'male')::INT AS male, child, female_adult, male_adult,
       name_length, cabin_parity, coalesce(p.title_code, 0) AS title_code,
       {ordinal_encode_sql("embarked", "embarked")}::INT AS embarked_code,
       {ordinal_encode_sql("deck", "deck")}::INT AS deck_code,
       (family_size > 1)::INT + (family_size > 4)::INT AS family_band,
       (t.members > 1)::INT + (t.members > 4)::INT AS ticket_band,
       (s.members > 1)::INT + (s.members > 4)::INT AS surname_band,
       ticket_code,
       t.perishing_women AS ticket_perishing_women, t.surviving_men AS ticket_surviving_men,
       s.perishing_women AS surname_perishing_women, s.surviving_men AS surname_surviving_men
FROM ({_ROW_FEATURES_SQL}) p
JOIN ({TICKET_GROUPS_SQL}) t USING (ticket)
JOIN ({SURNAME_GROUPS_SQL}) s USING (surname)
"""
