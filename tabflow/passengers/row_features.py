"""Row-level passenger features. Use ``build_feature_columns`` to turn them into aliased columns for a select."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit

from tabflow.functions import text
from tabflow.functions.categories import (
    ordinal_code,
    case_when,
    fixed_bin,
    flag,
    map_to_groups,
    presence_label,
    threshold_label,
)
from tabflow.functions.numeric import row_sum

# Titles by social group, spelled as they appear between the comma and the period in a name.
TITLE_GROUPS = {
    "Officer": ["Capt", "Col", "Major", "Dr", "Rev"],
    "Royal": ["Don", "Dona", "Sir", "Lady", "the Countess"],
    "Mrs": ["Mme", "Ms", "Mrs"],
    "Miss": ["Mlle", "Miss"],
    "Mr": ["Mr"],
    "Master": ["Master", "Jonkheer"],
}
# Integer encoding of single-word titles, used as model input.
TITLE_CODES = {
    1: ["Mr"],
    2: ["Miss", "Mlle", "Ms"],
    3: ["Mrs", "Mme"],
    4: ["Master"],
    5: ["Dr"],
    6: ["Rev"],
    7: ["Capt", "Col", "Major"],
    9: ["Don", "Dona", "Sir"],
    10: ["Lady", "Countess", "Jonkheer"],
}
# Family labels keyed by maximum family size, and the fallback label for larger families.
FAMILY_LABELS = {1: "Single", 4: "Small_Family"}
LARGE_FAMILY = "Large_Family"
# Bin edges for family and group sizes. Model inputs cannot be null, so their last bin is unbounded.
SIZE_EDGES = (0, 1, 4, 20)
OPEN_SIZE_EDGES = (0, 1, 4, math.inf)
# Placeholder for an unknown cabin or a missing ticket prefix.
UNKNOWN = "U0"
NO_DECK = "0"
ADULT_AGE = 18
PERSON_TYPES = ("child", "female_adult", "male_adult")


def build_feature_columns(*feature_fns: Callable[[], Column]) -> list[Column]:
    """Call each feature function and alias the resulting column with the function's name."""
    return [feature_fn().alias(feature_fn.__name__) for feature_fn in feature_fns]


def surname() -> Column:
    """Extract the lowercased text before the first comma in the name."""
    return text.leading_field(col("full_name"))


def title() -> Column:
    """Extract the full title, which may contain multiple words, such as 'the Countess'."""
    return text.text_between(col("full_name"), ", ", ".")


def title_word() -> Column:
    """Extract the single-word title, such as 'Countess'."""
    return text.dotted_word(col("full_name"))


def title_group() -> Column:
    return map_to_groups(title(), TITLE_GROUPS)


def title_code() -> Column:
    return map_to_groups(title_word(), TITLE_CODES)


def name_length() -> Column:
    return length("full_name")


def ticket_prefix() -> Column:
    return text.token_prefix(col("ticket"), when_numeric=UNKNOWN)


def ticket_number() -> Column:
    return text.number_or_default(col("ticket"))


def deck() -> Column:
    return text.first_character(col("cabin"), default=NO_DECK)


def cabin_parity() -> Column:
    """Return the parity of the cabin number, which indicates the side of the ship."""
    return text.number_parity(col("cabin"))


def has_cabin() -> Column:
    """Return 0 if the cabin is missing or the ``UNKNOWN`` placeholder, otherwise 1."""
    return presence_label(col("cabin"), placeholder=UNKNOWN)


def cabin_known() -> Column:
    """Return 'Yes' if a cabin value is present, including the ``UNKNOWN`` placeholder, otherwise 'No'."""
    return presence_label(col("cabin"), "Yes", "No")


def family_size() -> Column:
    """Count the family members aboard, including the passenger."""
    return row_sum(col("sibsp").cast("bigint"), col("parch"), lit(1))


def family_label() -> Column:
    return threshold_label(family_size(), FAMILY_LABELS, LARGE_FAMILY)


def family_code() -> Column:
    return ordinal_code(family_label(), [*FAMILY_LABELS.values(), LARGE_FAMILY])


def family_band() -> Column:
    return fixed_bin(family_size(), SIZE_EDGES)


def has_family() -> Column:
    return (col("parch") > 0) | (col("sibsp") > 0)


def with_family() -> Column:
    """Return ``has_family`` as a 0/1 indicator."""
    return flag(has_family())


def person_type() -> Column:
    """Classify the passenger as one of ``PERSON_TYPES``. Passengers with a null age are treated as adults."""
    return case_when(
        [(col("age") < ADULT_AGE, "child"), (col("sex") == "female", "female_adult")],
        "male_adult",
    )


def person_indicators() -> list[Column]:
    """One-hot encode ``person_type``, with one column for each of ``PERSON_TYPES``."""
    return [
        flag(person_type() == category).alias(category) for category in PERSON_TYPES
    ]
