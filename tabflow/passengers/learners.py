"""Survival classifiers and age regressors used by the jobs, with their hyperparameters."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from tabflow.models.adaboost import AdaBoost
from tabflow.models.boosting import LOGISTIC, GradientBoosting
from tabflow.models.forest import Forest
from tabflow.models.imputation import ModelImputer
from tabflow.models.learner import Learner
from tabflow.models.logistic import BaggedLogistic, SparseLogistic
from tabflow.models.metrics import majority_vote
from tabflow.passengers.group_features import GROUP_FEATURES
from tabflow.passengers.tables import ID, LABEL


@dataclass(frozen=True)
class ModelHyperparams:
    """Tree counts, depths, learning rates and bin counts for all ensembles. Defaults are the production settings.

    Survival ensembles are trained on a random sample of at most ``classifier_rows`` passengers. The weighted forest
    and the deep boosted trees are capped at ``costly_classifier_rows``, and the 110 feature selection fits at
    ``tuning_rows``. None disables a limit. Every row is scored, and age models are trained on all non-null ages.
    """

    forest_trees: int = 500
    tree_depth: int = 20
    adaboost_stumps: int = 500
    adaboost_rate: float = 0.1
    adaboost_bins: int = 128
    boosted_trees: int = 500
    boosted_depth: int = 20
    boosted_rate: float = 0.1
    boosted_bins: int = 32
    weighted_forest_trees: int = 3000
    classifier_rows: int | None = 100_000
    costly_classifier_rows: int | None = 12_000
    tuning_rows: int | None = 6_000
    age_forest_trees: int = 2000
    age_extra_trees: int = 200
    age_boosted_trees: int = 2000
    age_boosted_depth: int = 4
    age_boosted_rate: float = 0.01
    age_boosted_bins: int = 32
    age_shallow_trees: int = 200
    age_shallow_depth: int = 5


DEFAULT_HYPERPARAMS = ModelHyperparams()

# Class weights for labels 0 and 1 in the weighted forest.
CLASS_WEIGHTS = [0.745, 0.255]
# Input features for each age model.
AGE_FOREST_INPUTS = ["fare", "parch", "sibsp", "pclass"]
AGE_EXTRA_TREES_INPUTS = [
    "fare",
    "parch",
    "pclass",
    "sibsp",
    "title_code",
    "deck_code",
    "female",
    "male",
    "embarked_code",
    "family_band",
    "name_length",
    "ticket_band",
    "ticket_code",
]
AGE_BLEND_INPUTS = [
    "port_code",
    "sex_code",
    "title_group_code",
    "name_length",
    "fare_paid",
    "fare_bin_code",
    "class_code",
]

PROBABILITY = "probability"
VOTE_SHARE = "vote_share"

_SURVIVAL_PARAMS = {"label": LABEL, "row_id": ID, "output": PROBABILITY}
_AGE_PARAMS = {"label": "age", "row_id": ID}


def predicted_label(output_col: str) -> Column:
    """Return a column named ``output_col`` that is 1 where the survival probability exceeds 0.5, otherwise 0."""
    return majority_vote(col(PROBABILITY)).alias(output_col)


def sparse_logistic(features: list[str]) -> SparseLogistic:
    return SparseLogistic(features=features, c=1.0, **_SURVIVAL_PARAMS)


def bagged_logistic(features: list[str]) -> BaggedLogistic:
    return BaggedLogistic(
        features=features,
        c=1.0,
        members=20,
        fraction=0.8,
        label=LABEL,
        row_id=ID,
        output=VOTE_SHARE,
    )


def random_forest(
    features: list[str], params: ModelHyperparams = DEFAULT_HYPERPARAMS
) -> Forest:
    limits = {
        "trees": params.forest_trees,
        "max_depth": params.tree_depth,
        "max_rows": params.classifier_rows,
    }
    return Forest(features=features, **limits, **_SURVIVAL_PARAMS)


def extra_trees(
    features: list[str], params: ModelHyperparams = DEFAULT_HYPERPARAMS
) -> Forest:
    return random_forest(features, params).with_settings(
        bootstrap=False, random_thresholds=True, min_split=3
    )


def decision_tree(
    features: list[str], params: ModelHyperparams = DEFAULT_HYPERPARAMS
) -> Forest:
    """Build a decision tree with no row limit, since a single tree is cheap enough to train on all rows."""
    return random_forest(features, params).with_settings(
        trees=1, split_features="all", bootstrap=False, max_rows=None
    )


def adaboost(
    features: list[str], params: ModelHyperparams = DEFAULT_HYPERPARAMS
) -> AdaBoost:
    return AdaBoost(
        features=features,
        iterations=params.adaboost_stumps,
        learning_rate=params.adaboost_rate,
        bins=params.adaboost_bins,
        max_rows=params.classifier_rows,
        **_SURVIVAL_PARAMS,
    )


def boosted_trees(
    features: list[str], params: ModelHyperparams = DEFAULT_HYPERPARAMS
) -> GradientBoosting:
    return GradientBoosting(
        features=features,
        loss=LOGISTIC,
        rounds=params.boosted_trees,
        learning_rate=params.boosted_rate,
        max_depth=params.boosted_depth,
        bins=params.boosted_bins,
        max_rows=params.costly_classifier_rows,
        **_SURVIVAL_PARAMS,
    )


def weighted_forest(params: ModelHyperparams = DEFAULT_HYPERPARAMS) -> Forest:
    limits = {
        "trees": params.weighted_forest_trees,
        "min_split": 4,
        "max_rows": params.costly_classifier_rows,
    }
    return Forest(
        features=GROUP_FEATURES,
        class_weights=CLASS_WEIGHTS,
        **limits,
        **_SURVIVAL_PARAMS,
    )


def age_forest(params: ModelHyperparams = DEFAULT_HYPERPARAMS) -> Forest:
    """Build a fully grown random forest regressor on raw columns. Missing fares must be imputed first."""
    trees = params.age_forest_trees
    return Forest(
        features=AGE_FOREST_INPUTS,
        trees=trees,
        split_features="all",
        output="age_estimate",
        **_AGE_PARAMS,
    )


def age_extra_trees(params: ModelHyperparams = DEFAULT_HYPERPARAMS) -> Forest:
    """Build a fully grown extra-trees regressor on the group features."""
    return age_forest(params).with_settings(
        features=AGE_EXTRA_TREES_INPUTS,
        trees=params.age_extra_trees,
        bootstrap=False,
        random_thresholds=True,
    )


def age_booster(params: ModelHyperparams = DEFAULT_HYPERPARAMS) -> GradientBoosting:
    """Build a gradient-boosted tree regressor on the joint features."""
    return GradientBoosting(
        features=AGE_BLEND_INPUTS,
        rounds=params.age_boosted_trees,
        learning_rate=params.age_boosted_rate,
        max_depth=params.age_boosted_depth,
        split_features=3,
        bins=params.age_boosted_bins,
        seed=42,
        output="age_boosted",
        **_AGE_PARAMS,
    )


def age_blend(params: ModelHyperparams = DEFAULT_HYPERPARAMS) -> dict[str, Learner]:
    """Return the gradient-boosted and shallow forest regressors on the joint features, keyed by name."""
    forest = age_forest(params).with_settings(
        features=AGE_BLEND_INPUTS,
        trees=params.age_shallow_trees,
        max_depth=params.age_shallow_depth,
        output="age_forest",
    )
    return {"boosted": age_booster(params), "forest": forest}


def age_imputer(
    *learners: Learner, blend: str = "row", with_estimates: bool = False
) -> ModelImputer:
    """Build an imputer that adds ``age_filled``: the age if present, otherwise the learners' mean prediction."""
    return ModelImputer(list(learners), "age_filled", blend, with_estimates)
