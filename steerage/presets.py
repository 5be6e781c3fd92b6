"""Passenger-specific values: levels, feature layouts, model settings and grids."""

from __future__ import annotations

# One-hot levels in their declared order; the first of each is dropped.
PORT_LEVELS = ("C", "Q", "S")
TITLE_LEVELS = ("Master", "Miss", "Mr", "Mrs", "Rare")
DECK_LEVELS = ("A", "B", "C", "D", "E", "F", "G", "U")
FAMILY_BIN_LEVELS = ("alone", "small", "large")
AGE_BIN_LEVELS = ("child", "teen", "adult", "mid", "senior")

# Defaults used by the features.
DEFAULT_PORT = "S"
DEFAULT_TITLE_CLASS = "Rare"
UNKNOWN_DECK = "U"
CHILD_AGE_LIMIT = 16.0

BASIC_NUMERIC = ["pclass", "sex_male", "age", "fare", "family_size", "is_alone", "has_cabin"]
TICKET_NUMERIC = ["pclass", "sex_male", "age", "fare_per", "family_size", "is_alone",
                  "has_cabin", "ticket_group"]
PORT_TITLE_ONE_HOT = ["embarked_q", "embarked_s", "title_miss", "title_mr", "title_mrs",
                      "title_rare"]
DECK_ONE_HOT = ["deck_b", "deck_c", "deck_d", "deck_e", "deck_f", "deck_g", "deck_u"]
BIN_ONE_HOT = ["family_bin_small", "family_bin_large", "age_bin_teen", "age_bin_adult",
               "age_bin_mid", "age_bin_senior"]

BASIC_FEATURES = BASIC_NUMERIC + PORT_TITLE_ONE_HOT                    # 13 columns
TICKET_FEATURES = TICKET_NUMERIC + PORT_TITLE_ONE_HOT + DECK_ONE_HOT   # 21 columns
BINNED_FEATURES = TICKET_FEATURES + BIN_ONE_HOT                        # 27 columns

SEED = 42
FOLDS = 5

# Model settings.
GRADIENT_BOOSTING = dict(rounds=200, max_depth=3, learning_rate=0.05, row_subsample=0.9)
COLUMN_SAMPLED_BOOSTING = dict(rounds=200, max_depth=4, learning_rate=0.05, row_subsample=0.8,
                               column_sample=1.0)
COLUMN_SAMPLED_DEFAULTS = dict(rounds=100, max_depth=6, learning_rate=0.3, row_subsample=1.0,
                               column_sample=1.0)
LEAF_BUDGET_BOOSTING = dict(rounds=100, leaves=31, learning_rate=0.1, min_leaf=20,
                            row_subsample=1.0, column_sample=1.0)
RANDOM_FOREST = dict(trees=400, max_depth=6, min_leaf=3)
EXTRA_TREES = dict(trees=400, max_depth=7, min_leaf=3)
LOGISTIC_C = 0.5
SVM_C = 1.0
KNN_K = 15

# Tuning grids: parameter order as listed, value lists ascending, last fastest.
GRADIENT_BOOSTING_GRID = {
    "learning_rate": [0.03, 0.05, 0.1],
    "max_depth": [2, 3],
    "rounds": [150, 250],
    "row_subsample": [0.8, 0.9],
}
COLUMN_SAMPLED_GRID = {
    "column_sample": [0.8, 1.0],
    "learning_rate": [0.02, 0.05],
    "max_depth": [2, 3, 4],
    "rounds": [200, 400],
    "row_subsample": [0.8, 1.0],
}
LEAF_BUDGET_GRID = {
    "column_sample": [0.8, 1.0],
    "learning_rate": [0.02, 0.05],
    "rounds": [200, 400],
    "leaves": [7, 15, 31],
    "row_subsample": [0.8, 1.0],
}
