"""Default estimator configurations used by the jobs."""

from dataclasses import replace

from wayrank.models.boosting import BoostedTrees
from wayrank.models.forest import RandomForest
from wayrank.models.histograms import TreeSettings
from wayrank.models.logistic import Logistic

HOLDOUT_FRACTION = 0.2
SERVING_HOLDOUT_FRACTION = 0.15

BOOSTED = BoostedTrees(
    rounds=300,
    learning_rate=0.1,
    tree=TreeSettings(
        max_depth=6,
        row_sample=0.8,
        column_sample=0.8,
        min_child_weight=5,
        min_split_gain=0.1,
        l1=0.1,
        l2=1.0,
    ),
)
BOOSTED_DEEP = BoostedTrees(
    rounds=300,
    learning_rate=0.08,
    tree=TreeSettings(
        max_depth=7,
        column_sample=0.8,
        min_child_weight=0.001,
        min_leaf_rows=20,
        l1=0.1,
        l2=1.0,
    ),
)
BOOSTED_COMPACT = replace(BOOSTED, tree=replace(BOOSTED.tree, l1=0.0))
BOOSTED_BALANCED = replace(BOOSTED_DEEP, balanced=True)
SERVING_BOOSTED = BoostedTrees(
    rounds=300, learning_rate=0.1, tree=TreeSettings(max_depth=6)
)
FOREST = RandomForest()
LOGISTIC = Logistic()

# These are trained on oversampled data, so they need no class weights.
OVERSAMPLED_MODELS = {"boosted": BOOSTED, "boosted_deep": BOOSTED_DEEP}
PROMOTION_CANDIDATES = {"boosted": BOOSTED, "forest": FOREST}

BOOSTERS = {"boosted": BOOSTED, "boosted_balanced": BOOSTED_BALANCED}
CANDIDATES = {**BOOSTERS, "forest": FOREST, "logistic": LOGISTIC}
