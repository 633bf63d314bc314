"""Registry of numbered model versions, one of which is in production.

Versions and promotions are both stored through ``editions``, so no version is ever overwritten.
To roll back, promote an earlier version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayrank.errors import MissingInputError
from wayrank.models.trees import BoostedModel
from wayrank.plans.feature_table import FeatureState, assemble_features
from wayrank.sources import editions

_MODEL_CLASSES = {model_class.__name__: model_class for model_class in (BoostedModel,)}
