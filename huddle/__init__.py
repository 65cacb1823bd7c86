"""Data cleaning, k-means clustering and cluster maintenance for large numeric tables, built on PySpark."""

import sys

from pyspark import cloudpickle

from huddle.centroids import Centroids
from huddle.operators.assignment import assign, assign_each
from huddle.operators.kmeans import Clustering, fit, sweep
from huddle.operators.lloyd import StopRule
from huddle.operators.points import with_features
from huddle.operators.seeding import draw_starts

__all__ = [
    "Centroids",
    "Clustering",
    "StopRule",
    "assign",
    "assign_each",
    "draw_starts",
    "fit",
    "sweep",
    "with_features",
]

# Pickle task functions by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
