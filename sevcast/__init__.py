"""sevcast: incident-severity analytics on Spark.

Cleans historical incident exports and live report topics, fits a reusable
feature encoding, trains a class-weighted severity network across the
cluster, evaluates scoring runs with exact curves, and scores tables,
JSON requests, form entries and streams with one saved model.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python tasks (network training and scoring) run this package's functions on
# executors. Pickling the package by value ships its code with each task, so
# executors need no separate installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
