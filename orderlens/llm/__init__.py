"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator: functions from DataFrames to a DataFrame with
the operator's own outputs. ``queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the task, so executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
