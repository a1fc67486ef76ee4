"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and a thin function
over a landing folder that reports its result per document or page.

Functions that run in tasks travel to the executors by value, so a cluster
does not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
