"""Operators that clean, measure and mix text corpora for language-model training.

Functions that run inside Spark's Python workers are shipped with the job, so
executors need NumPy, PyArrow and xxhash but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
