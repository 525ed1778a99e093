"""Operators that prepare text corpora for language-model training.

Functions that run inside tasks are shipped with the job, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
