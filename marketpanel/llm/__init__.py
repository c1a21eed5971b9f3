"""Operators that prepare a text corpus for training language models.

Functions that run inside tasks are pickled by value, so executors don't need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
