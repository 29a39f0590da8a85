"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its task code is pickled by value with each Spark job,
so executors need its third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
