"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value and shipped
with each task, so executors need NumPy, PyArrow, xxhash and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
