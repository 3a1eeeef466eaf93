"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and selects only the columns it needs, so extra columns cannot cause name collisions.
`queries` applies them to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and tokenizers installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
