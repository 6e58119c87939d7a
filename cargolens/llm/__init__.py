"""Text corpus preparation for LLM training: filtering, mixing, tokenizing and sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
