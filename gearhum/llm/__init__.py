"""Text corpus preprocessing for LLM training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
