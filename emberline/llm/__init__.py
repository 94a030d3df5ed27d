"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator selects only the columns it needs, so extra input columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
