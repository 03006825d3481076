"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. See README.md in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
