"""Operators that prepare text corpora for training language models.

All operators process texts of any length without truncation and return no rows for empty input.
Each operator's docstring describes how it handles nulls, duplicate rows and extra columns.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
