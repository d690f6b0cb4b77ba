"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Every operator processes full texts of any length and returns no rows for empty input. Each
docstring describes how nulls, empty strings, ties, duplicate rows and extra columns are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
