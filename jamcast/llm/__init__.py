"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need the third-party dependencies but not jamcast itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
