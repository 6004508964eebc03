"""NumPy and Arrow helpers that run inside Spark tasks, each on a bounded slice of the data.

They import nothing from the rest of the package and are pickled by value with the task, so
executors need only NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
