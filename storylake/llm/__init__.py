"""Operators that prepare web text for language-model training: filters, de-duplication, packing.

Functions that run inside Spark tasks are sent to the executors by value, so the package has to be
installed only where the session starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
