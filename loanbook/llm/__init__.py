"""Operators that turn raw documents, pages and vectors into training data.

Functions of this package travel to Spark's Python workers by value, so a cluster's
machines need its dependencies (NumPy, PyArrow) but not the package itself. Broadcast
values must therefore be plain containers and arrays, not instances of its classes.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
