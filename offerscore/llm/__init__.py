"""Prepare language model training data from a corpus of documents.

Each module implements one operator as a DataFrame transformation. ``kernels`` contains the NumPy
routines that they run inside tasks, and ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
