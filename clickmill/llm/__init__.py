"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to a
folder of tables, with production parameters.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
