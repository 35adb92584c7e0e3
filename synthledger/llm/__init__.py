"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. See README.md in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
