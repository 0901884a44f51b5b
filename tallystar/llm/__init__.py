"""Corpus preparation for LLM training. The rest of the library does not depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
