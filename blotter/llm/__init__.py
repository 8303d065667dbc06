"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
