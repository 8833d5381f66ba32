"""Operators that turn a web-scale text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
