"""Operators that turn raw text, pages and vectors into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
