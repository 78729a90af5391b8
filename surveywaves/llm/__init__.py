"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate, scan and encode it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
