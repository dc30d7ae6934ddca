"""Prepare text corpora for language model training: extraction, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
