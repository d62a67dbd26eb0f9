"""Readers and writers: CSV files, the partitioned store, report tables, topics and generated sales."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value, so executors need numpy and pyarrow but not salesmill.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
