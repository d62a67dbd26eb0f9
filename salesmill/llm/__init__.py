"""Operators that turn raw documents, pages and chats into training data for language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise, an operator returns one
row per input row with all input columns, and a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value, so executors need numpy and pyarrow installed but not salesmill.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
