"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. A column added by an operator replaces any input
column of the same name; all other input columns are preserved, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
