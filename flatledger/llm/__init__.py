"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and shard.

Operators take DataFrames and read only the columns they specify, so extra columns can have any
name. ``queries`` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
