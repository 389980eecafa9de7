"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators take DataFrames and read only the
columns they need, so extra input columns never collide with internal ones. ``queries`` applies each
operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
