"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and encoding.

Nothing else in the library imports this package. Its operators take DataFrames; ``queries`` applies each of them to
a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
