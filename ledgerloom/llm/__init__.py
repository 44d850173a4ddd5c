"""Text preprocessing for language-model training: filtering, deduplication, search and packing.

Nothing else in the library depends on this package. Every operator is a DataFrame function that
reads only the columns it needs, so extra input columns never collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
