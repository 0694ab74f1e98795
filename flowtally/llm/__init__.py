"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to the
tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code that tasks call by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
