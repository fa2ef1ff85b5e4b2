"""What one task does with its own rows, in NumPy and Arrow.

Tasks get these modules by value, so executors need no copy of the library. They must therefore
import nothing from it but each other.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
