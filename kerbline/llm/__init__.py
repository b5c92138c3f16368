"""Text corpus preparation for language model training. See README.md in this directory.

Nothing else in Kerbline imports this package. Its task code is pickled by value and shipped with
each job, so executors need only NumPy, PyArrow and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
