"""Training-data preparation: near-duplicate detection, filtering, privacy, mixing, packing and chat formatting.

Executors get this package's functions by value, so they need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
