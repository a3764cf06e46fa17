"""Text preprocessing for language model training: archiving, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its task code is pickled by value with each
job, so executors need numpy, pandas and pyarrow installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
