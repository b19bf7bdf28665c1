"""Text corpus preparation for language model training.

The operators filter, deduplicate, score, mix and pack documents, and audit their source archives.
They build on the rest of the library, which does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
