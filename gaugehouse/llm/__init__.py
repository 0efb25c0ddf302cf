"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenisation.

Every operator takes DataFrames and returns a DataFrame. Operators that annotate rows preserve all input columns, but
overwrite any that share a name with an output column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
