"""Text preprocessing for language model training: filtering, deduplication, formatting and tokenization.

Nothing else in the library imports this subpackage. Its operators take and return DataFrames;
:mod:`cartsignal.llm.queries` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
