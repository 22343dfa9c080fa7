"""Operators that turn a document corpus into training data for language models.

All operators follow the same conventions. An output column overwrites any input column of the same name, and all
other columns pass through unchanged. Null text is treated as empty unless documented otherwise. Texts are never
truncated. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
