"""Operators that turn a raw corpus into training data for language models.

All operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, but stays null when returned in the output.
- Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Operators that return documents pass them through unchanged,
  whatever their names, except that an added column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
