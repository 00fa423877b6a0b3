"""Operators that turn a web-scale corpus into training data for language models.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- ``docs`` is a DataFrame with ``doc_id`` and ``text`` columns. Each row is one document, even if
  its id is null or duplicated. Null text is treated as an empty string.
- Other columns are passed through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
- A word is a sequence of characters other than ASCII whitespace, unless stated otherwise.
- Intermediate tables are written to ``spark.checkpoint.dir`` and all sampling uses seeded hashes,
  so executor loss does not affect results.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
