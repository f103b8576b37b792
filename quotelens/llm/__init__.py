"""Operators that turn raw text into training data for language models: filter, deduplicate, mix, shard and encode.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* Null text is treated as empty, and texts are never truncated. A task's memory usage scales with its longest text.
* A word is a run of characters other than space and the ASCII control characters from tab to carriage return.
* Ids need not be unique. Every row is processed, including duplicates, and null ids sort last.
* Other columns are passed through, but a column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
