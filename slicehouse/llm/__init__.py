"""Prepare text for training language models: filter, deduplicate, score and tokenize it.

The operators take *documents*, a DataFrame with an integer `doc_id` and a string `text`. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Every input row produces an output row, so duplicate rows produce duplicate results.
* A null `doc_id` is passed through, and sorts last wherever the smallest id is selected.
* Other columns are ignored, regardless of their names. Filters return them unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
