"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if it is a duplicate or its `doc_id` is null;
- other columns pass through, except that an output column overwrites one of the same name;
- empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
