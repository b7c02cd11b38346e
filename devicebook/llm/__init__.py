"""Operators that turn a raw text corpus into training data.

Most take a DataFrame of documents with the columns `doc_id` and `text`. Unless documented otherwise:

- all input rows and columns are preserved, except that an output column replaces an input column of the same name;
- null text is treated as an empty string, and texts are always processed in full;
- null is a valid id or source, and duplicate rows get identical results;
- empty input produces an empty result.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
