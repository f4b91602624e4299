"""Prepare a text corpus for language model training.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they preserve all input rows and columns and add their own columns, overwriting any
with the same name. Empty input produces an empty result.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle the package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(tallyhouse)
