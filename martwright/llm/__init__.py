"""Corpus preparation for language-model training: scoring, filtering, deduplication and packing.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. All of them handle
edge cases the same way: null text is treated as empty, rows with a null id are dropped, repeated ids are
deduplicated (keeping the maximum text), extra columns never affect the result regardless of their names,
and empty input produces empty output. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
