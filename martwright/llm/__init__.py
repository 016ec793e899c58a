"""Text preprocessing for LLM training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. Its operators read only the `doc_id` and
`text` columns, so other input columns cannot collide with internal ones. Invalid UTF-8 bytes are
decoded as the Unicode replacement character.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
