"""Operators that turn a crawl or a text corpus into training data for language models.

Documents have `doc_id` and `text` columns; pages have `page_id`, `url` and `html`. Each operator reads only its
documented columns, so inputs may have extra columns with any name. Filtering operators preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
