"""Prepare text corpora for training language models.

Unless documented otherwise, operators take a DataFrame of documents with an integer `doc_id` and a
`text` column. They process the full text and treat null text as empty. Other columns never affect
the result, regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so that their code is shipped to the executors and this package
# only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
