"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or vectors);
``queries`` applies them to a folder of tables.  Python functions of this
package that run inside Spark tasks travel with the plan, so executors need
numpy and pyarrow but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
