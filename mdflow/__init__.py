"""mdflow: person master-data and flat-file ETL on Apache Spark.

Functions that run inside tasks (the few pandas UDFs and ``mapInPandas``
writers) are pickled by value, so executors need no installed copy of this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
