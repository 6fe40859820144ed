"""mindlake: a Spark-native data lake for mental-health research data.

Raw statistics tables, scientific papers, MRI and EEG files and live social
posts move through landing, trusted and exploitation layers as DataFrame
jobs.  Subpackages:

* ``sources``   - scans of landed tables and files, and the sinks that write layers
* ``functions`` - column expressions (text normalisation, number parsing, paths,
                  lexicons, imaging header decoding)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs; each ``name(spark, root)`` returns a DataFrame
* ``streaming`` - Structured Streaming jobs over the live post topic
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python functions that run on executors (pandas UDFs, mapInPandas bodies)
    # are shipped by value, so executors need no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
