"""barsignal: a Spark-native engine that turns index-constituent price bars into an index signal.

The package is organised by role:

* ``sources``   - reading raw tables, cleaning bars and weights, parsing requests, writing reports
* ``functions`` - Column builders (action scores, signal rules, time helpers, probability decoding)
* ``operators`` - reusable DataFrame -> DataFrame operators (indicators, as-of fill, splits, drift)
* ``models``    - MLlib candidate classifiers and the model bundle
* ``plans``     - end-to-end jobs, one function per job, each taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of ingest, indicators and the hourly signal
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so the Python helpers inside Spark tasks (entity
    decoding, random features, the streaming indicator state) run on executors that do not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
