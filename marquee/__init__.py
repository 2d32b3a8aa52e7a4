"""marquee: Spark-native film catalog analytics.

Turns raw records collected from several sources (box-office ledger pages,
title detail records, keyword lists, stored web pages, poster files, cast
statistics and yearly reference tables) into a linked catalog, a modelling
table of numeric features and flags, and gross forecasts.

Layout:

* ``functions``  column expressions (parsing money, dates, lists, bins, keys)
* ``sources``    readers and writers (Parquet tables, CSV, keyed JSON, binary
                 assets, stored HTML)
* ``operators``  DataFrame operators (cleaning, linkage, deduplication,
                 profiling, keyword analytics, encoding, sampling, linear
                 algebra, neighbours, models, evaluation)
* ``plans``      the film jobs that compose the operators
* ``streaming``  Structured Streaming jobs over arriving fetches
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_code_with_tasks()
