"""rosewater: Spark jobs for a beauty retailer's product catalogue and customer reviews.

The package loads the retailer's catalogue and review files, cleans them, publishes
clean Parquet and catalog tables, and answers product, reviewer and data-quality
questions as composable DataFrame functions.

Layout:

* ``schemas``    declared, positional schemas of the raw files
* ``functions``  Column expressions (missing values, strict dates, flags, list text)
* ``sources``    readers and writers (CSV, zipped CSV, file listings, Parquet, tables)
* ``operators``  reusable DataFrame operators (cleaning, current rows, profiling,
                 top-k, graph, similarity, sketches, models)
* ``plans``      the jobs: each takes a session and a data folder and returns a DataFrame
* ``streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
