"""steerage: survival modelling over passenger manifests, built on Spark.

The package derives features from passenger text and numeric columns, fills
missing values from global or per-group statistics, bins and one-hot encodes,
trains and compares classifiers with stratified cross-validation and grid
search, combines them by soft voting, and corrects predictions with the known
outcomes of related passengers.  Every step is a DataFrame operation or a
Spark ML stage, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  Column -> Column expressions (titles, surnames, tickets, flags, bins)
* ``sources``    readers and writers: passenger tables, raw CSV lines, sinks, upsert tables
* ``operators``  DataFrame -> DataFrame steps: roster, medians, encoders, group rules, folds, metrics
* ``models``     classifiers as Spark ML estimators
* ``plans``      feature sets, validation, end-to-end jobs
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
