"""The jobs, one module per data domain.

Every job is a function ``(spark, data_dir) -> DataFrame`` over the Parquet
tables of ``data_dir`` (``<data_dir>/<table>.parquet``, a file or a folder
of files).  Stream jobs take the watched folder and a checkpoint location
and return the running query.

- ``mushrooms``: class shares, category numbering, staging, live shares, classifier.
- ``tweets``: per-author and per-client counts, live follower count, feed landing.
- ``passengers``: preview, completeness, split, survival rates and classifier.
- ``flowers``: species tree and multinomial logistic model, tree segments.
- ``bank``: call file reader, profiles, correlations, standardisation, PCA, classifier.
- ``cars``, ``housing``, ``gym``, ``startups``: least-squares models and k-means segments.
- ``completeness``: missing values of every column of the domain tables.
"""
