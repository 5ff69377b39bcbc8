"""DataFrame-in, DataFrame-out operators.

- ``cleaning``: projection, renaming, name normalisation, dropping
  incomplete rows, previews.
- ``relational``: SQL over DataFrames bound by name (batch or streaming),
  and numbering within groups spread over range-partitioned slices.
- ``profiling``: counts, class shares, describe, correlations, completeness,
  and the three-report table profile.
- ``features``: category ranking, one-hot encoding, assembly,
  standardisation, principal components, fitted feature pipelines,
  key-based splits.
- ``regression``, ``classification``, ``clustering``: model fits and scoring
  on ``pyspark.ml``; clustering also reports centres, sizes and silhouettes.
- ``evaluation``: residuals, fit metrics, confusion counts, outcome shares,
  accuracy.
"""
