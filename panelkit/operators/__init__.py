"""DataFrame -> DataFrame operators for geographic time-series panels.

They take column names as arguments and know nothing about any particular feed:

* :mod:`filters`     exclusions that keep missing labels, validity ranges, vintages,
  weekday thinning
* :mod:`joins`       checked broadcast lookups, NULL-safe panel alignment, key repair,
  code-to-name dimension joins
* :mod:`aggregates`  grouping-set rollups with totals, latest / first dates
* :mod:`windows`     row-counted rolling means and sums, lags, fills
* :mod:`calendar`    per-series calendar completion
* :mod:`reshape`     unpivot of day columns, category pivots
* :mod:`graph`       connected components over a bipartite link table
"""
