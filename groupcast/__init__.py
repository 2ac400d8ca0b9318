"""groupcast: one-model-per-group analytics on Spark.

Two families of jobs share this package:

* renewal forecasting: subscription feed lines are rolled up to gap-free
  monthly renewal-rate series per ten-column business key, several
  forecasters compete per series on a holdout, the winner's rates are
  multiplied by known future expirations, and series nobody can model get a
  trailing-mean fallback.  Results are published per budget case.
* micro-models: one scaled boosted-tree classifier per data partition,
  stored as versioned registry rows, then used to evaluate and batch-score.

Everything is expressed as DataFrame transformations; Python runs inside
tasks only where a per-series or per-partition model has to be fitted.
"""

from groupcast.settings import RunSettings

__all__ = ["RunSettings"]
