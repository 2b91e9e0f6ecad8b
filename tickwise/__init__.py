"""tickwise: price-bar analytics and direction prediction as Spark DataFrame operators.

Every operator takes and returns a ``DataFrame`` and works on any number of
series at once; a series is identified by key columns (``by``) and ordered by a
timestamp column (``ts``).  Sub-packages:

- ``sources``   typed readers, cleaning, ingest and the merged bar store
- ``functions`` column builders: safe division, rolling windows, EWM, forest helper
- ``operators`` features, datasets and splits, metrics, strategy, models, requests
- ``plans``     named queries over a folder of tables and the end-to-end job
- ``streaming`` Structured Streaming versions of ingest, merge and indicators
"""

from tickwise.session import build_session, work_root

__all__ = ["build_session", "work_root"]
