"""panelcraft: Spark-native feature engineering, forecasting and classification.

The package turns raw transaction, passenger and building tables into model-ready
features and reports with DataFrame plans that Catalyst can optimise:

* ``sources``   declared schemas, Parquet/CSV readers and writers
* ``functions`` column-level helpers (text parsing, banding, clipping, calendar)
* ``operators`` DataFrame-to-DataFrame building blocks (panel, groups, profiles, models)
* ``plans``     end-to-end jobs composed from the operators
* ``streaming`` incremental versions of the sales rollups
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
