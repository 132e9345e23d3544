"""Ready-made jobs over a folder of flow tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a DataFrame. They compose the
operators with the flow roles and the default seed and fraction.
"""
