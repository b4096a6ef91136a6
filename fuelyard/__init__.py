"""fuelyard: monthly fuel-sales feeds turned into clean, current tables with PySpark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transforms, merge,
quality checks, sketches, time series), ``sources`` (tables, landed files, file and JDBC I/O,
downloads), ``plans`` (jobs over a folder of tables) and ``streaming`` (Structured Streaming jobs).
"""
