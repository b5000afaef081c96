"""Query plans: named jobs that read a dataset folder and compose operators.

Each job takes ``(spark, root)`` where ``root`` holds the input tables as
``<root>/<table>.parquet`` and returns a lazy DataFrame.
"""
