"""Queries and jobs of the workload, each a function of ``(spark, data_dir)``.

A query reads the workload's tables from ``data_dir`` and returns a DataFrame;
a job additionally writes its artifacts (splits, models, reports) under a
fresh folder of the session's shared checkpoint folder.
"""
