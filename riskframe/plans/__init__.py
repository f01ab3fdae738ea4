"""Batch jobs, from raw tables to scored predictions.

Every job is a function ``job(spark, input_dir, **options)`` that returns a DataFrame. The options are
``output_dir`` and the fields of :class:`riskframe.plans.run.Settings`.
"""
