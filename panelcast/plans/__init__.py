"""Batch jobs that read the retail tables, compose operators and models, and write the results.

Every job takes a SparkSession and an input directory, and returns its main result as a DataFrame.
Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. ``holdout`` is always the number of most recent dates used for validation.
"""
