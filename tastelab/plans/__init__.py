"""Entry points for jobs and queries.

Each public function takes a SparkSession and the directory containing its input tables, and returns its main result.
Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
