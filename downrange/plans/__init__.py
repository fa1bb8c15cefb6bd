"""End-to-end jobs and reports.

Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new shared storage directory.
"""
