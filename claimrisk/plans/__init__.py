"""Job definitions. Each job takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``out_dir`` and write to a named subdirectory of it. If ``out_dir`` is omitted,
the output goes to a new scratch directory.
"""
