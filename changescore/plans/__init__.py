"""Ready-to-run jobs over a directory of input tables.

Each job takes a SparkSession and that directory and returns a DataFrame. Jobs that write also take
an `output_dir`, which defaults to a new work directory. Streaming jobs process the available input
and stop; rerunning them with the same `output_dir` processes only new input.
"""
