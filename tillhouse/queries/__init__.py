"""Job and report entry points. Each takes `(spark, data_dir)`, where `data_dir` is an `Archive` folder.

Reports read the archive directly. Jobs run end to end in a new scratch warehouse and return what they wrote.
For jobs that read files, the archived feeds are first written to the landing zone as CSV.
"""
