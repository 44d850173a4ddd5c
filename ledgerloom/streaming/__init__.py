"""Streaming jobs that update tables incrementally as files arrive.

Every job takes ``(spark, data_dir, output_dir)``, processes all new files, stops, and returns its
table. Calling it again with the same ``output_dir`` resumes from the checkpoint.

Statements arrive months late, so there are no watermarks and late rows are never dropped.
Aggregates with low-cardinality keys are held in Spark's state store. When the keys grow with the
history, the output table serves as the state, and a batch touches only the months it has rows for.
"""
