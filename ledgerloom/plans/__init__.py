"""Batch jobs that write outputs: exports, ledgers, quarantines and the monthly refresh.

Every job takes ``(spark, data_dir, output_dir)`` and returns its main result. Without an
``output_dir`` it writes to a new folder under ``spark.checkpoint.dir``. All outputs are versioned
(see `ledgerloom.sources.outputs`), so a rerun replaces them and a job can be interrupted safely.
"""
