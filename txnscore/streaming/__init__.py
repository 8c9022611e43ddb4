"""Structured Streaming jobs: continuous ingestion, running state and online scoring.

Every job reads its table as a file stream (a folder that receives new Parquet files),
keeps its progress in a checkpoint folder and writes each micro-batch's output to a
folder named by the batch id. A batch replayed after a failure overwrites exactly its own
output, so a restart neither loses nor repeats rows.
"""
