"""Structured Streaming jobs that update results incrementally and resume from checkpoints.

Each job has two entry points. A ``start_`` function takes any streaming DataFrame, a folder and a
trigger, and returns the running query. A ``stream_`` function processes the files available in a
data folder and returns the stored result; when rerun with the same ``output_dir``, it processes
only new files.

The folder holds both the stream's checkpoint and its results. To change a stream's model, start
the stream in a new folder.
"""
