"""Structured Streaming jobs that incrementally update lake tables.

The jobs accept arbitrarily late data, so none sets a watermark. Each function starts and returns
its query. By default, the query processes all available data and stops; when restarted on the same
lake, it resumes from its checkpoint. Pass a trigger interval, e.g. ``every="1 minute"``, to keep it
running. For a large backlog, use ``runner.process_backlog``, which also reads the files in small
splits.
"""
