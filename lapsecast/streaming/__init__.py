"""Update tables incrementally as new files arrive, without reprocessing old files.

Each job checkpoints its progress alongside its output. It can be stopped at any time and restarted with
the same directories without losing or double-counting rows.
"""
