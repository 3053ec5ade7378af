"""Streaming jobs that incrementally update results as new files arrive in the input tables.

Each job processes the available input, returns its stored result, and stops. Rerunning it with the same
``out_dir`` reads only new files; set ``pace.every`` to keep it running instead. No job sets a watermark,
because late records must always be counted.
"""
