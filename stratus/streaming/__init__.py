"""Structured Streaming jobs over landing folders of delivered files.

Each job reads a folder with ``spark.readStream`` (files are taken in
arrival order), keeps its progress in a checkpoint folder, and writes
every micro-batch into a keyed table folder as one atomically committed
``batch_id=N`` part.  A batch that is replayed after a restart finds its
part already committed and writes nothing, so a restart neither loses nor
repeats rows.
"""
