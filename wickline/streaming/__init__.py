"""Streaming jobs over files that keep landing in an input table's folder.

Each takes a session, a data folder, an ``output_dir`` and a :class:`~.runner.Schedule`, runs, and
returns its result table. Started again with the same ``output_dir``, it goes on where it stopped.
All that has landed is taken in the order of its ids, whichever files hold it.
"""
