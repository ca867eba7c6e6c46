"""Restartable Structured Streaming building blocks.

Every ``start_`` function returns the running query. Without a trigger ``interval`` it stops after processing all
available data; with one, such as ``"10 seconds"``, it runs until stopped. A stream's checkpoint is stored inside
its target table's folder, so the two are always retained or cleared together.
"""
