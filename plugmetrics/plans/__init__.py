"""Runnable jobs over a data folder, the batch report, exports and incremental merges."""
