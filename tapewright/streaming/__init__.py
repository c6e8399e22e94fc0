"""Structured Streaming jobs over the feeds.

None of them has a watermark, as a bar or a message counts however late it comes. What a job must remember
of the past is therefore kept in a ``LiveTable``, where a batch reads and writes only near its own rows, and
not in a state store that could never forget.
"""
