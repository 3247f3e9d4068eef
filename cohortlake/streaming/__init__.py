"""Streaming tables that are updated incrementally as export files arrive.

Till data can arrive arbitrarily late, so the streams use no watermarks and never drop rows. Results depend only on
which rows have arrived, not on arrival order, micro-batch boundaries or restarts.
"""
