"""Streaming jobs that keep tables up to date as files arrive.

No job uses a watermark, so late data is never dropped. The final table contents do not depend on arrival order,
batch sizes or restarts.
"""
