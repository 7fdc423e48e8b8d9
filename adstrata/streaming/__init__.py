"""Streaming jobs that keep warehouse tables up to date as files land.

No job sets a watermark: a late-arriving row is a valid correction no matter how late it is.
Results do not depend on how rows are split into files or on their arrival order.
"""
