"""Reports on the exports and fact tables, implemented as DataFrame transformations.

Plain window functions are only applied to rows already aggregated by hour, day or month, so
partition size is bounded by the date range rather than the data volume.
"""
