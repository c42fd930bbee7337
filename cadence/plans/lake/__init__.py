"""Lake star schema: five Parquet datasets built from the catalog and the typed log.

Songs and artists keep one record per id, users are the distinct user rows of
plays, time holds every distinct event time, and the fact pairs every log event
with every catalog record of the same title and artist name.
"""

__all__ = [
]
