"""Input validation and monitoring: row and NULL counts, file manifests and arrival lag,
repeated and replayed log lines, late rows, catalog fan-out and catalog gaps."""

from cadence.plans.validation.inputs import (
    catalog_fanout,
    file_arrival_lag,
    file_manifest,
    glob_to_regex,
    input_row_counts,
    late_rows,
    length_mismatches,
    null_counts,
    replayed_events,
    repeated_lines,
    song_match_suggestions,
    unmatched_plays,
)

__all__ = [
    "catalog_fanout",
    "file_arrival_lag",
    "file_manifest",
    "glob_to_regex",
    "input_row_counts",
    "late_rows",
    "length_mismatches",
    "null_counts",
    "replayed_events",
    "repeated_lines",
    "song_match_suggestions",
    "unmatched_plays",
]
