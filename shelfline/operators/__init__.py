"""Domain-agnostic DataFrame operators: keys and tracked columns are passed as parameters.

All history tables follow the same convention. A row is valid in `[valid_from, valid_to)`, a null `valid_to` is
open-ended, and dimensions flag their current rows with `is_current`. Timestamps are `timestamp_ntz`.
"""
