"""Column functions: parsing, nested-field extraction and text normalisation.

Every function takes and returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation and works for batch and streaming.
"""

from tidylake.functions.dates import (
    MONTH_FORMS, month_start, parse_iso_date, parse_month_or_day, utc_date,
    utc_text, parse_utc_timestamp, lookback_start,
)
from tidylake.functions.numbers import int_part, to_int32
from tidylake.functions.nested import (
    author_names, institution_names, is_json_object, pluck, pluck_nested,
)
from tidylake.functions.text import canonical_name, normalized_title
