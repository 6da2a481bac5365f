"""String formatting for keys, labels, addresses and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightcast.functions.occupancy import round_half_even
from nightcast.schemas import ADDRESS_COLUMNS, KEY_ID_COLUMNS

NULL_PLACEHOLDER = "NA"

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Ordered regex substitutions that convert a column name to snake case. They behave the same in Python and Spark.
SNAKE_CASE_RULES = (
    (r"(?<=[a-z])(?=[A-Z])", "_"),
    (r"[^A-Za-z0-9]+", "_"),
    (r"^_|_$", ""),
    (r"^(?![A-Za-z])", "x"),
)


def null_to_na(value: Column) -> Column:
    """Cast a value to string, replacing null with ``NA``."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PLACEHOLDER))


def _concat_columns(separator: str, *columns: str) -> Column:
    return F.concat_ws(separator, *(null_to_na(F.col(column)) for column in columns))


def program_key() -> Column:
    """Build the composite program key by concatenating the nine id columns with dashes."""
    return _concat_columns("-", *KEY_ID_COLUMNS)


def format_address() -> Column:
    """Format the address columns as the string sent to the geocoder."""
    return _concat_columns(", ", *ADDRESS_COLUMNS)


def format_picker_label(entity: str) -> Column:
    """Format the dashboard filter label for a ``location``, ``organization`` or ``program``, e.g. ``12 :  Name``."""
    return _concat_columns(" :  ", f"{entity}_id", f"{entity}_name")


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def snake_case(name: Column) -> Column:
    """Convert a name to snake case: ``OrganizationID`` and ``Organization Id`` both become ``organization_id``."""
    for pattern, replacement in SNAKE_CASE_RULES:
        name = F.regexp_replace(name, pattern, replacement)
    return F.lower(name)


def percent_text(rate: Column) -> Column:
    """Format a fraction as a percentage rounded to the nearest 0.02 points: 0.93333 becomes ``93.34%``."""
    return _format_percentage(round_half_even(rate * 5000) / 50, decimals=2)


def whole_percent_text(rate: Column) -> Column:
    """Format a fraction as a whole percentage: 0.93333 becomes ``93%``."""
    return _format_percentage(round_half_even(rate * 100), decimals=0)


def _format_percentage(percent: Column, decimals: int) -> Column:
    return F.concat(
        percent.try_cast(f"decimal(38,{decimals})").cast("string"), F.lit("%")
    )
