"""Column expressions for parsing raw CSV text.

Spark's CSV reader applies one schema to all files by position and cannot distinguish a truncated
line from one with trailing empty fields. Daily files need both per-file schemas and truncation
checks, so their lines are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlecast.schema import REQUIRED_COLUMNS

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Match a field and its leading comma: an optional quoted part, then anything up to the next comma.
_FIELD = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def split_fields(line: Column | str, limit: int = -1) -> Column:
    """Split a CSV line into unquoted fields. A blank line yields one empty field.

    If ``limit`` is set, return at most that many fields, with the rest of the line in the last one.
    """
    # Lines never contain a newline, so it is safe to use as a temporary field delimiter.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _FIELD, "\n$1$2")
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(
        F.contains(line, F.lit('"')), F.split(unescaped, "\n", limit)
    ).otherwise(F.split(line, ",", limit))


def count_fields(line: Column | str) -> Column:
    """Count the fields in a line. For lines without quotes, count commas to avoid splitting."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(F.contains(line, F.lit('"')), F.size(split_fields(line))).otherwise(
        comma_count + 1
    )


def has_required_columns(header: Column | str) -> Column:
    """Check whether a header contains all required columns. Return false for a null header."""
    return F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)).eqNullSafe(0)


def parse_cell_sql(cell: str, sql_type: str) -> str:
    """Build SQL that casts a CSV cell to ``sql_type``. Empty and invalid values become null.

    Integers written as ``12``, ``12.0`` or ``4e12`` are parsed without precision loss; fractional
    values are invalid for integer types. Strings are not trimmed.
    """
    if sql_type == "string":
        value_sql = cell
    elif sql_type == "date":
        value_sql = (
            f"if({cell} RLIKE '^{DAY_PATTERN}$', try_cast({cell} AS date), NULL)"
        )
    elif sql_type == "double":
        value_sql = f"nanvl(try_cast({cell} AS double), NULL)"
    else:
        decimal_sql = f"try_cast({cell} AS decimal(38, 19))"
        # Failed casts incur exception overhead, so skip the direct cast if there is a decimal point.
        value_sql = f"""coalesce(
            if(contains({cell}, '.'), NULL, try_cast({cell} AS {sql_type})),
            if({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS {sql_type}), NULL))"""
    return f"if({cell} != '', {value_sql}, NULL)"


def parse_file_date(path: Column | str) -> Column:
    """Extract the date from a ``YYYY-MM-DD.csv`` file name, or null if the name or date is invalid."""
    return F.regexp_extract(path, rf"(?:^|/)({DAY_PATTERN})\.csv\z", 1).try_cast("date")
