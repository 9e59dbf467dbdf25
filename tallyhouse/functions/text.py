"""String expressions. A space means U+0020 only, and lengths are in code points."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, translate, trim, when


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted Spark SQL identifiers."""
    return ", ".join(map(quoted, names))


def exceeds_width(column: str, width: int) -> Column:
    """Check whether the value is too long for a fixed-width column, ignoring trailing spaces."""
    return expr(f"length(rtrim({quoted(column)})) > {width}")


def pad_to_width(column: str, width: int) -> Column:
    """Right-pad the value with spaces, as a fixed-width column stores it.

    A value that is too long only loses its trailing spaces: truncating it could make two keys collide.
    """
    return expr(
        f"rpad({quoted(column)}, greatest({width}, length(rtrim({quoted(column)}))), ' ')"
    )


def fold_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase A-Z, returning null if the result is empty."""
    return nullif(
        translate(trim(text), string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def remap(code: Column, mapping: Mapping[str, str]) -> Column:
    """Replace codes in a single pass, so that replacements never chain."""
    remapped = code
    for old, new in mapping.items():
        remapped = when(code == old, new).otherwise(remapped)
    return remapped
