"""Pass a caller's columns through an operator without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def stash_columns(
    df: DataFrame, **inputs: Column
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename existing columns to temporary aliases and add ``inputs``. Return the DataFrame and a restore function.

    ``restore(work_df, *names, **expressions)`` selects the original columns, followed by the operator's outputs.
    An output replaces any original column of the same name, ignoring the original's case.
    """
    alias_to_name = {f"_carried{i}": name for i, name in enumerate(df.columns)}

    def restore(work_df: DataFrame, *names: str, **expressions: Column) -> DataFrame:
        output_columns = {name: col(name) for name in names}
        output_columns |= {
            name: value.alias(name) for name, value in expressions.items()
        }
        original_columns = {
            name.lower() if name.lower() in output_columns else alias: col(alias).alias(
                name
            )
            for alias, name in alias_to_name.items()
        }
        return work_df.select(*(original_columns | output_columns).values())

    return df.select("*", *inputs.values()).toDF(*alias_to_name, *inputs), restore
