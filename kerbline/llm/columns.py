"""Helpers for safely handling arbitrary column names in a caller's DataFrame."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it collides with no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return f"`{name.replace('`', '``')}`"
