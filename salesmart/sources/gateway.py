"""Typed values from all-text remote query exports.

An export arrives as a column list (name, declared type) and rows of text
cells.  Each (row, column) becomes one typed cell.  A column cannot hold
mixed types, so the value lands in the column of its family (int, float,
bool) and text that does not parse is kept verbatim in ``text_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import strip_ws

INT_TYPES = ("integer", "int", "bigint", "smallint", "tinyint")
FLOAT_TYPES = ("double", "float", "real", "decimal")
BOOL_TYPES = ("boolean", "bool")
TRUE_TOKENS = ("true", "t", "1", "yes")

_INT_TEXT = r"^[+-]?[0-9]+$"
_FLOAT_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf))$"


def typed_result(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per export row and declared column, with the cell parsed by its declared type.

    The join is on the export id; an export holds at most a page of rows, so no
    key can grow beyond that.
    """
    cols = columns.select("exec_id", "ordinal", "col_name", "col_type")
    cells = rows.select("exec_id", "row_no", "cells").join(cols, "exec_id", "inner")
    cell = F.try_element_at(F.col("cells"), F.col("ordinal"))
    t = F.lower(F.col("col_type"))
    text = strip_ws(F.col("cell"))
    empty = F.col("cell").isNull() | (F.col("cell") == "")
    int_ok = t.isin(*INT_TYPES) & text.rlike(_INT_TEXT) & text.try_cast("bigint").isNotNull()
    float_ok = t.isin(*FLOAT_TYPES) & text.rlike(_FLOAT_TEXT) & text.try_cast("double").isNotNull()
    is_bool = t.isin(*BOOL_TYPES)
    return (cells.withColumn("cell", F.when(F.col("ordinal") >= 1, cell))
            .select(
                "exec_id", "row_no", "ordinal", "col_name", "col_type",
                F.when(~empty & F.coalesce(int_ok, F.lit(False)), text.try_cast("bigint")).alias("int_value"),
                F.when(~empty & F.coalesce(float_ok, F.lit(False)), text.try_cast("double")).alias("float_value"),
                F.when(~empty & F.coalesce(is_bool, F.lit(False)),
                       F.lower(F.col("cell")).isin(*TRUE_TOKENS)).alias("bool_value"),
                F.when(~empty & ~F.coalesce(int_ok | float_ok | is_bool, F.lit(False)),
                       F.col("cell")).alias("text_value"),
            )
            .select("exec_id", "row_no", "ordinal", "col_name", "col_type",
                    F.col("int_value").cast("bigint"), F.col("float_value").cast("double"),
                    F.col("bool_value").cast("boolean"), F.col("text_value").cast("string")))
