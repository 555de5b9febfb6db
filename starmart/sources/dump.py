"""Reading a SQL dump of single-line INSERT statements as typed rows, without executing it.

Each line ``INSERT INTO `table` (`c1`, `c2`, ...) VALUES (v1, v2, ...);`` is
parsed on the executors with built-in string functions: the column list and
the value list are cut out by one pattern, values are split into tokens
(quoted strings with doubled quotes, or bare words), and each token is cast
to the declared type with ``try_cast``.  Lines of the table that do not parse
or cast go to the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERT_PATTERN = r"^\s*INSERT INTO `([^`]+)` \((.*?)\) VALUES \((.*)\);?\s*$"
# A value: a quoted string (quotes inside doubled), or a run of non-separators.
TOKEN_PATTERN = r"'(?:[^']++|'')*+'|[^,\s]+"

QUOTE = "'"


def _sql_value(tok: str) -> str:
    """SQL for a token's text: bare NULL gives NULL; quotes are removed and undoubled.

    A quoted 'NULL' is the text NULL, not a NULL value.
    """
    q = QUOTE * 2          # a quote inside a SQL string literal
    qq = QUOTE * 4         # two quotes inside a SQL string literal
    return (f"CASE WHEN {tok} IS NULL OR {tok} = 'NULL' THEN NULL "
            f"WHEN startswith({tok}, '{q}') "
            f"THEN replace(substring({tok}, 2, length({tok}) - 2), '{qq}', '{q}') "
            f"ELSE {tok} END")


def _worked_out(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows.select(*columns)`` with each column computed once a row.

    Later filters and columns would otherwise repeat the whole parsing wherever
    they name a parsed column.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


def parse_inserts(lines: DataFrame, table: str, schema: T.StructType,
                  text_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(rows of ``table`` typed by ``schema``, rejects with line and reason).

    Only lines naming ``table`` are considered; comments, blank lines and
    other tables' lines are skipped.  A line is rejected as 'unparsable'
    (no INSERT shape, or column and value counts differ), 'unknown_column',
    or 'bad_value' (a non-NULL value that does not cast to its column type).
    """
    pat = INSERT_PATTERN
    x = lines.select(F.col(text_col).alias("line")).where(
        F.col("line").contains(f"INSERT INTO `{table}`"))
    x = _worked_out(
        x, F.col("line"),
        F.regexp_extract("line", pat, 1).alias("tbl"),
        F.transform(F.split(F.regexp_extract("line", pat, 2), r",\s*"),
                    lambda c: F.regexp_replace(F.trim(c), "`", "")).alias("names"),
        F.regexp_extract_all(F.regexp_extract("line", pat, 3), F.lit(TOKEN_PATTERN), 0).alias("tokens"))
    x = x.withColumn("ok_shape", (F.col("tbl") == table)
                     & (F.size("names") == F.size("tokens")) & (F.size("names") > 0))
    x = _worked_out(x, F.col("line"), F.col("ok_shape"), F.col("names"),
                    F.when(F.col("ok_shape"), F.map_from_arrays("names", "tokens")).alias("m"))
    known = ", ".join(f"'{f.name}'" for f in schema.fields)
    x = _worked_out(x, F.col("line"), F.col("ok_shape"),
                    F.expr(f"size(array_except(names, array({known}))) > 0").alias("unknown"),
                    F.expr(f"transform(transform(array({known}), c -> m[c]), t -> {_sql_value('t')})").alias("texts"))

    out_cols, cast_failed = [], F.lit(False)
    for i, f in enumerate(schema.fields):
        value = f"try_cast(texts[{i}] AS {f.dataType.simpleString()})"
        out_cols.append(F.expr(value).alias(f.name))
        cast_failed = cast_failed | F.expr(f"texts[{i}] IS NOT NULL AND {value} IS NULL")

    reason = (F.when(~F.col("ok_shape"), F.lit("unparsable"))
              .when(F.col("unknown"), F.lit("unknown_column"))
              .when(cast_failed, F.lit("bad_value")))
    parsed = x.select("line", reason.alias("reason"), *out_cols)
    rows = parsed.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    rejects = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    return rows, rejects
