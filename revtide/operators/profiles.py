"""Column profiling: row, null and distinct counts from a single scan of each table."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.operators.rows import union_all

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per table and column, plus total length for strings.

    IDs account for most distinct values, so bigints are packed into bitmaps of 64 consecutive
    values and a run of IDs shuffles as only a few rows. Other values take one row each.
    """
    input_dtypes = (dtype for df in tables.values() for _, dtype in df.dtypes)
    dtypes = sorted({"bigint", "string", *input_dtypes})
    value_columns = {dtype: f"value_{index}" for index, dtype in enumerate(dtypes)}
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        unpivoted_dfs.append(_unpivot_columns(df, len(column_metadata), value_columns))
        for name, dtype in df.dtypes:
            column_metadata.append(
                {
                    "slot": len(column_metadata),
                    "table": table,
                    "column": name,
                    "kind": dtype,
                }
            )
    is_null_sql = " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    bigint_column = value_columns["bigint"]
    stats = (
        union_all(unpivoted_dfs)
        .withColumn(
            "bit",
            F.expr(f"shiftleft(1L, CAST(coalesce({bigint_column} & 63, 0) AS INT))"),
        )
        .withColumn(bigint_column, F.shiftright(bigint_column, 6))
        .groupBy("slot", *value_columns.values())
        .agg(
            F.expr("count(*) AS n"),
            F.expr("bit_or(bit) AS word"),
            F.expr(f"{is_null_sql} AS missing"),
        )
        .groupBy("slot")
        .agg(
            F.expr("sum(n) AS cells"),
            F.expr("sum(IF(missing, n, 0)) AS nulls"),
            F.expr("sum(IF(missing, 0, bit_count(word))) AS different"),
            F.expr(f"sum(n * length({value_columns['string']})) AS characters"),
        )
    )
    # Safe to broadcast: there is at most one row of statistics per column.
    return (
        stats.sparkSession.createDataFrame(pa.Table.from_pylist(column_metadata))
        .join(F.broadcast(stats), "slot", "left")
        .selectExpr(
            "table AS table_name",
            "column AS column_name",
            "coalesce(cells, 0) AS row_count",
            "coalesce(nulls, 0) AS null_count",
            "coalesce(different, 0) AS distinct_count",
            "IF(kind = 'string', coalesce(characters, 0), NULL) AS text_length",
        )
    )


def compute_approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column.

    Input rows are not shuffled. Values are hashed first because the HyperLogLog sketch supports
    only some types and ignores empty strings.
    """
    hash_exprs = (
        f"IF(`{c}` IS NULL, NULL, xxhash64(`{c}`)) AS `{c}`" for c in df.columns
    )
    stats_sql = ", ".join(
        f"""named_struct(
            'column_name', '{c}',
            'row_count', count(*),
            'null_count', count(*) - count(`{c}`),
            'distinct_estimate', hll_sketch_estimate(hll_sketch_agg(`{c}`, {SKETCH_PRECISION})))"""
        for c in df.columns
    )
    return df.selectExpr(*hash_exprs).selectExpr(f"inline(array({stats_sql}))")


def _unpivot_columns(
    df: DataFrame, start_index: int, value_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per cell, with its column index (``slot``) and one value column per type.

    Preserving the types is about twice as fast as casting every value to a string.
    """
    stack_args = []
    for column_index, (name, column_dtype) in enumerate(df.dtypes, start_index):
        value_exprs = (
            f"`{name}`" if dtype == column_dtype else f"CAST(NULL AS {dtype})"
            for dtype in value_columns
        )
        stack_args += [str(column_index), *value_exprs]
    aliases = ", ".join(value_columns.values())
    return df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (slot, {aliases})"
    )
