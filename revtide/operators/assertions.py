"""Data quality assertions: find failing rows, or count failures for many assertions in one pass."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions.conditions import sql_text
from revtide.operators.rows import OCCURRENCES, union_all
from revtide.operators.sizing import repartition_and_aggregate, estimate_num_partitions
from revtide.operators.skew import splittable_join


class KeyProjection(NamedTuple):
    """The key columns that an assertion selects from a model's rows matching ``condition``."""

    model: str
    condition: str
    columns: tuple[str, ...]
    is_parent: bool = False


@dataclass(frozen=True)
class Assertion:
    """Base class for a data quality check on a model's column."""

    model: str
    column: str

    check_name: ClassVar[str]
    # The metric over the projected keys to report as the failure count; see ``count_failures``.
    tally: ClassVar[str]

    def probes(self) -> Iterator[KeyProjection]:
        yield KeyProjection(self.model, f"`{self.column}` IS NOT NULL", (self.column,))


@dataclass(frozen=True)
class NotNull(Assertion):
    """Asserts that the column contains no nulls."""

    check_name = "not_null"
    tally = "unmatched_rows"

    def probes(self) -> Iterator[KeyProjection]:
        yield KeyProjection(self.model, f"`{self.column}` IS NULL", ())


@dataclass(frozen=True)
class Unique(Assertion):
    """Asserts that the column has no duplicate values, ignoring nulls."""

    check_name = "unique"
    tally = "repeated_keys"


@dataclass(frozen=True)
class UniqueCombination(Assertion):
    """Asserts that the comma-separated columns form a unique key, treating nulls as equal."""

    check_name = "unique_combination"
    tally = "repeated_keys"

    def probes(self) -> Iterator[KeyProjection]:
        yield KeyProjection(self.model, "true", tuple(self.column.split(",")))


@dataclass(frozen=True)
class AcceptedValues(Assertion):
    """Asserts that every non-null value exactly matches one of ``accepted``."""

    accepted: tuple[str, ...]

    check_name = "accepted_values"
    tally = "distinct_keys"

    def probes(self) -> Iterator[KeyProjection]:
        accepted_sql = ", ".join(map(sql_text, self.accepted))
        yield KeyProjection(
            self.model, f"`{self.column}` NOT IN ({accepted_sql})", (self.column,)
        )


@dataclass(frozen=True)
class Relationship(Assertion):
    """Asserts that every non-null value is in the ``parent`` column of the same name and type."""

    parent: str

    check_name = "relationships"
    tally = "unmatched_rows"

    def probes(self) -> Iterator[KeyProjection]:
        (child,) = super().probes()
        yield child
        yield child._replace(model=self.parent, is_parent=True)


def count_failures(
    models: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> DataFrame:
    """Return one row per assertion, with its number of ``failures`` and its ``status``.

    Each model is scanned once, and all assertions share one aggregation. Foreign keys are checked
    by grouping child and parent keys together, which avoids a join that a hot key could skew.
    A model's rows are weighted by its ``occurrences`` column, if it has one.
    """
    projections_by_model = defaultdict(list)
    for assertion_index, assertion in enumerate(assertions):
        for projection in assertion.probes():
            projections_by_model[projection.model].append((assertion_index, projection))
    metrics = (
        union_all(
            _project_keys(models[model], projections)
            for model, projections in projections_by_model.items()
        )
        .groupBy("number", "id", "text")
        .agg(F.expr("sum(weight) AS n_rows"), F.expr("bool_or(is_parent) AS matched"))
        .groupBy("number")
        .agg(F.expr("""map('unmatched_rows', sum(IF(matched, 0, n_rows)),
                       'repeated_keys', count_if(n_rows > 1),
                       'distinct_keys', count(*)) AS tallies"""))
    )
    assertion_metadata = pa.table(
        {
            "number": range(len(assertions)),
            "model": [assertion.model for assertion in assertions],
            "check_name": [assertion.check_name for assertion in assertions],
            "column_name": [assertion.column for assertion in assertions],
            "tally": [assertion.tally for assertion in assertions],
        }
    )
    # Safe to broadcast: there is at most one row of metrics per assertion.
    return (
        metrics.sparkSession.createDataFrame(assertion_metadata)
        .join(F.broadcast(metrics), "number", "left")
        .selectExpr(
            "model",
            "check_name",
            "column_name",
            "coalesce(tallies[tally], 0) AS failures",
        )
        .withColumn("status", F.expr("IF(failures = 0, 'pass', 'fail')"))
    )


def find_failing_rows(
    models: Mapping[str, DataFrame], assertion: Assertion
) -> DataFrame:
    """Return the model's rows that fail a not-null, unique or relationship assertion."""
    rows = models[assertion.model]
    column = assertion.column
    match assertion:
        case NotNull():
            return rows.filter(F.col(column).isNull())
        case Unique():
            duplicate_keys = find_duplicate_values(rows, column).select(
                F.col("value").alias(column)
            )
            return splittable_join(rows, duplicate_keys, [column], "left_semi")
        case Relationship(parent=parent):
            return find_orphan_rows(rows, column, models[parent])
    raise ValueError(f"the offenders of {assertion.check_name} are values, not rows")


def find_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_names_sql = ", ".join(
        f"IF(`{column}` IS NULL, '{column}', NULL)" for column in columns
    )
    rows_with_nulls = rows.filter(
        " OR ".join(f"`{column}` IS NULL" for column in columns)
    )
    return rows_with_nulls.withColumn(
        "column_name", F.expr(f"explode(array_compact(array({null_names_sql})))")
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its row count, ``n_rows``."""
    non_null_rows = rows.dropna(subset=[column])
    count_values = partial(_value_counts, column=column)
    return repartition_and_aggregate(
        non_null_rows, [column], count_values, estimate_num_partitions(rows)
    ).filter("n_rows > 1")


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted`` with its row count, ``n_rows``."""
    return _value_counts(rows.filter(~F.col(column).isin(*accepted)), column)


def find_orphan_rows(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null foreign key ``column`` matches no parent row."""
    parent_keys = parent_df.select(column).distinct()
    return splittable_join(
        child_df.dropna(subset=[column]), parent_keys, [column], "left_anti"
    )


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(F.col(column).alias("value")).agg(F.expr("count(*) AS n_rows"))


def _project_keys(
    rows: DataFrame, projections: Sequence[tuple[int, KeyProjection]]
) -> DataFrame:
    """Emit one row per input row and matching projection, encoding its key as ``id``, ``text``."""
    dtypes = dict(rows.dtypes)
    stack_args = []
    for assertion_index, projection in projections:
        id_column = next(
            (name for name in projection.columns if dtypes[name] == "bigint"), None
        )
        other_columns = [
            f"`{name}`" for name in projection.columns if name != id_column
        ] or ["NULL"]
        text_expr = (
            other_columns[0]
            if len(other_columns) == 1
            else f"to_json(struct({', '.join(other_columns)}))"
        )
        stack_args += [
            f"IF({projection.condition}, {assertion_index}, NULL)",
            f"`{id_column}`" if id_column else "CAST(NULL AS BIGINT)",
            f"CAST({text_expr} AS STRING)",
            str(projection.is_parent),
        ]
    return rows.selectExpr(
        f"{OCCURRENCES if OCCURRENCES in dtypes else '1L'} AS weight",
        f"stack({len(projections)}, {', '.join(stack_args)}) AS (number, id, text, is_parent)",
    ).filter("number IS NOT NULL")
