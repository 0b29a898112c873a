"""Data quality checks that warehouse tables must pass before they are loaded."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from studiolake.functions.rates import zero_if_null
from studiolake.functions.shapes import explode_structs, build_struct, sum_columns
from studiolake.operators.skew import get_row_weight
from studiolake.sources.schemas import WAREHOUSE_SCHEMAS

log = logging.getLogger(__name__)

UNIQUE_KEY = "unique_key"
DATE_GAPS = "date_gaps"


@dataclass(frozen=True)
class ValidationSuite:
    """Validation rules for one table. Double columns are treated as rates and must be in [0, 1].

    Attributes:
        key: Columns that form the unique key. Nulls are treated as equal.
        required: Columns that must not be null.
        offences: SQL conditions that match invalid rows, keyed by check name. A null result passes.
        calendar: A date column that must contain consecutive dates, with no gaps or duplicates.
    """

    key: tuple[str, ...]
    required: tuple[str, ...]
    offences: Mapping[str, str] = field(default_factory=dict)
    calendar: str | None = None


VALIDATION_SUITES = {
    "dim_members": ValidationSuite(
        key=("member_id",),
        required=("member_id",),
        offences={"churn_date_consistent": "churn_date IS NOT NULL AND NOT churned"},
    ),
    "dim_classes": ValidationSuite(key=("class_id",), required=("class_id",)),
    "dim_trainers": ValidationSuite(key=("trainer_id",), required=("trainer_id",)),
    "dim_time": ValidationSuite(key=("date",), required=("date",), calendar="date"),
    "fact_bookings": ValidationSuite(
        key=("booking_id",),
        required=("booking_id", "member_id", "class_id"),
        offences={
            "booking_before_class": "booking_time > class_time",
            "status_domain": "status IS NULL OR status NOT IN ('attended', 'cancelled', 'no_show')",
            "flags_exclusive": "is_attended AND is_cancelled",
            "late_implies_cancelled": "is_late_cancel AND NOT is_cancelled",
        },
    ),
    "fact_activity_daily": ValidationSuite(
        key=("date", "member_id"),
        required=("date", "member_id"),
        offences={
            "components_sum": "(attended + cancelled + no_show = bookings) IS NOT TRUE"
        },
    ),
    "fact_class_sessions": ValidationSuite(
        key=("class_session_id",),
        required=("class_session_id", "class_id"),
        offences={"start_before_end": "start_time >= end_time"},
    ),
    "fact_member_activity_windowed": ValidationSuite(
        key=("member_id", "window_start", "window_type"),
        required=("member_id", "window_start"),
    ),
    "member_features_30d": ValidationSuite(
        key=("member_id",), required=("member_id", "cohort_month")
    ),
    "member_lifetime_summary": ValidationSuite(
        key=("member_id",),
        required=("member_id",),
        offences={"tenure_non_negative": "tenure_days < 0"},
    ),
    "member_engagement_features": ValidationSuite(
        key=("member_id",), required=("member_id",)
    ),
    "member_cohort_assignments": ValidationSuite(
        key=("member_id",), required=("member_id", "cohort_month")
    ),
}


def validate_table(table_name: str, df: DataFrame) -> DataFrame:
    """Run a table's validation suite in a single pass.

    Returns ``table_name``, ``check_name``, ``violations``, ``passed`` and ``table_rows``.
    """
    suite = VALIDATION_SUITES[table_name]
    conditions = _get_violation_conditions(table_name, df.columns)
    checks = [UNIQUE_KEY, *conditions]
    totals = _count_violations(df, suite.key, conditions)
    if suite.calendar:
        totals = totals.withColumn(
            DATE_GAPS, _count_date_duplicates_and_gaps(df, suite.calendar).scalar()
        )
        checks.append(DATE_GAPS)
    return totals.unpivot("table_rows", checks, "check_name", "violations").select(
        lit(table_name).alias("table_name"),
        "check_name",
        "violations",
        (col("violations") == 0).alias("passed"),
        "table_rows",
    )


def find_failing_keys(
    table_name: str, df: DataFrame, checks: Collection[str]
) -> DataFrame:
    """Return the keys that fail the given checks, with their violation counts.

    The table must have a single-column key. ``df`` needs only the columns those checks read, and
    may be pre-aggregated with row counts in a ``copies`` column.
    """
    (key_column,) = VALIDATION_SUITES[table_name].key
    all_conditions = _get_violation_conditions(
        table_name, WAREHOUSE_SCHEMAS[table_name]
    )
    conditions = {name: all_conditions[name] for name in checks if name != UNIQUE_KEY}
    if UNIQUE_KEY not in checks:
        df = df.filter(
            " OR ".join(f"({condition})" for condition in conditions.values())
        )
    return (
        _count_violations_per_key(df, [key_column], conditions)
        .unpivot(key_column, list(checks), "check_name", "violations")
        .filter(col("violations") > 0)
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            col(key_column).alias("row_id"),
            "violations",
        )
    )


def _get_violation_conditions(
    table_name: str, columns: Collection[str]
) -> dict[str, str]:
    """Return the SQL violation condition for each of a table's row-level checks."""
    suite = VALIDATION_SUITES[table_name]
    conditions = {f"not_null:{name}": f"`{name}` IS NULL" for name in suite.required}
    for name in (
        name
        for name, dtype in WAREHOUSE_SCHEMAS[table_name].items()
        if dtype == "double"
    ):
        if name in columns:
            conditions[f"range:{name}"] = (
                f"NOT isnan({name}) AND {name} NOT BETWEEN 0 AND 1"
            )
        else:
            log.warning(
                "%s has no column %s, so none of its values is out of range",
                table_name,
                name,
            )
            conditions[f"range:{name}"] = "false"
    return conditions | dict(suite.offences)


def _count_violations(
    df: DataFrame, key_columns: Collection[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Return a single row with ``table_rows`` and the violation count for each check.

    There is one group per key, so each holds a single count to keep the aggregation state small.
    An invalid row is counted a second time with a null key, grouped by the ``faults`` bitmask of
    the checks it failed.
    """
    check_bits = {name: 1 << index for index, name in enumerate(conditions)}
    mask_expr = sum(
        (
            when(expr(conditions[name]), bit).otherwise(0)
            for name, bit in check_bits.items()
        ),
        lit(0),
    )
    mask, row_count = col("faults"), col("rows")
    group_masks = when(mask == 0, array(mask)).otherwise(array(lit(0), mask))
    group_counts = (
        df.select(
            *key_columns, get_row_weight(df).alias("rows"), mask_expr.alias("faults")
        )
        .withColumn("faults", explode(group_masks))
        .groupBy(
            "faults", *[when(mask == 0, col(name)).alias(name) for name in key_columns]
        )
        .agg(*sum_columns("rows"))
    )
    count_exprs = {
        "table_rows": when(mask == 0, row_count),
        UNIQUE_KEY: when(mask == 0, row_count - 1),
    }
    count_exprs |= {
        name: when(mask.bitwiseAND(bit) != 0, row_count)
        for name, bit in check_bits.items()
    }
    return group_counts.agg(
        *[zero_if_null(F.sum(count)).alias(name) for name, count in count_exprs.items()]
    )


def _count_violations_per_key(
    df: DataFrame, key_columns: Collection[str], conditions: Mapping[str, str]
) -> DataFrame:
    row_weight = get_row_weight(df)
    return df.groupBy(*key_columns).agg(
        (F.sum(row_weight) - 1).alias(UNIQUE_KEY),
        *[
            F.sum(when(expr(condition), row_weight).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
    )


def _count_date_duplicates_and_gaps(df: DataFrame, column: str) -> DataFrame:
    """Count duplicate dates and gaps without sorting.

    Each run of consecutive dates is followed by a missing day, and every run except the last ends
    in a gap, so the gap count is the number of those missing days minus one.
    """
    markers = explode_structs(
        build_struct(day=col(column), rows=1),
        build_struct(day=date_add(column, 1), rows=0),
    )
    daily_counts = (
        df.dropna(subset=column)
        .select(markers)
        .groupBy("day")
        .agg(*sum_columns("rows"))
    )
    duplicate_count = zero_if_null(F.sum(greatest(col("rows") - 1, lit(0))))
    gap_count = greatest(count_if(col("rows") == 0) - 1, lit(0))
    return daily_counts.agg(duplicate_count + gap_count)
