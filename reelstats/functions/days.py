"""Days a rental was held, and its SQL-callable form.

The elapsed time between rental and return is taken as signed days, hours and
minutes (seconds ignored) and rounded half away from zero at twelve hours.  The
whole computation is integer arithmetic on native Column expressions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .exact import round_half_away

MINUTES_PER_DAY = 24 * 60

SQL_FUNCTION_NAME = "rented_days_elapsed"


def elapsed_minutes(interval: Column) -> Column:
    """Signed whole minutes of a day-time interval; seconds are dropped."""
    day = F.extract(F.lit("DAY"), interval).cast("bigint")
    hour = F.extract(F.lit("HOUR"), interval).cast("bigint")
    minute = F.extract(F.lit("MINUTE"), interval).cast("bigint")
    return day * MINUTES_PER_DAY + hour * 60 + minute


def rented_days_elapsed(interval: Column) -> Column:
    """Whole days held: minutes / 1440 rounded half away from zero, as SMALLINT.

    NULL in gives NULL out.  Under ANSI mode a value beyond SMALLINT raises,
    like the declared column type of the report would.
    """
    minutes = elapsed_minutes(interval)
    return round_half_away(minutes, F.lit(MINUTES_PER_DAY)).cast("smallint")


def days_between(start: Column, end: Column) -> Column:
    """Whole days held between two zone-free timestamps."""
    return rented_days_elapsed(end - start)


def register_sql_function(spark: SparkSession) -> str:
    """Register ``rented_days_elapsed(interval) -> smallint`` for SQL callers.

    It is a temporary SQL function whose body is the same integer expression as
    :func:`rented_days_elapsed`, so SQL queries keep codegen.  Registering again
    replaces the earlier definition.
    """
    minutes = (
        "(CAST(extract(DAY FROM held) AS BIGINT) * 1440"
        " + extract(HOUR FROM held) * 60 + extract(MINUTE FROM held))"
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION_NAME}(held INTERVAL DAY TO SECOND)
        RETURNS SMALLINT
        RETURN CAST(
          CAST(sign({minutes}) AS BIGINT) * ((2 * abs({minutes}) + 1440) DIV 2880)
          AS SMALLINT)
        """
    )
    return SQL_FUNCTION_NAME
