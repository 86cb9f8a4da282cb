"""Calendar attributes and the Portuguese month and weekday labels of the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Month names, January to December, as stored in dim_date.month_name.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Weekday names, Monday to Sunday, as stored in dim_date.day_name.
DAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")


def month_name(month: Column, names: tuple[str, ...] = MONTH_NAMES) -> Column:
    """The label of a month number 1 to 12."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), month)


def day_name(d: Column, names: tuple[str, ...] = DAY_NAMES) -> Column:
    """The label of a date's weekday, Monday first."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(d) + 1)


def date_key(d: Column) -> Column:
    """The calendar surrogate key yyyymmdd, stable and ordered like the dates."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def calendar_days(spark: SparkSession, start: date, end: date,
                  month_names: tuple[str, ...] = MONTH_NAMES,
                  day_names: tuple[str, ...] = DAY_NAMES) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; no rows if start > end.

    The days come from ``spark.range``, so a long range is generated in
    parallel rather than exploded from a single row.
    """
    n_days = (end - start).days + 1
    days = spark.range(0, max(n_days, 0)).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(F.month(d), month_names).alias("month_name"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofmonth(d).alias("day"),
        day_name(d, day_names).alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )
