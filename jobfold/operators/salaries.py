"""Monthly pay read from free text, and what open vacancies pay.

Everything is column expressions: one anchored pattern covers the readable
forms, so a text either gives all of its parts or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AMOUNT = r"(\d+|\d{1,3}(?: \d{3})+)"
SALARY = (
    rf"^ *(?:зарплата: *)?(?:от *{_AMOUNT} *до *{_AMOUNT}|от *{_AMOUNT}|до *{_AMOUNT}|{_AMOUNT} *[-–—] *{_AMOUNT}|{_AMOUNT})"
    r" *(тыс\.)? *(₽|руб\.|рублей|\$|€) *$"
)
#: Groups of the pattern that hold the lower and the upper amount; a single amount is both.
LOWER, UPPER = (1, 3, 5, 7), (2, 4, 6, 7)
MAX_INT = 2147483647


def with_bounds(captures: DataFrame) -> DataFrame:
    """Add ``salary_from, salary_to, currency``, read from ``salary_text``.

    A missing or unreadable text and an amount beyond an int give NULL in all
    three columns. No-break spaces count as spaces; ``тыс.`` means thousands.
    """
    text = F.lower(F.regexp_replace("salary_text", "[\\u00a0\\u202f]", " "))
    part = lambda group: F.regexp_extract(text, SALARY, group)
    found = captures.select(
        "*",
        F.concat(*[part(g) for g in LOWER]).alias("_low"), F.concat(*[part(g) for g in UPPER]).alias("_high"),
        F.when(part(8) != "", 1000).otherwise(1).alias("_times"), part(9).alias("_sign"),
    )
    amount = lambda c: F.regexp_replace(c, " ", "").try_cast("decimal(28,0)") * F.col("_times")
    fits = lambda c: (F.col(c) == "") | F.coalesce(amount(c) <= MAX_INT, F.lit(False))
    readable = (F.col("_sign") != "") & fits("_low") & fits("_high")
    currency = F.when(F.col("_sign") == "$", "USD").when(F.col("_sign") == "€", "EUR").otherwise("RUB")
    return found.select(
        *captures.columns,
        F.when(readable, amount("_low")).try_cast("int").alias("salary_from"),
        F.when(readable, amount("_high")).try_cast("int").alias("salary_to"),
        F.when(readable, currency).alias("currency"),
    )


def latest_pay(captures: DataFrame) -> DataFrame:
    """``source, link, pay``: monthly pay in roubles at each vacancy's latest capture, NULL if it tells none."""
    low, high = F.col("salary_from").cast("double"), F.col("salary_to").cast("double")
    pay = F.when(F.col("currency") == "RUB", F.coalesce((low + high) / 2, low, high))
    paid = with_bounds(captures).select("source", "link", "captured_at", "capture_id", pay.alias("pay"))
    return paid.groupBy("source", "link").agg(F.max(F.struct("captured_at", "capture_id", "pay")).alias("last")).select(
        "source", "link", "last.pay"
    )


def salary_mart(core: DataFrame, levels: DataFrame, directions: DataFrame, captures: DataFrame) -> DataFrame:
    """Open vacancies, those with pay, and pay quartiles per direction and level.

    A quartile is the smallest pay that at least that share of the group's pays
    does not exceed. Vacancies without a label form their own groups.
    """
    quartile = lambda q: F.expr(f"percentile_disc({q / 100}) within group (order by pay)").alias(f"p{q}")
    return (
        core.where(F.col("status") == "existing").select("vacancy_key", "source", "link")
        .join(levels.select("vacancy_key", "level_label"), "vacancy_key", "left")
        .join(directions.select("vacancy_key", "direction"), "vacancy_key", "left")
        .join(latest_pay(captures), ["source", "link"], "left")
        .groupBy("direction", "level_label")
        .agg(F.count("*").alias("vacancies"), F.count("pay").alias("with_pay"), *[quartile(q) for q in (25, 50, 75)])
    )
