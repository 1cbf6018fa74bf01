"""Unsold runs of nights between stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.calendar import assign_weeks
from staycast.operators.panel import KEY, collapse_availability


def stay_gaps(nights: DataFrame) -> DataFrame:
    """Unbroken runs of unbooked dates between booked ones: (code, gap_start, gap_end, nights).

    Only booked dates are compared, each with the one before it, so free time is
    never spelled out. An accommodation has at most one booked date per day,
    however many bookings it takes.
    """
    booked = nights.select("accommodation_code", "date").distinct()
    before = F.lag("date").over(Window.partitionBy("accommodation_code").orderBy("date"))
    return (booked.withColumn("_before", before).filter(F.datediff("date", "_before") > 1)
            .select("accommodation_code", F.date_add("_before", 1).alias("gap_start"), F.date_sub("date", 1).alias("gap_end"),
                    (F.datediff("date", "_before") - 1).cast("bigint").alias("nights")))


def sellable_gaps(nights: DataFrame, week_calendar: DataFrame, availability: DataFrame, blocked: DataFrame) -> DataFrame:
    """Gaps between stays with the number of their nights that were on sale and not blocked by the owner.

    A date is on sale if a calendar week that holds it has availability above 0.
    Gaps without such a night stay in with 0.
    """
    gaps = stay_gaps(nights)
    dates = gaps.select("accommodation_code", "gap_start", F.explode(F.sequence("gap_start", "gap_end")).alias("date"))
    on_sale = collapse_availability(availability).filter(F.col("availability") > 0).select(*KEY)
    sellable = (assign_weeks(dates, week_calendar).join(on_sale, KEY, "left_semi").select("accommodation_code", "gap_start", "date").distinct()
                .join(blocked.select("accommodation_code", "date"), ["accommodation_code", "date"], "left_anti")
                .groupBy("accommodation_code", "gap_start").agg(F.count(F.lit(1)).alias("sellable_nights")))
    return (gaps.join(sellable, ["accommodation_code", "gap_start"], "left")
            .select("accommodation_code", "gap_start", "gap_end", "nights", F.coalesce("sellable_nights", F.lit(0)).cast("bigint").alias("sellable_nights")))
