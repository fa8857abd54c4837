"""Report page extraction against a plain-Python reading of the same pages."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tablesync.functions import parse_report_time

_SHAPE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}) ([AaPp][Mm])$")


def parse(text):
    if text is None:
        return None
    m = _SHAPE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, ap = m.groups()
    h, mi = int(h), int(mi)
    if not (1 <= h <= 12 and 0 <= mi <= 59):
        return None
    h = h % 12 + (12 if ap.upper() == "PM" else 0)
    try:
        return dt.datetime(int(y), int(mo), int(d), h, mi)
    except ValueError:
        return None


def test_report_time_parsing(spark):
    # Made-up update times in the shapes the HR report produces, plus invalid ones.
    texts = ["2024-06-10 09:05 AM", "2024-6-9 1:05 pm", "2024-06-10 13:05 PM", "2024-06-10 00:05 AM",
             "2024-02-30 01:00 AM", "2024-06-10 9:5 Pm", "24-06-10 09:05 AM", "2024-06-10 09:05", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_report_time(F.col("t"))).collect()]
    assert got == [parse(t) for t in texts]
