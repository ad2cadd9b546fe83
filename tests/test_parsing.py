"""Text that only looks like an amount, a date or JSON."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions.parsing import is_json, to_count, to_instant, to_money, written_date


def test_odd_text_is_not_accepted(spark):
    rows = [("12.34\n", "7\n", "2025-08-01T00:00:00Z\n", "2025"), ("12.34", "7", "2025-08-01T00:00:00Z", "2025-08-01 10:00")]
    frame = spark.createDataFrame(rows, "a string, n string, t string, d string")
    bad, good = frame.select(to_money("a").isNull(), to_count("n").isNull(), to_instant("t").isNull(),
                             written_date("d").isNull()).collect()
    assert all(bad) and not any(good)


def test_json_is_one_whole_value(spark):
    whole = ['{"a":1}', '{"a":1,"a":2}', ' {"a":1}\n', "null", "[1,2]", "[]"]
    broken = ['{"a":1} tail', '{"a":1},{"b":2}', '{"a":', "", '{"a":1}]', '{"a":1}] x', '{"a":1},0]', '{"a":1},0', '{"a":1}}', "]", "["]
    texts = dict.fromkeys(whole, True) | dict.fromkeys(broken, False)
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in frame.select("t", is_json("t").alias("ok")).collect()} == texts
    assert frame.select(is_json(F.lit(None).cast("string"))).first()[0] is False
