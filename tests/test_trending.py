import datetime as dt
import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from reelrank.plans.warehouse import open_warehouse
from reelrank.streaming.trending import _trend_writer

START = dt.date(2026, 3, 1)


def test_lists_follow_late_and_repeated_records(spark):
    """Made-up records in batches out of order, with a quiet month between them and one batch sent twice."""
    rng = random.Random(6)
    days = [*range(0, 12), *range(50, 60)]
    rows = [(f"u{rng.randrange(25)}", rng.randrange(8), START + dt.timedelta(rng.choice(days))) for _ in range(400)]
    rows.sort(key=lambda r: r[2])
    late, rest = rows[::9], [r for i, r in enumerate(rows) if i % 9]
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    write = _trend_writer(wh, 3)
    for i, batch in enumerate([rest[100:200], rest[200:], rest[:100], late[:20], late[20:], late[20:]]):
        events = spark.createDataFrame(batch, "user_name string, anime_id int, dt date")
        body = F.to_json(F.struct("user_name", "anime_id", F.lit(5).alias("score"), F.lit(2).alias("status")))
        write(events.select(
            F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("topic_offset"),
            body.cast("binary").alias("value"), F.col("dt").cast("timestamp").alias("created_at")), i)
    want = []
    for day in (START + dt.timedelta(i) for i in range(60)):
        now, before = defaultdict(set), defaultdict(set)
        for user, title, d in rows:
            if 0 <= (day - d).days < 14:
                (now if (day - d).days < 7 else before)[title].add(user)
        grown = sorted((len(before[t]) - len(now[t]), t) for t in list(now) if len(now[t]) > len(before[t]))
        want += [(day, i + 1, t, len(now[t]), len(before[t])) for i, (_, t) in enumerate(grown[:3])]
    assert sorted(map(tuple, wh.table("trending").collect())) == want
