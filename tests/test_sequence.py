"""Neighbours and running counts across the pieces of a group cut by range partitioning."""

import random

from medledger.operators.sequence import PIECE, running_count, with_neighbors


def test_hot_group_cut_into_pieces_keeps_exact_neighbours(spark):
    # Made-up rows: one hot patient with most rows, a few small ones, repeated dates, a NULL value.
    rng = random.Random(5)
    rows = [("H", "hot", rng.randrange(0, 400), f"e{i:04d}", rng.choice([None, 1.0, 2.0])) for i in range(600)]
    rows += [("H", f"p{j}", rng.randrange(0, 50), f"s{j}-{i}", 1.0) for j in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "hs string, pid string, d long, eid string, v double")
    group, order = ["hs", "pid"], ["d", "eid"]
    out = with_neighbors(df, group, order, ["eid", "v"], partitions=7)
    assert out.where("pid = 'hot'").select(PIECE).distinct().count() > 1
    counted = running_count(out.withColumn("f", (out["v"].isNull()).cast("int")), group, order, "f", "nulls")
    got = {r.eid: (r.prev_eid, r.next_eid, r.prev_v, r.next_v, r.nulls) for r in counted.collect()}

    want = {}
    by_group = {}
    for r in rows:
        by_group.setdefault((r[0], r[1]), []).append(r)
    for members in by_group.values():
        members.sort(key=lambda r: (r[2], r[3]))
        seen = 0
        for i, r in enumerate(members):
            prev = members[i - 1] if i else None
            nxt = members[i + 1] if i + 1 < len(members) else None
            seen += r[4] is None
            want[r[3]] = (prev and prev[3], nxt and nxt[3], prev[4] if prev else None, nxt[4] if nxt else None, seen)
    assert got == want
