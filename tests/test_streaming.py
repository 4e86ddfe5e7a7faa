"""The daily sales stream over files written here: equals the batch result, also across a restart."""

import os

from tabulon.plans.sales import daily_sales
from tabulon.session import fresh_dir
from tabulon.streaming.daily_sales import (SALES_SCHEMA, read_daily_sales, read_leaderboard, start_daily_sales,
                                           start_leaderboard)

# Made-up order lines: a late line for an old day, a NULL count, a return and a NULL price.
LINES = [
    "o1;2020-01-01;p1;Pen;Office;1.10;3",
    "o2;2020-01-02;p2;Ink;Office;2.05;1",
    "o3;2020-01-02;p1;Pen;Office;1.10;",
    "o4;2020-01-03;p3;Pad;Office;0.35;-2",
    "o5;2020-01-01;p2;Ink;Office;2.05;4",
    "o6;2020-01-04;p4;Cup;Home;;1",
]


def _write(folder, i, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"chunk-{i:03d}.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")


def _batch(spark, src):
    lines = spark.read.schema(SALES_SCHEMA).options(sep=";", header="false").csv(src)
    return sorted(tuple(r) for r in daily_sales(lines).collect())


def test_stream_restart_equals_batch(spark):
    src, out, ckpt = fresh_dir(spark, "src"), fresh_dir(spark, "out"), fresh_dir(spark, "ckpt")
    for i in range(3):
        _write(src, i, LINES[2 * i: 2 * i + 1])
    first = start_daily_sales(spark, src, ckpt, out, available_now=True)
    first.awaitTermination()
    assert first.exception() is None
    for i in range(3):
        _write(src, 3 + i, LINES[2 * i + 1: 2 * i + 2])
    second = start_daily_sales(spark, src, ckpt, out, available_now=True)
    second.awaitTermination()
    got = sorted(tuple(r) for r in read_daily_sales(spark, out).collect())
    assert got == _batch(spark, src)
    assert dict((r[0].isoformat(), r[1]) for r in got)["2020-01-01"] == 11.5


def test_leaderboard_is_queryable_and_ranked(spark):
    src, ckpt = fresh_dir(spark, "src"), fresh_dir(spark, "ckpt")
    for i, line in enumerate(LINES):
        _write(src, i, [line])
    q = start_leaderboard(spark, src, ckpt, "test_board", k=2, available_now=True)
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM test_board").collect()[0].n == 2
    board = read_leaderboard(spark, "test_board").orderBy("rank").collect()
    assert [r.rank for r in board] == [1, 2]
    assert [r.orderDate.isoformat() for r in board] == ["2020-01-01", "2020-01-02"]
    assert board[0].totalCount == 7 and board[1].totalSales == 2.05


def test_state_partitions_leave_the_session_setting_alone(spark):
    src, out, ckpt = fresh_dir(spark, "src"), fresh_dir(spark, "out"), fresh_dir(spark, "ckpt")
    _write(src, 0, LINES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = start_daily_sales(spark, src, ckpt, out, available_now=True, state_partitions=2)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(tuple(r) for r in read_daily_sales(spark, out).collect()) == _batch(spark, src)


def test_a_day_leaves_the_board_when_overtaken(spark):
    src, ckpt = fresh_dir(spark, "src"), fresh_dir(spark, "ckpt")
    _write(src, 0, ["o1;2020-02-01;p1;Pen;Office;5.00;1", "o2;2020-02-02;p1;Pen;Office;3.00;1"])
    q = start_leaderboard(spark, src, ckpt, "test_board_live", k=2)
    try:
        q.processAllAvailable()
        first = [r.orderDate.isoformat() for r in read_leaderboard(spark, "test_board_live").orderBy("rank").collect()]
        _write(src, 1, ["o3;2020-02-03;p1;Pen;Office;9.00;1", "o4;2020-02-02;p1;Pen;Office;4.00;1"])
        q.processAllAvailable()
        second = [r.orderDate.isoformat() for r in read_leaderboard(spark, "test_board_live").orderBy("rank").collect()]
    finally:
        q.stop()
    assert first == ["2020-02-01", "2020-02-02"]
    assert second == ["2020-02-03", "2020-02-02"]  # 2020-02-02 rose to 7.00; 2020-02-01 left the board
