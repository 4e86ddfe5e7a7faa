"""Values that must come out exactly: awkward text through files, patterns at line ends, equal points, and sums that do
not depend on how the rows are spread."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tabulon.functions.calendar import parse_day_minute
from tabulon.functions.geo import cosine_law_km
from tabulon.functions.text import clean_words
from tabulon.plans.articles import read_pages_xml
from tabulon.plans.football import league_table, match_results
from tabulon.plans.sales import monthly_sales
from tabulon.plans.weather import station_mean_peak
from tabulon.session import fresh_dir


def test_white_space_text_survives_xml_and_large_files_are_split(spark):
    folder = fresh_dir(spark, "blank-xml")
    os.makedirs(folder)
    with open(f"{folder}/pages.xml", "w") as f:
        f.write("<pages>" + "".join(f"<page><id>{i}</id><title>T</title><revision><text> \n\t</text></revision></page>" for i in range(2000)) + "</pages>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        pages = read_pages_xml(spark, folder)
        assert pages.select(F.spark_partition_id()).distinct().count() > 1
        assert [tuple(r) for r in pages.groupBy("revision.text._VALUE").count().collect()] == [(" \n\t", 2000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_patterns_do_not_accept_a_trailing_line_end(spark):
    row = spark.createDataFrame([("plain words\u0085 other ", "01.02.2015\n", "10:00")], "t string, d string, h string").select(
        clean_words(F.col("t")).alias("words"), parse_day_minute(F.col("d"), F.col("h")).alias("time")).first()
    assert row.words == ["plain"] and row.time is None


def test_equal_points_are_zero_apart(spark):
    points = spark.range(2000).select((F.rand(1) * 180 - 90).alias("lat"), (F.rand(2) * 360 - 180).alias("lon"))
    assert points.agg(F.max(cosine_law_km(*[F.col(c) for c in ("lat", "lon", "lat", "lon")]))).first()[0] == 0


def test_the_peak_is_marked_for_every_partitioning(spark):
    rows = [("a", 0.1 * i) for i in range(1, 900)]
    obs = spark.createDataFrame(rows + [("b", 1.0)], "station_id string, max_temp_c double")
    for parts in (1, 3, 7):
        assert {r.station_id: r.is_peak for r in station_mean_peak(obs.repartition(parts)).collect()} == {"a": True, "b": False}


def test_league_table_of_two_matches(spark):
    events = [(1, 1, "X", "Y", "Shot", "X", ["Goal"]), (1, 1, "X", "Y", "Shot", "X", ["Goal"]), (2, 1, "X", "Y", "Save attempt", "Y", ["Goal"]),
              (3, 2, "Y", "X", "Pass", "Y", []), (4, 1, "X", "Y", "Shot", "Y", ["Own goal"])]
    frame = spark.createDataFrame([("s", "c", *e) for e in events], "season string, competition string, eventId long, matchId long, "
                                  "homeTeam string, awayTeam string, event string, eventTeam string, tags array<string>")
    table = league_table(match_results(frame, None)).orderBy("rank").collect()
    assert [tuple(r)[2:] for r in table] == [(1, "X", 2, 1, 1, 0, 2, 0, 4), (2, "Y", 2, 0, 1, 1, 0, 2, 1)]


def test_monthly_change_needs_the_month_before(spark):
    lines = spark.createDataFrame([("2017-01-05", "a", 1.5, 2), ("2017-02-01", "a", 1.0, 1), ("2017-04-01", "a", 2.0, 1), ("2017-03-01", "b", None, 1)],
                                  "orderDate string, productCategory string, productPrice double, productCount int")
    report = monthly_sales(lines.withColumn("orderDate", F.to_date("orderDate"))).orderBy("productCategory", "month").collect()
    assert [tuple(r) for r in report] == [("2017-01", "a", 3.0, None), ("2017-02", "a", 1.0, -2.0), ("2017-04", "a", 2.0, None), ("2017-03", "b", None, None)]


@pytest.mark.parametrize("given", [False, True])
def test_stored_tables_need_a_shared_folder(tmp_path, given):
    """A session of its own, started without any Spark defaults."""
    code = ("import sys; from tabulon.session import build_session, fresh_dir; "
            "print(fresh_dir(build_session('local[1]', checkpoint_dir=sys.argv[1] or None), 'x'))")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code, str(tmp_path) if given else ""], cwd=root, capture_output=True, text=True, timeout=120,
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root})
    assert (done.returncode == 0) == given
    assert (str(tmp_path) in done.stdout) if given else ("spark.checkpoint.dir" in done.stderr)
