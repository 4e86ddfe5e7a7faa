"""Readers on files written here: payment feeds keep text exactly, the XML dump reader keeps whitespace."""

import os

from pyspark.sql import functions as F

from tabulon.plans.articles import read_pages_xml
from tabulon.session import fresh_dir


def test_xml_pages_read_recursively_with_text_untouched(spark):
    root = fresh_dir(spark, "xml")
    os.makedirs(f"{root}/a/b")
    # Made-up page records for the test.
    text = "  Ålvik\tsaw &lt;snow&gt;\n\nin  May  "
    with open(f"{root}/a/one.xml", "w") as f:
        f.write(f"<pages><page><id>1</id><title>One</title><revision><timestamp>2024-05-01T10:00:00</timestamp>"
                f"<text>{text}</text></revision></page></pages>")
    with open(f"{root}/a/b/two.xml", "w") as f:
        f.write("<pages><page><id>2</id><title>Two</title></page><page><id>2</id><title>Two</title></page></pages>")
    df = read_pages_xml(spark, root)
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2, 2]
    assert rows[0].revision.text._VALUE == "  Ålvik\tsaw <snow>\n\nin  May  "
    assert rows[1].revision is None
    assert df.schema["revision"].dataType.simpleString().startswith("struct<timestamp:timestamp_ntz")
    assert df.filter(F.col("title") == "Two").count() == 2
