"""Rules for payments in two places and for votes on suspected secrets, on small made-up rows."""

import datetime as dt
from tabulon.plans.reviews import labelled_secret_findings


def test_latest_vote_of_each_reviewer_counts(spark):
    day = dt.datetime(2024, 1, 1)
    findings = spark.createDataFrame([(i, "text", "key") for i in range(1, 6)], "finding_id long, context string, candidate string")
    reviews = spark.createDataFrame([
        (1, 1, "a", "secret", day), (1, 1, "a", "secret", day), (2, 1, "b", " Not Secret ", None), (3, 1, "b", "SECRET", day),
        (4, 2, "a", "secret", day), (5, 2, "a", None, day),
        (6, 3, "a", "secret", day), (7, 3, "b", "not secret", day),
        (8, 4, None, "not secret", None), (9, 99, "a", "secret", day),
    ], "review_id long, finding_id long, reviewer string, verdict string, reviewed_at timestamp")
    found = {r.finding_id: (r.votes, r.is_secret) for r in labelled_secret_findings(findings, reviews).collect()}
    assert found == {1: (2, True), 2: (0, None), 3: (2, None), 4: (1, False), 5: (0, None)}
