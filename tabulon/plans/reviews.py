"""Reviews of suspected secrets: repeated and conflicting verdicts settled into one label each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import table


def settle_verdicts(reviews: DataFrame) -> DataFrame:
    """finding_id, votes and is_secret by majority of the reviewers, of whom each has one vote, the latest.

    A verdict that is neither 'secret' nor 'not secret' is no vote, and withdraws the reviewer's earlier ones. Without
    a majority is_secret is NULL.
    """
    latest = reviews.groupBy("finding_id", "reviewer").agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    verdict = F.lower(F.trim("verdict"))
    vote = F.when(verdict == "secret", 1).when(verdict == "not secret", -1)
    totals = latest.groupBy("finding_id").agg(F.count(vote).alias("votes"), F.sum(vote).alias("balance"))
    return totals.select("finding_id", "votes", F.when(F.col("balance") != 0, F.col("balance") > 0).alias("is_secret"))


def labelled_secret_findings(findings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every finding with its context, candidate, number of votes and label."""
    return findings.join(settle_verdicts(reviews), "finding_id", "left").select(
        "finding_id", "context", "candidate", F.coalesce("votes", F.lit(0)).cast("long").alias("votes"), "is_secret")


def run_labelled_secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_secret_findings(table(spark, base_dir, "secret_findings"), table(spark, base_dir, "secret_reviews"))


LABELLED_SECRET_FINDINGS_SQL = """WITH ranked AS (SELECT *, row_number() OVER (
  PARTITION BY finding_id, reviewer ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS place FROM secret_reviews),
v AS (SELECT finding_id, count(*) FILTER (lower(trim(verdict)) = 'secret') AS yes,
             count(*) FILTER (lower(trim(verdict)) = 'not secret') AS no FROM ranked WHERE place = 1 GROUP BY 1)
SELECT f.finding_id, context, candidate, coalesce(yes + no, 0) AS votes,
  CASE WHEN yes > no THEN true WHEN yes < no THEN false END AS is_secret
FROM secret_findings f LEFT JOIN v ON f.finding_id = v.finding_id"""
