"""Spells of possession in football matches, by a table function that follows each half event by event."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import table

#: Events that show that their team has the ball, and those that stop play.
WITH_BALL = ("Pass", "Free Kick", "Shot", "Others on the ball")
STOPS = ("Interruption", "Foul", "Offside")


class Spells:
    """Turns the events of one half, in order, into its spells of possession."""

    def __init__(self) -> None:
        self.spell, self.half, self.found = None, None, 0

    def _end(self) -> Iterator[tuple]:
        if self.spell:
            self.found += 1
            yield (*self.half, self.found, *self.spell)
            self.spell = None

    def eval(self, row: Row) -> Iterator[tuple]:
        self.half = row["matchId"], row["eventPeriod"]
        event, team, time = row["event"], row["eventTeam"], row["eventTime"]
        if event in STOPS or event in WITH_BALL and self.spell and self.spell[0] != team:
            yield from self._end()
        if event in WITH_BALL:
            _, start, _, passes, shot = self.spell or (team, time, time, 0, False)
            self.spell = team, start, time, passes + (event == "Pass"), shot or event == "Shot"

    def terminate(self) -> Iterator[tuple]:
        yield from self._end()


def possession_spells(events: DataFrame) -> DataFrame:
    """One row per spell: its team, first and last event's time, passes, and whether it holds a shot.

    A spell lasts until the other team has the ball, play stops or the half ends. Events are first reduced to those that
    matter, one per eventId. A half of a match is followed by one task.
    """
    follow = F.udtf(Spells, returnType="matchId long, eventPeriod string, spell int, team string, start_time double, "
                                       "end_time double, passes long, shot boolean")
    steps = (events.where(F.col("event").isin(*WITH_BALL, *STOPS))
             .select("eventId", "matchId", "eventPeriod", "event", "eventTeam", "eventTime").dropDuplicates(["eventId"]))
    return follow(steps.asTable().partitionBy("matchId", "eventPeriod").orderBy("eventTime", "eventId"))


def run_possession_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return possession_spells(table(spark, base_dir, "match_events"))


# A DuckDB statement of the same result, used by the tests.
POSSESSION_SPELLS_SQL = """WITH e AS (SELECT DISTINCT ON (eventId) * FROM match_events
  WHERE event IN ('Pass', 'Free Kick', 'Shot', 'Others on the ball', 'Interruption', 'Foul', 'Offside')),
s AS (SELECT *, event IN ('Interruption', 'Foul', 'Offside') AS stops,
  CASE WHEN event IN ('Interruption', 'Foul', 'Offside') THEN NULL ELSE eventTeam END AS holder FROM e),
b AS (SELECT *, holder IS DISTINCT FROM lag(holder) OVER w AS begins FROM s WINDOW w AS (PARTITION BY matchId, eventPeriod ORDER BY eventTime, eventId)),
r AS (SELECT *, sum((begins AND NOT stops)::INT) OVER (PARTITION BY matchId, eventPeriod ORDER BY eventTime, eventId) AS spell FROM b)
SELECT matchId, eventPeriod, spell::INT AS spell, any_value(eventTeam) AS team, min(eventTime) AS start_time, max(eventTime) AS end_time,
  count(*) FILTER (event = 'Pass') AS passes, bool_or(event = 'Shot') AS shot FROM r WHERE NOT stops GROUP BY 1, 2, 3"""
