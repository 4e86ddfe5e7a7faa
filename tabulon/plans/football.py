"""Football match events: scorers, appearances, results and wins.

Events are deduplicated by ``eventId`` (repeated rows are whole copies) after the season and event-type
filters and after projecting the few columns each question needs, so the deduplicating shuffle moves as
little as possible. Players are always identified by id, never by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.relational import arg_best, count_with_zeros, top_n_per_group
from tabulon.sources.tables import table

GOAL_EVENTS = ("Shot", "Free Kick")
SCORING_TAGS = ("Goal", "Own goal")
APPEARANCE_EVENTS = ("Shot", "Pass", "Free Kick", "Save attempt")


def has_tag(tag: str) -> Column:
    return F.array_contains(F.col("tags"), tag)


def season_events(events: DataFrame, season: str, cols: list[str], cond: Column | None = None) -> DataFrame:
    """Distinct events (by eventId) of one season, restricted to ``cond`` and to ``cols``."""
    ev = events.filter(F.col("season") == season)
    if cond is not None:
        ev = ev.filter(cond)
    return ev.select("eventId", *cols).dropDuplicates(["eventId"])


def player_names(players: DataFrame) -> DataFrame:
    return players.select(F.col("playerId").alias("player_id"),
                          F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("player"),
                          "birthArea")


def top_scorers(events: DataFrame, players: DataFrame, season: str = "2017-2018", k: int = 7,
                goal_events=GOAL_EVENTS, scoring_tags=SCORING_TAGS) -> DataFrame:
    """Per competition, the k players with most goal events; team = alphabetically first of their teams."""
    cond = (F.col("event").isin(*goal_events) & F.exists("tags", lambda t: t.isin(*scoring_tags))
            & ~has_tag("Goalkeeper") & (F.col("eventPlayerId") != 0))
    ev = season_events(events, season, ["competition", "eventPlayerId", "eventTeam"], cond)
    goals = (ev.groupBy("competition", F.col("eventPlayerId").alias("player_id"))
             .agg(F.count(F.lit(1)).alias("goals"), F.min("eventTeam").alias("team")))
    ranked = top_n_per_group(goals, ["competition"], [F.col("goals").desc(), F.col("player_id").asc()], k)
    return (ranked.join(player_names(players).drop("birthArea"), "player_id", "left")
            .select("competition", F.col("rank").cast("int"), "player_id", "player", "team", "goals"))


def appearances(events: DataFrame, season: str, min_events: int = 3, players: DataFrame | None = None) -> DataFrame:
    """Per (player, competition): matches in which the player had at least ``min_events`` counted events.

    With ``players`` given, only those ids are kept, before the events are deduplicated.
    """
    cond = F.col("event").isin(*APPEARANCE_EVENTS) & (F.col("eventPlayerId") != 0)
    ev = events.filter((F.col("season") == season) & cond)
    if players is not None:
        ev = ev.join(players.select(F.col("player_id").alias("eventPlayerId")), "eventPlayerId", "left_semi")
    ev = ev.select("eventId", "eventPlayerId", "matchId", "competition").dropDuplicates(["eventId"])
    per_match = (ev.groupBy("eventPlayerId", "competition", "matchId").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") >= min_events))
    return (per_match.groupBy(F.col("eventPlayerId").alias("player_id"), "competition")
            .agg(F.count(F.lit(1)).alias("matches")))


def player_appearances(events: DataFrame, players: DataFrame, season: str = "2017-2018", birth_area: str = "Kelkaia",
                       min_events: int = 3) -> DataFrame:
    """Matches appeared in by each player born in ``birth_area``, 0 for none."""
    roster = player_names(players).filter(F.col("birthArea") == birth_area).drop("birthArea")
    apps = appearances(events, season, min_events, roster)
    # a match belongs to one competition, so summing over competitions counts each match once
    per_player = apps.groupBy("player_id").agg(F.sum("matches").alias("matches"))
    return count_with_zeros(roster, per_player, ["player_id"], value="matches").select("player_id", "player",
                                                                                      "matches")


def multi_competition_players(events: DataFrame, players: DataFrame, season: str = "2018-2019",
                              min_matches: int = 10, min_events: int = 3) -> DataFrame:
    """Players whose two most-played competitions both reach ``min_matches`` appearances."""
    apps = appearances(events, season, min_events)
    top2 = top_n_per_group(apps, ["player_id"], [F.col("matches").desc(), F.col("competition").asc()], 2)
    wide = (top2.groupBy("player_id")
            .agg(F.max(F.when(F.col("rank") == 1, F.col("competition"))).alias("competition1"),
                 F.max(F.when(F.col("rank") == 1, F.col("matches"))).alias("matches1"),
                 F.max(F.when(F.col("rank") == 2, F.col("competition"))).alias("competition2"),
                 F.max(F.when(F.col("rank") == 2, F.col("matches"))).alias("matches2"))
            .filter(F.col("competition2").isNotNull() & (F.col("matches2") >= min_matches)))
    return (wide.join(player_names(players), "player_id")
            .select("player_id", "player", "birthArea", "competition1", "matches1", "competition2", "matches2"))


def match_results(events: DataFrame, season: str | None = "2017-2018") -> DataFrame:
    """Score and winner (NULL on a draw) of every match of one season, or of all.

    'Goal' counts for the event's team and 'Own goal' for the other side; save attempts are ignored. Only the few
    events with such a tag are freed of repeats; what names a match is the same in all of its events.
    """
    ev = events if season is None else events.filter(F.col("season") == season)
    home, away = F.col("eventTeam") == F.col("homeTeam"), F.col("eventTeam") == F.col("awayTeam")
    goal, own_goal = has_tag("Goal"), has_tag("Own goal")
    goals = (
        ev.filter((F.col("event") != "Save attempt") & (goal | own_goal))
        .select("eventId", "matchId", ((goal & home).cast("long") + (own_goal & away).cast("long")).alias("home"),
                ((goal & away).cast("long") + (own_goal & home).cast("long")).alias("away"))
        .dropDuplicates(["eventId"]).groupBy("matchId").agg(F.sum("home").alias("home"), F.sum("away").alias("away"))
    )
    matches = ev.groupBy("matchId").agg(*[F.min(c).alias(c) for c in ("season", "competition", "homeTeam", "awayTeam")])
    res = matches.join(goals, "matchId", "left").withColumns({
        "home_goals": F.coalesce("home", F.lit(0)).cast("long"), "away_goals": F.coalesce("away", F.lit(0)).cast("long")})
    winner = (F.when(F.col("home_goals") > F.col("away_goals"), F.col("homeTeam"))
              .when(F.col("away_goals") > F.col("home_goals"), F.col("awayTeam")))
    columns = ["matchId", "competition", "homeTeam", "awayTeam", "home_goals", "away_goals", winner.alias("winner")]
    return res.select(*columns, *(["season"] if season is None else []))


def league_table(results: DataFrame) -> DataFrame:
    """Standings of every season and competition from match results: three points for a win, one for a draw."""
    sides = [results.select("season", "competition", F.col(team).alias("team"), F.col("winner"), F.col(own).alias("own"), F.col(other).alias("other"))
             for team, own, other in (("homeTeam", "home_goals", "away_goals"), ("awayTeam", "away_goals", "home_goals"))]
    won, drawn = F.count_if(F.col("winner") == F.col("team")), F.count_if(F.col("winner").isNull())
    teams = sides[0].unionAll(sides[1]).groupBy("season", "competition", "team").agg(
        F.count("*").alias("played"), won.alias("won"), drawn.alias("drawn"), (F.count("*") - won - drawn).alias("lost"),
        F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"), (3 * won + drawn).alias("points"))
    order = Window.partitionBy("season", "competition").orderBy(
        F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for"), "team")
    return teams.select("season", "competition", F.row_number().over(order).alias("rank"), "team", "played", "won", "drawn", "lost",
                        "goals_for", "goals_against", "points")


def team_wins(results: DataFrame) -> DataFrame:
    return (results.filter(F.col("winner").isNotNull())
            .groupBy("competition", F.col("winner").alias("team")).agg(F.count(F.lit(1)).alias("wins")))


def teams_with_wins(results: DataFrame, min_wins: int = 5) -> DataFrame:
    wins = results.filter(F.col("winner").isNotNull()).groupBy(F.col("winner").alias("team")).agg(
        F.count(F.lit(1)).alias("wins"))
    return wins.filter(F.col("wins") >= min_wins)


def competition_leaders(results: DataFrame) -> DataFrame:
    """Per competition, the team with most wins; ties to the alphabetically first team."""
    best = arg_best(team_wins(results), ["competition"], "wins", F.struct("team", "wins"), tie="team", alias="b")
    return best.select("competition", "b.team", "b.wins")


def player_event_coverage(events: DataFrame, players: DataFrame) -> DataFrame:
    """Every id known to the roster or the event log, with its number of distinct events."""
    ev = (events.filter(F.col("eventPlayerId") != 0).select("eventId", "eventPlayerId").dropDuplicates(["eventId"])
          .groupBy(F.col("eventPlayerId").alias("player_id")).agg(F.count(F.lit(1)).alias("events")))
    roster = player_names(players).drop("birthArea").withColumn("in_roster", F.lit(True))
    return (roster.join(ev, "player_id", "full")
            .select("player_id", "player", F.coalesce(F.col("in_roster"), F.lit(False)).alias("in_roster"),
                    F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")))


def _tables(spark: SparkSession, base_dir: str):
    return table(spark, base_dir, "match_events"), table(spark, base_dir, "players")


def run_league_table(spark, base_dir):
    return league_table(match_results(table(spark, base_dir, "match_events"), season=None))


def run_top_scorers(spark, base_dir):
    return top_scorers(*_tables(spark, base_dir))


def run_player_appearances(spark, base_dir):
    return player_appearances(*_tables(spark, base_dir))


def run_multi_competition_players(spark, base_dir):
    return multi_competition_players(*_tables(spark, base_dir))


def run_match_results(spark, base_dir):
    return match_results(_tables(spark, base_dir)[0])


def run_teams_with_wins(spark, base_dir):
    return teams_with_wins(run_match_results(spark, base_dir))


def run_competition_leaders(spark, base_dir):
    return competition_leaders(run_match_results(spark, base_dir))


def run_player_event_coverage(spark, base_dir):
    return player_event_coverage(*_tables(spark, base_dir))


# DuckDB statements of the same results, used by the tests.
_EVENTS_SQL = "ev AS (SELECT DISTINCT ON (eventId) * FROM match_events WHERE season = '{season}')"
_NAMES_SQL = "names AS (SELECT playerId AS player_id, firstName || ' ' || lastName AS player, birthArea FROM players)"

TOP_SCORERS_SQL = "WITH " + _EVENTS_SQL.format(season="2017-2018") + ", " + _NAMES_SQL + """,
g AS (SELECT competition, eventPlayerId AS player_id, count(*) AS goals, min(eventTeam) AS team FROM ev
      WHERE event IN ('Shot', 'Free Kick') AND (list_contains(tags, 'Goal') OR list_contains(tags, 'Own goal'))
        AND NOT list_contains(tags, 'Goalkeeper') AND eventPlayerId <> 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition ORDER BY goals DESC, player_id) AS INTEGER) AS rank
      FROM g)
SELECT competition, rank, player_id, names.player, team, goals FROM r LEFT JOIN names USING (player_id)
WHERE rank <= 7"""

_APPEARANCES_SQL = _EVENTS_SQL + """,
pm AS (SELECT eventPlayerId AS player_id, competition, matchId FROM ev
       WHERE event IN ('Shot', 'Pass', 'Free Kick', 'Save attempt') AND eventPlayerId <> 0
       GROUP BY 1, 2, 3 HAVING count(*) >= 3),
apps AS (SELECT player_id, competition, count(*) AS matches FROM pm GROUP BY 1, 2)"""

PLAYER_APPEARANCES_SQL = "WITH " + _APPEARANCES_SQL.format(season="2017-2018") + ", " + _NAMES_SQL + """
SELECT n.player_id, n.player, CAST(coalesce((SELECT sum(matches) FROM apps a WHERE a.player_id = n.player_id), 0)
  AS BIGINT) AS matches
FROM names n WHERE n.birthArea = 'Kelkaia'"""

MULTI_COMPETITION_PLAYERS_SQL = "WITH " + _APPEARANCES_SQL.format(season="2018-2019") + ", " + _NAMES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY matches DESC, competition) AS rank FROM apps),
w AS (SELECT player_id, max(CASE WHEN rank = 1 THEN competition END) AS competition1,
             max(CASE WHEN rank = 1 THEN matches END) AS matches1,
             max(CASE WHEN rank = 2 THEN competition END) AS competition2,
             max(CASE WHEN rank = 2 THEN matches END) AS matches2 FROM r WHERE rank <= 2 GROUP BY 1)
SELECT w.player_id, n.player, n.birthArea, competition1, matches1, competition2, matches2
FROM w JOIN names n USING (player_id) WHERE competition2 IS NOT NULL AND matches2 >= 10"""

MATCH_RESULTS_SQL = "WITH " + _EVENTS_SQL.format(season="2017-2018") + """,
m AS (SELECT matchId, min(competition) AS competition, min(homeTeam) AS homeTeam, min(awayTeam) AS awayTeam,
  count(*) FILTER (WHERE event <> 'Save attempt' AND ((list_contains(tags, 'Goal') AND eventTeam = homeTeam)))
  + count(*) FILTER (WHERE event <> 'Save attempt' AND ((list_contains(tags, 'Own goal') AND eventTeam = awayTeam)))
    AS home_goals,
  count(*) FILTER (WHERE event <> 'Save attempt' AND ((list_contains(tags, 'Goal') AND eventTeam = awayTeam)))
  + count(*) FILTER (WHERE event <> 'Save attempt' AND ((list_contains(tags, 'Own goal') AND eventTeam = homeTeam)))
    AS away_goals
  FROM ev GROUP BY matchId)
SELECT *, CASE WHEN home_goals > away_goals THEN homeTeam WHEN away_goals > home_goals THEN awayTeam END AS winner
FROM m"""

TEAMS_WITH_WINS_SQL = "WITH res AS (" + MATCH_RESULTS_SQL + """)
SELECT winner AS team, count(*) AS wins FROM res WHERE winner IS NOT NULL GROUP BY 1 HAVING count(*) >= 5"""

COMPETITION_LEADERS_SQL = "WITH res AS (" + MATCH_RESULTS_SQL + """),
w AS (SELECT competition, winner AS team, count(*) AS wins FROM res WHERE winner IS NOT NULL GROUP BY 1, 2)
SELECT competition, team, wins FROM w
QUALIFY row_number() OVER (PARTITION BY competition ORDER BY wins DESC, team) = 1"""

PLAYER_EVENT_COVERAGE_SQL = "WITH " + _NAMES_SQL + """,
e AS (SELECT eventPlayerId AS player_id, count(DISTINCT eventId) AS events FROM match_events
      WHERE eventPlayerId <> 0 GROUP BY 1)
SELECT coalesce(n.player_id, e.player_id) AS player_id, n.player, n.player_id IS NOT NULL AS in_roster,
  CAST(coalesce(e.events, 0) AS BIGINT) AS events
FROM names n FULL JOIN e ON n.player_id = e.player_id"""

LEAGUE_TABLE_SQL = """WITH ev AS (SELECT DISTINCT ON (eventId) * FROM match_events),
g AS (SELECT season, competition, matchId, min(homeTeam) AS h, min(awayTeam) AS a,
  count(*) FILTER (WHERE event <> 'Save attempt' AND list_contains(tags, 'Goal') AND eventTeam = homeTeam)
  + count(*) FILTER (WHERE event <> 'Save attempt' AND list_contains(tags, 'Own goal') AND eventTeam = awayTeam) AS hg,
  count(*) FILTER (WHERE event <> 'Save attempt' AND list_contains(tags, 'Goal') AND eventTeam = awayTeam)
  + count(*) FILTER (WHERE event <> 'Save attempt' AND list_contains(tags, 'Own goal') AND eventTeam = homeTeam) AS ag
  FROM ev GROUP BY 1, 2, 3),
t AS (SELECT season, competition, h AS team, hg AS f, ag AS c FROM g UNION ALL SELECT season, competition, a, ag, hg FROM g),
s AS (SELECT season, competition, team, count(*) AS played, count(*) FILTER (WHERE f > c) AS won, count(*) FILTER (WHERE f = c) AS drawn,
  count(*) FILTER (WHERE f < c) AS lost, sum(f)::BIGINT AS goals_for, sum(c)::BIGINT AS goals_against FROM t GROUP BY 1, 2, 3)
SELECT season, competition, row_number() OVER (PARTITION BY season, competition ORDER BY 3 * won + drawn DESC,
  goals_for - goals_against DESC, goals_for DESC, team)::INTEGER AS rank, team, played, won, drawn, lost, goals_for, goals_against,
  3 * won + drawn AS points FROM s"""
