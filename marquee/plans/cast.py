"""What a film's actors and directors had done before it was released."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import DETAIL_DATE, parse_amount, parse_date
from marquee.plans.common import FULL_CAST_ID, latest_details, table

ROLES = {"actor": "leading_actors_ids", "director": "directors_ids"}
NOBODY = ("", "N/A", FULL_CAST_ID)


def film_people(details: DataFrame) -> DataFrame:
    """(movie_id, role, person, day, gross): each person once per dated film and role."""
    columns = ["movie_id", "fetched_at", "record_id", "released_date", "box_office_usd_2", *ROLES.values()]
    gross = parse_amount("box_office_usd_2")
    films = latest_details(details.select(*columns)).withColumns(
        {"day": parse_date("released_date", DETAIL_DATE), "gross": F.when(gross > 0, gross)}
    )
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(ids).alias("ids")) for role, ids in ROLES.items()])
    lists = films.filter(F.col("day").isNotNull()).select("movie_id", "day", "gross", F.inline(roles))
    people = lists.select("movie_id", "role", "day", "gross", F.explode(F.array_distinct("ids")).alias("person"))
    return people.filter(~F.col("person").isin(*NOBODY))


def track_record(people: DataFrame) -> DataFrame:
    """Per film and role: people, and the means of their earlier films and of what those earned.

    Films are summed by person and day first, so the window over a person's
    days stays short however many films name that person.
    """
    days = people.groupBy("role", "person", "day").agg(
        F.count(F.lit(1)).alias("films"), F.count("gross").alias("known"), F.sum("gross").alias("gross")
    )
    before = Window.partitionBy("role", "person").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(
        "role", "person", "day",
        F.coalesce(F.sum("films").over(before), F.lit(0)).alias("films"),
        F.try_divide(F.sum("gross").over(before), F.sum("known").over(before)).alias("mean_gross"),
    )
    return people.select("movie_id", "role", "person", "day").join(past, ["role", "person", "day"]).groupBy("movie_id", "role").agg(
        F.count(F.lit(1)).cast("int").alias("people"), F.avg("films").alias("avg_experience"), F.avg("mean_gross").alias("avg_past_gross")
    )


def cast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """How many earlier films a film's actors and directors made, and what those earned, as known before its release."""
    return track_record(film_people(table(spark, root, "film_details")))


CAST_TRACK_RECORD_SQL = r"""
WITH latest AS (SELECT *, CAST(try_strptime(released_date, '%d %b %Y') AS DATE) AS day,
    TRY_CAST(NULLIF(regexp_extract(replace(box_office_usd_2, ',', ''), '(\d+)', 1), '') AS BIGINT) AS amount
  FROM film_details QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, record_id DESC) = 1),
listed AS (SELECT movie_id, day, amount, 'actor' AS role, unnest(leading_actors_ids) AS person FROM latest
  UNION ALL SELECT movie_id, day, amount, 'director', unnest(directors_ids) FROM latest),
p AS (SELECT DISTINCT movie_id, day, role, person, CASE WHEN amount > 0 THEN amount END AS gross FROM listed
  WHERE day IS NOT NULL AND person NOT IN ('', 'N/A', 'fullcredits')),
h AS (SELECT a.movie_id, a.role, a.person, count(b.movie_id) AS films, avg(b.gross) AS mean_gross
  FROM p a LEFT JOIN p b ON a.role = b.role AND a.person = b.person AND b.day < a.day GROUP BY ALL)
SELECT movie_id, role, CAST(count(*) AS INTEGER) AS people, avg(films) AS avg_experience, avg(mean_gross) AS avg_past_gross
FROM h GROUP BY movie_id, role
"""
