"""Country back-fill monitoring and its iterative variant, and director clusters.

The iterative jobs repeat a join-and-aggregate step until nothing changes.
Each round's result is checkpointed to the shared checkpoint folder, which
cuts the growing lineage and lets a lost executor recompute only the current
round.  The number of rounds is bounded by the longest chain in the data, and
the driver only reads one count per round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.plans.catalog import CatalogStar


def backfill_coverage(star: CatalogStar) -> DataFrame:
    """How many titles lacked a country, how many the back-fill filled, and why the rest were not.

    Every title without a country gets exactly one outcome: filled, no
    director, no donor (no director has a representative country) or blank
    donor (every representative country is the empty string).
    """
    missing = star.stg_titles.where(F.col("country").isNull()).select("show_id").distinct()
    filled = star.title_countries.select("show_id").distinct().withColumn("_filled", F.lit(True))
    donors = (
        star.title_directors.join(star.director_country, "director", "left")
        .groupBy("show_id")
        .agg(F.count_if(F.col("country").isNotNull()).alias("_n_donors"),
             F.count_if(F.col("country") != "").alias("_n_real"))
    )
    outcome = missing.join(filled, "show_id", "left").join(donors, "show_id", "left").select(
        F.when(F.col("_filled"), "filled")
        .when(F.col("_n_donors").isNull(), "no_director")
        .when(F.col("_n_donors") == 0, "no_donor")
        .otherwise("blank_donor").alias("outcome"))
    return outcome.agg(
        F.count(F.lit(1)).alias("n_missing"),
        F.count_if(F.col("outcome") == "filled").alias("n_filled"),
        F.count_if(F.col("outcome") == "no_director").alias("n_no_director"),
        F.count_if(F.col("outcome") == "no_donor").alias("n_no_donor"),
        F.count_if(F.col("outcome") == "blank_donor").alias("n_blank_donor"),
    )


def country_backfill_closure(star: CatalogStar) -> DataFrame:
    """Repeat the director back-fill until no title without a country gains one.

    ``K`` starts as the known (non-blank) title-country pairs.  Each round a
    director's country is its smallest country over ``K`` and every title
    without a country receives its directors' countries; new pairs join ``K``.
    Returns every added pair with the round that added it.

    Evaluated semi-naively: a director's country can only fall as ``K``
    grows, and a director whose country did not change would only propose
    pairs already in ``K``.  So after the first round only the directors whose
    country fell because of the previous round's pairs propose again, and each
    round joins just those new pairs rather than the whole of ``K``.
    """
    directors = star.title_directors.select("show_id", "director").checkpoint()
    missing = star.stg_titles.where(F.col("country").isNull()).select("show_id").distinct()
    links = missing.join(directors, "show_id").checkpoint()
    known = star.known_countries.where(F.col("country") != "").select("show_id", "country").distinct().checkpoint()
    donors = (known.join(directors, "show_id").groupBy("director")
              .agg(F.min("country").alias("country"))).checkpoint()
    frontier = donors
    pairs = known.select("show_id", "country")
    added_rounds = []
    for round_no in itertools.count(1):
        proposed = links.join(frontier, "director").select("show_id", "country").distinct()
        added = (proposed.join(pairs, ["show_id", "country"], "left_anti")
                 .withColumn("round", F.lit(round_no).cast("int")).checkpoint())
        if added.isEmpty():
            break
        added_rounds.append(added)
        pairs = pairs.unionByName(added.select("show_id", "country")).checkpoint()
        lowered = (added.join(directors, "show_id").groupBy("director")
                   .agg(F.min("country").alias("candidate"))
                   .join(donors, "director", "left")
                   .where(F.col("country").isNull() | (F.col("candidate") < F.col("country")))
                   .select("director", F.col("candidate").alias("country"))).checkpoint()
        donors = donors.join(lowered.select("director"), "director", "left_anti").unionByName(lowered).checkpoint()
        frontier = lowered
    if not added_rounds:
        return known.sparkSession.createDataFrame([], "show_id string, country string, round int")
    out = added_rounds[0]
    for frame in added_rounds[1:]:
        out = out.unionByName(frame)
    return out.select("show_id", "country", "round")


def director_components(star: CatalogStar) -> DataFrame:
    """Connected components of directors linked by co-directed titles, named by their smallest director.

    Every director of a title is linked to the title's smallest one, never to each other.
    """
    pairs = star.title_directors.select("show_id", "director").checkpoint()
    first = pairs.groupBy("show_id").agg(F.min("director").alias("b"))
    links = pairs.join(first, "show_id").select(F.col("director").alias("a"), "b")
    reached = connected_components(links).withColumnRenamed("node", "director")
    labels = (pairs.select("director").distinct().join(reached, "director", "left")
              .select("director", F.coalesce("component_id", "director").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("director", "component", "component_size")
