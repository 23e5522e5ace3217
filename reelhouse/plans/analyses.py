"""Analyses over the star schema.

Each function takes an object exposing the star relations as attributes
(``dim_title``, ``bridge_title_genre``, ``dim_genre``, ...) and the links
from title keys to genre, director and country names (``genre_links()``,
...) — a :class:`~reelhouse.plans.catalog.CatalogStar` or stored tables — and
returns a DataFrame.  A title counts in full for each genre, director and
country it is linked to.  Joins are plain equi-joins: adaptive execution
broadcasts a side once its measured size allows and splits skewed keys (a
director on a large share of titles) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOVIE, TV_SHOW = "Movie", "TV Show"
COMEDIES, HORROR = "Comedies", "Horror Movies"


def _year(c: str = "date_added") -> F.Column:
    return F.year(F.col(c)).cast("bigint")


def _share(part: F.Column, total: F.Column) -> F.Column:
    """Percentage rounded to one decimal, halves away from zero."""
    return F.round(F.lit(100.0) * part / total, 1)


def titles_with_directors(star, titles: DataFrame | None = None) -> DataFrame:
    titles = star.dim_title if titles is None else titles
    return titles.join(star.director_links(), "title_key")


def titles_with_genres(star, titles: DataFrame | None = None, genres: list[str] | None = None) -> DataFrame:
    titles = star.dim_title if titles is None else titles
    links = star.genre_links()
    if genres is not None:
        links = links.where(F.col("genre").isin(genres))
    return titles.join(links, "title_key")


def titles_with_countries(star, titles: DataFrame | None = None) -> DataFrame:
    titles = star.dim_title if titles is None else titles
    return titles.join(star.country_links(), "title_key")


def director_movie_tv_split(star) -> DataFrame:
    """Directors with at least two distinct type values: distinct movies and TV shows."""
    rows = titles_with_directors(star).select("director", "show_id", "type").distinct()
    counted = F.col("show_id").isNotNull()
    return (
        rows.groupBy("director")
        .agg(
            F.count_if(counted & (F.col("type") == MOVIE)).alias("no_of_movies"),
            F.count_if(counted & (F.col("type") == TV_SHOW)).alias("no_of_tv_shows"),
            F.min("type").alias("_lo"), F.max("type").alias("_hi"),
        )
        .where(F.col("_lo") < F.col("_hi"))
        .select("director", "no_of_movies", "no_of_tv_shows")
    )


def top_comedy_country(star) -> DataFrame:
    """Countries ranked by distinct comedy movies, back-filled countries included.

    Movies without an id cannot be told apart; a country that has only such ones counts 0.
    """
    movies = star.dim_title.where(F.col("type") == MOVIE).select("title_key", "show_id")
    comedies = titles_with_genres(star, movies, [COMEDIES])
    return (
        titles_with_countries(star, comedies.select("title_key", "show_id"))
        .select("country", "show_id").distinct()
        .groupBy("country").agg(F.count("show_id").alias("no_of_comedy_movies"))
        .orderBy(F.desc("no_of_comedy_movies"), F.asc("country"))
    )


def top_director_by_year(star) -> DataFrame:
    """Per year added, the director with most movies; ties to the smaller name.

    The per-year winner is a ``min`` over ``(-count, director)`` structs, a
    map-side combinable aggregate instead of a window over each year.
    """
    movies = star.dim_title.where((F.col("type") == MOVIE) & F.col("date_added").isNotNull())
    per_director = (
        titles_with_directors(star, movies.select("title_key", "show_id", "date_added"))
        .groupBy("director", _year().alias("year_added"))
        .agg(F.count("show_id").alias("no_of_movies"))
    )
    best = (
        per_director.groupBy("year_added")
        .agg(F.min(F.struct((-F.col("no_of_movies")).alias("neg"), F.col("director"))).alias("w"))
    )
    return best.select(
        "year_added", F.col("w.director").alias("director"), (-F.col("w.neg")).alias("no_of_movies")
    ).orderBy("year_added")


def avg_duration_by_genre(star) -> DataFrame:
    """Mean movie runtime per genre (one decimal) and the movies measured."""
    movies = star.dim_title.where((F.col("type") == MOVIE) & F.col("duration_minutes").isNotNull())
    return (
        titles_with_genres(star, movies.select("title_key", "duration_minutes"))
        .groupBy("genre")
        .agg(F.round(F.avg("duration_minutes"), 1).alias("avg_duration_minutes"),
             F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.desc("avg_duration_minutes"), F.asc("genre"))
    )


def horror_comedy_directors(star) -> DataFrame:
    """Directors of movies in both Comedies and Horror Movies, distinct movies in each."""
    movies = star.dim_title.where(F.col("type") == MOVIE).select("title_key", "show_id")
    tagged = titles_with_genres(star, movies, [COMEDIES, HORROR]).select("title_key", "show_id", "genre")
    rows = titles_with_directors(star, tagged).select("director", "genre", "show_id").distinct()
    counted = F.col("show_id").isNotNull()
    return (
        rows.groupBy("director")
        .agg(
            F.count_if(counted & (F.col("genre") == COMEDIES)).alias("no_of_comedy"),
            F.count_if(counted & (F.col("genre") == HORROR)).alias("no_of_horror"),
            F.bool_or(F.col("genre") == COMEDIES).alias("_c"),
            F.bool_or(F.col("genre") == HORROR).alias("_h"),
        )
        .where(F.col("_c") & F.col("_h"))
        .select("director", "no_of_comedy", "no_of_horror")
    )


def additions_by_year(titles: DataFrame) -> DataFrame:
    """Movies, TV shows and all titles added per year."""
    return (
        titles.where(F.col("date_added").isNotNull())
        .groupBy(_year().alias("year_added"))
        .agg(
            F.count_if(F.col("type") == MOVIE).alias("movies_added"),
            F.count_if(F.col("type") == TV_SHOW).alias("tv_shows_added"),
            F.count(F.lit(1)).alias("total_added"),
        )
    )


def with_tv_share(additions: DataFrame) -> DataFrame:
    return additions.withColumn("tv_share_pct", _share(F.col("tv_shows_added"), F.col("total_added")))


def content_mix_by_year(star_or_titles) -> DataFrame:
    """Movies and TV shows added per year, with the TV share of all additions."""
    titles = getattr(star_or_titles, "dim_title", star_or_titles)
    return with_tv_share(additions_by_year(titles)).orderBy("year_added")


def _lagged(star) -> DataFrame:
    titles = star.dim_title.where(F.col("date_added").isNotNull() & F.col("release_year").isNotNull())
    return (
        titles.select(F.col("release_year"), (_year() - F.col("release_year")).alias("lag"))
        .where(F.col("lag") >= 0)
    )


def _release_bucket(bucket_years: int) -> F.Column:
    if bucket_years == 1:
        return F.col("release_year").cast("double")
    return (F.floor(F.col("release_year") / bucket_years) * bucket_years).cast("double")


def acquisition_lag(star, bucket_years: int = 1) -> DataFrame:
    """Years from release to addition per release bucket: count, mean (one decimal), exact median.

    ``bucket_years=1`` buckets by release year; 10 gives true decades.  The
    exact median keeps one counter per distinct lag in each bucket, which
    stays small because lags are small integers.
    """
    return (
        _lagged(star)
        .groupBy(_release_bucket(bucket_years).alias("release_decade"))
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.round(F.avg("lag"), 1).alias("avg_lag_years"),
            F.median("lag").cast("double").alias("median_lag_years"),
        )
        .orderBy("release_decade")
    )


def acquisition_lag_by_decade(star) -> DataFrame:
    return acquisition_lag(star, bucket_years=10)


def approx_acquisition_lag(star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lag per release decade.

    ``percentile_approx`` returns values present in the data with a rank error
    of at most ``n / accuracy``, well inside one percent by default, from a
    fixed-size sketch per group.
    """
    pct = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (
        _lagged(star)
        .groupBy(_release_bucket(10).alias("release_decade"))
        .agg(F.count(F.lit(1)).alias("titles"), pct.alias("p"))
        .select("release_decade", "titles",
                F.col("p")[0].cast("bigint").alias("p50_lag_years"),
                F.col("p")[1].cast("bigint").alias("p90_lag_years"))
        .orderBy("release_decade")
    )


def _distinct_estimate(column: str, lg_k: int) -> F.Column:
    """Distinct count from a mergeable HLL sketch with 2**lg_k buckets.

    Sketches are combined map-side, so a hot group costs one small sketch per
    task.  Small groups are counted exactly (the sketch keeps a plain list of
    hashes until it grows), large ones within about ``1.04 / sqrt(2**lg_k)``
    relative standard error.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))).cast("bigint")


def approx_top_comedy_country(star, lg_k: int = 16) -> DataFrame:
    """Distinct comedy movies per country from HLL sketches (0.4% standard error by default)."""
    movies = star.dim_title.where((F.col("type") == MOVIE) & F.col("show_id").isNotNull()).select("title_key", "show_id")
    comedies = titles_with_genres(star, movies, [COMEDIES])
    return (
        titles_with_countries(star, comedies.select("title_key", "show_id"))
        .groupBy("country").agg(_distinct_estimate("show_id", lg_k).alias("approx_comedy_movies"))
        .orderBy(F.desc("approx_comedy_movies"), F.asc("country"))
    )


def approx_director_reach(star, lg_k: int = 14) -> DataFrame:
    """Approximate distinct directors per (country, year added) from HLL sketches (0.8% standard error)."""
    dated = star.dim_title.where(F.col("date_added").isNotNull()).select("title_key", _year().alias("year_added"))
    with_country = titles_with_countries(star, dated).select("title_key", "year_added", "country")
    return (
        with_country.join(star.bridge_title_director, "title_key")
        .groupBy("country", "year_added")
        .agg(_distinct_estimate("director_key", lg_k).alias("approx_directors"))
    )


def director_profile(star) -> DataFrame:
    """One summary row per director: titles, movies, shows, countries, genres, years added.

    Each distinct count is computed on its own narrow table of (director, value)
    pairs, then the per-director rows are joined; no aggregate ever holds a
    director's whole title list.
    """
    linked = titles_with_directors(star).select("director", "title_key", "show_id", "type", "date_added")
    titles = (
        linked.select("director", "show_id", "type").distinct()
        .groupBy("director").agg(
            F.count_if(F.col("show_id").isNotNull() & (F.col("type") == MOVIE)).alias("n_movies"),
            F.count_if(F.col("show_id").isNotNull() & (F.col("type") == TV_SHOW)).alias("n_tv_shows"),
        )
    )
    n_titles = linked.groupBy("director").agg(F.countDistinct("show_id").alias("n_titles"))
    years = linked.groupBy("director").agg(
        F.min(_year()).alias("first_year_added"), F.max(_year()).alias("last_year_added"))
    keys = linked.select("director", "title_key").distinct()
    countries = (
        keys.join(star.bridge_title_country, "title_key")
        .groupBy("director").agg(F.countDistinct("country_key").alias("n_countries"))
    )
    genres = (
        keys.join(star.bridge_title_genre, "title_key")
        .groupBy("director").agg(F.countDistinct("genre_key").alias("n_genres"))
    )
    base = star.dim_director.select("director")
    out = (
        base.join(n_titles, "director", "left")
        .join(titles, "director", "left")
        .join(countries, "director", "left")
        .join(genres, "director", "left")
        .join(years, "director", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "director",
        F.coalesce("n_titles", zero).alias("n_titles"),
        F.coalesce("n_movies", zero).alias("n_movies"),
        F.coalesce("n_tv_shows", zero).alias("n_tv_shows"),
        F.coalesce("n_countries", zero).alias("n_countries"),
        F.coalesce("n_genres", zero).alias("n_genres"),
        "first_year_added", "last_year_added",
    )


def genre_country_matrix(star) -> DataFrame:
    """Titles per (genre, country), split by movies and TV shows. Titles without an id make a pair but do not count."""
    identified = F.col("show_id").isNotNull()
    titles = star.dim_title.select("title_key", "show_id", "type")
    with_genre = titles_with_genres(star, titles).select("title_key", "show_id", "type", "genre")
    rows = (
        titles_with_countries(star, with_genre)
        .select("genre", "country", "show_id", "type").distinct()
    )
    return rows.groupBy("genre", "country").agg(
        F.countDistinct("show_id").alias("n_titles"),
        F.count_if(identified & (F.col("type") == MOVIE)).alias("n_movies"),
        F.count_if(identified & (F.col("type") == TV_SHOW)).alias("n_tv_shows"),
    )


def country_content_mix_by_year(star) -> DataFrame:
    """Movies and TV shows added per (country, year), back-filled countries included."""
    dated = star.dim_title.where(F.col("date_added").isNotNull()).select("title_key", "type", "date_added")
    return (
        titles_with_countries(star, dated)
        .groupBy("country", _year().alias("year_added"))
        .agg(
            F.count_if(F.col("type") == MOVIE).alias("movies_added"),
            F.count_if(F.col("type") == TV_SHOW).alias("tv_shows_added"),
            F.count(F.lit(1)).alias("total_added"),
        )
        .withColumn("tv_share_pct", _share(F.col("tv_shows_added"), F.col("total_added")))
    )


def genre_trend_by_year(star) -> DataFrame:
    """Titles added per (genre, year) and their share of all titles added that year."""
    dated = star.dim_title.where(F.col("date_added").isNotNull()).select("title_key", _year().alias("year_added"))
    per_year = dated.groupBy("year_added").agg(F.count(F.lit(1)).alias("_year_total"))
    per_genre = (
        titles_with_genres(star, dated)
        .groupBy("genre", "year_added").agg(F.count(F.lit(1)).alias("titles_added"))
    )
    return per_genre.join(per_year, "year_added").select(
        "genre", "year_added", "titles_added", _share(F.col("titles_added"), F.col("_year_total")).alias("share_pct"))


ANALYSES = {
    "director_movie_tv_split": director_movie_tv_split,
    "top_comedy_country": top_comedy_country,
    "top_director_by_year": top_director_by_year,
    "avg_duration_by_genre": avg_duration_by_genre,
    "horror_comedy_directors": horror_comedy_directors,
    "content_mix_by_year": content_mix_by_year,
    "acquisition_lag": acquisition_lag,
}


def duplicate_title_candidates(staged: DataFrame) -> DataFrame:
    """Staged titles kept apart by exact case-insensitive de-duplication but equal after
    normalising compatibility forms, case, punctuation and spacing.

    The match key is computed by a vectorised pandas UDF; grouping is a plain
    aggregation.  Groups of two or more staged rows are reported with their ids
    (repeats kept) and distinct titles, both sorted.
    """
    from reelhouse.functions.normalize import title_match_key

    keyed = staged.select("show_id", "type", "title", title_match_key(F.col("title")).alias("match_key"))
    return (
        keyed.where(F.col("match_key").isNotNull() & (F.col("match_key") != ""))
        .groupBy("match_key", "type")
        .agg(F.count(F.lit(1)).alias("n_titles"),
             F.array_sort(F.collect_list("show_id")).alias("show_ids"),
             F.array_sort(F.collect_set("title")).alias("titles"))
        .where(F.col("n_titles") >= 2)
    )


def rating_mix_by_year(star_or_titles) -> DataFrame:
    """Audience ratings of titles added per year, with each rating's share of the year.

    Ratings holding duration text (``74 min``, ``2 Seasons``: the duration
    leaked into the rating column at the source) are flagged, so the real
    rating mix can be read apart from the leak.  A missing rating is its own
    group.
    """
    titles = getattr(star_or_titles, "dim_title", star_or_titles)
    dated = titles.where(F.col("date_added").isNotNull()).select(_year().alias("year_added"), "rating")
    per_year = dated.groupBy("year_added").agg(F.count(F.lit(1)).alias("_total"))
    leaked = F.coalesce(F.col("rating").contains("min") | F.col("rating").contains("Season"), F.lit(False))
    per_rating = dated.groupBy("year_added", "rating").agg(F.count(F.lit(1)).alias("n_titles"))
    return per_rating.join(per_year, "year_added").select(
        "year_added", "rating", leaked.alias("rating_is_duration"), "n_titles",
        _share(F.col("n_titles"), F.col("_total")).alias("share_pct"))


def catalog_growth_by_month(star_or_titles) -> DataFrame:
    """Titles added per calendar month and the catalogue size reached by the end of it.

    The running total is a window over the monthly rows only (one row per
    month), so its single ordered partition stays as small as the time span.
    """
    titles = getattr(star_or_titles, "dim_title", star_or_titles)
    monthly = (
        titles.where(F.col("date_added").isNotNull())
        .groupBy(F.trunc("date_added", "month").alias("month_added"))
        .agg(F.count(F.lit(1)).alias("titles_added"),
             F.count_if(F.col("type") == MOVIE).alias("movies_added"),
             F.count_if(F.col("type") == TV_SHOW).alias("tv_shows_added"))
    )
    running = Window.orderBy("month_added").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("catalog_size", F.sum("titles_added").over(running).cast("bigint")) \
        .orderBy("month_added")
