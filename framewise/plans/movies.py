"""Jobs over the scraped film table: encoding, profiling, ranking, tags, people and text clean-up."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.operators import stats
from framewise.operators.frames import map_values, replace_values
from framewise.operators.scan import global_positions
from framewise.operators.windows import UNBOUNDED
from framewise.session import new_work_dir
from framewise.sources.tables import read_distinct, read_table

DEDUPED = "(SELECT DISTINCT * FROM movies)"

# Content ratings declared as the category domain, in their listed order.
RATING_DOMAIN = ["G", "PG", "PG-13", "R", "NC-17", "Not Rated", "Unrated", "Approved", "X", "TV-14", "TV-MA", "Passed"]


def _tags(col: str) -> Column:
    """Pipe-separated tags, trimmed, empty ones dropped."""
    return F.filter(F.transform(F.split(F.col(col), "\\|"), lambda t: F.trim(t)), lambda t: t != "")


# ---------------------------------------------------------------- encoding

CATEGORY_CODES_SQL = """
WITH d AS (SELECT content_rating, CAST(ROW_NUMBER() OVER (ORDER BY content_rating) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT content_rating FROM movies WHERE content_rating IS NOT NULL))
SELECT movie_id, m.content_rating, COALESCE(d.code, -1) AS code FROM movies m LEFT JOIN d ON m.content_rating = d.content_rating
"""


def category_codes(spark: SparkSession, base: str, sort: bool = True) -> DataFrame:
    """Integer codes for content rating: by sorted value or first appearance (by movie_id), -1 for missing.

    The distinct values form a small dimension table that is numbered once and joined back.
    """
    m = read_table(spark, base, "movies", ["movie_id", "content_rating"])
    values = m.where(F.col("content_rating").isNotNull()).groupBy("content_rating").agg(
        F.min("movie_id").alias("_first"))
    order = [F.col("content_rating").asc()] if sort else [F.col("_first").asc(), F.col("content_rating").asc()]
    coded = global_positions(values, order, "_code").select("content_rating", F.col("_code").cast("int").alias("code"))
    j = m.join(coded, "content_rating", "left")
    return j.select("movie_id", "content_rating", F.coalesce("code", F.lit(-1)).alias("code"))


def _indicator_name(tag: str) -> str:
    import re
    return "genre_" + re.sub(r"[^0-9a-z]", "_", tag.lower())


def indicator_columns(spark: SparkSession, base: str) -> DataFrame:
    """One 0/1 column per distinct genre tag (sorted), one row per film.

    The tag list comes from a small distinct pass; each column is an
    ``array_contains`` test on the film's own tag list, so no pivot shuffle is needed.
    """
    m = read_distinct(spark, base, "movies", ["movie_id", "genres"]).select("movie_id", _tags("genres").alias("_t"))
    tags = [r[0] for r in m.select(F.explode("_t").alias("t")).distinct().orderBy("t").collect()]
    cols = [F.coalesce(F.array_contains("_t", t).cast("int"), F.lit(0)).alias(_indicator_name(t)) for t in tags]
    return m.select("movie_id", *cols)


# ---------------------------------------------------------------- profiling

NUMERIC = ["movie_id", "title_year", "actor_1_facebook_likes", "actor_2_facebook_likes", "actor_3_facebook_likes",
           "director_facebook_likes", "imdb_score", "budget", "gross", "duration", "num_voted_users"]


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Describe every column: count, mean, spread and quartiles for numbers; distinct count, top value and frequency for text.

    Numbers are one aggregate, with exact quartiles from running counts over parts of their values. Text columns are unpivoted into
    (column, value) pairs and counted in a single shuffle; the top value per column comes
    from ``max_by`` over those counts.
    """
    m = read_table(spark, base, "movies")
    numeric = [f.name for f in m.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float")]
    text = [f.name for f in m.schema.fields if f.dataType.typeName() == "string"]
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
                             F.max(x).alias("max")).alias(c))
    num = m.agg(*aggs).select(F.explode(F.array(*[F.col(c) for c in numeric])).alias("s")).select(
        "s.column_name", "s.count", "s.mean", "s.std", "s.min", "s.max")
    quartiles = stats.table_quantiles(m, numeric, (0.25, 0.5, 0.75)).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"p{round(100 * p)}") for p in (0.25, 0.5, 0.75)])
    num = num.join(quartiles, "column_name", "left")
    long = m.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                        for c in text])).alias("p")).select("p.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    txt = counts.groupBy("column_name").agg(
        F.sum("k").alias("count"), F.count(F.lit(1)).alias("n_unique"),
        F.max("k").alias("freq"))
    # Ties on the count go to the smallest value in binary order.
    tops = counts.join(txt.select("column_name", "freq"), "column_name").where(F.col("k") == F.col("freq")) \
        .groupBy("column_name").agg(F.min("value").alias("top"))
    txt = txt.join(tops, "column_name").select("column_name", "count", "n_unique", "top", "freq")
    all_text = spark.createDataFrame([(c,) for c in text], "column_name string")
    txt = all_text.join(txt, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), F.coalesce("n_unique", F.lit(0))
        .cast("long").alias("n_unique"), "top", F.col("freq").cast("long").alias("freq"))
    num_out = num.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                         F.lit(None).cast("long").alias("n_unique"), F.lit(None).cast("string").alias("top"),
                         F.lit(None).cast("long").alias("freq"))
    txt_out = txt.select("column_name", "count", *[F.lit(None).cast("double").alias(c) for c in
                                                   ("mean", "std", "min", "p25", "p50", "p75", "max")],
                         "n_unique", "top", "freq")
    return num_out.unionByName(txt_out)


def density_estimate(spark: SparkSession, base: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of imdb scores per content rating on a shared grid (Scott's bandwidth)."""
    m = read_distinct(spark, base, "movies", ["imdb_score", "content_rating"]).where(
        F.col("content_rating").isNotNull())
    ext = m.agg((F.min("imdb_score") - 1).alias("_lo"), (F.max("imdb_score") + 1).alias("_hi"))
    grid = spark.range(points).crossJoin(F.broadcast(ext)).select(
        F.col("id").cast("int").alias("grid_no"),
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("id") / F.lit(points - 1)).alias("x"))
    return stats.gaussian_kde_on_grid(m, "content_rating", "imdb_score", grid) \
        .select("content_rating", "grid_no", "x", "density")


DENSITY_ESTIMATE_SQL = """
WITH m AS (SELECT imdb_score AS v, content_rating FROM (SELECT DISTINCT * FROM movies) WHERE content_rating IS NOT NULL),
e AS (SELECT MIN(v) - 1 AS lo, MAX(v) + 1 AS hi FROM m),
g AS (SELECT CAST(range AS INTEGER) AS grid_no, lo + (hi - lo) * range / 199 AS x FROM e, range(200)),
b AS (SELECT content_rating, COUNT(v) AS n, STDDEV_SAMP(v) * POW(COUNT(v), -0.2) AS h FROM m GROUP BY ALL
      HAVING COUNT(v) >= 2 AND STDDEV_SAMP(v) > 0)
SELECT b.content_rating, g.grid_no, g.x,
       SUM(EXP(-POW((g.x - m.v) / b.h, 2) / 2) / (b.h * SQRT(2 * PI()))) / MAX(b.n) AS density
FROM b JOIN m ON m.content_rating = b.content_rating CROSS JOIN g GROUP BY ALL
"""


# ---------------------------------------------------------------- duplicates and tags

def duplicate_flags(spark: SparkSession, base: str) -> DataFrame:
    """Number each row within its set of identical rows (null equal to null), and count the set.

    Identical rows hash to one group, so the window runs per set of copies, never per table.
    """
    m = read_table(spark, base, "movies")
    cols = m.columns
    others = [c for c in cols if c != "movie_id"]
    w = Window.partitionBy(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in others])
    return m.select("movie_id", F.row_number().over(w).alias("copy_no"),
                    F.count(F.lit(1)).over(Window.partitionBy(*cols)).cast("int").alias("n_copies")) \
        .withColumn("is_repeat", F.col("copy_no") > 1)


MOVIE_COLUMNS = ["movie_id", "movie_title", "title_year", "color", "director_name", "actor_1_name", "actor_2_name",
                 "actor_3_name", "actor_1_facebook_likes", "actor_2_facebook_likes", "actor_3_facebook_likes",
                 "director_facebook_likes", "imdb_score", "content_rating", "budget", "gross", "duration", "genres",
                 "plot_keywords", "num_voted_users"]

DUPLICATE_FLAGS_SQL = (
    "SELECT movie_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS copy_no, CAST(COUNT(*) OVER w AS INTEGER) AS n_copies, "
    "ROW_NUMBER() OVER w > 1 AS is_repeat FROM movies WINDOW w AS (PARTITION BY " + ", ".join(MOVIE_COLUMNS) + ")")


EXPLODE_TAGS_SQL = """
WITH m AS (SELECT DISTINCT movie_id, genres FROM movies),
t AS (SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS tags FROM m)
SELECT movie_id, CAST(g.pos - 1 AS INTEGER) AS position, g.genre FROM t,
  LATERAL (SELECT UNNEST(CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END) AS genre,
                  generate_subscripts(CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END, 1) AS pos) g
"""


def explode_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per film and genre tag (0-based position); a film with no tag keeps one row with a null tag."""
    m = read_distinct(spark, base, "movies", ["movie_id", "genres"]).select("movie_id", _tags("genres").alias("_t"))
    t = F.when(F.size("_t") > 0, F.col("_t")).otherwise(F.array(F.lit(None).cast("string")))
    return m.select("movie_id", F.posexplode(t).alias("position", "genre"))


# ---------------------------------------------------------------- people

ROLES = [("director", 1, "director_name", "director_facebook_likes")] + [
    ("actor", i, f"actor_{i}_name", f"actor_{i}_facebook_likes") for i in (1, 2, 3)]


def _person_slots(m: DataFrame) -> DataFrame:
    slots = F.array(*[F.struct(F.lit(r).alias("role"), F.lit(p).alias("position"),
                               F.trim(F.col(n)).alias("person_name"), F.col(lk).alias("likes"))
                      for r, p, n, lk in ROLES])
    return m.select("movie_id", F.explode(slots).alias("s")).select("movie_id", "s.*") \
        .where(F.col("person_name").isNotNull() & (F.col("person_name") != ""))


def movie_entities(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split the wide film table into film, person and film-person link tables, written as Parquet.

    Person ids are dense codes over distinct trimmed names, numbered with distributed
    positions (no single task numbers them). Returns the link table read back.
    """
    m = read_distinct(spark, base, "movies")
    slots = _person_slots(m)
    people = slots.select("person_name").distinct()
    people = global_positions(people, [F.col("person_name")], "person_id")
    link = slots.join(people, "person_name").select("movie_id", "role", "position", "person_id", "person_name", "likes")
    person_cols = {n for _, _, n, lk in ROLES} | {lk for _, _, n, lk in ROLES}
    film = m.select(*[c for c in m.columns if c not in person_cols])
    path = out_dir or new_work_dir(spark, "movie_entities")
    film.write.mode("error").parquet(f"{path}/film")
    people.select("person_id", "person_name").write.mode("error").parquet(f"{path}/person")
    link.drop("person_name").write.mode("error").parquet(f"{path}/link")
    back = spark.read.parquet(f"{path}/link").join(spark.read.parquet(f"{path}/person"), "person_id")
    return back.select("movie_id", "role", "position", "person_id", "person_name", "likes")


def movie_people_long(spark: SparkSession, base: str) -> DataFrame:
    """The numbered actor name and likes columns unpivoted together: one row per film and actor slot."""
    m = read_distinct(spark, base, "movies", ["movie_id", "movie_title", "title_year", "actor_1_name", "actor_2_name",
                                              "actor_3_name", "actor_1_facebook_likes", "actor_2_facebook_likes",
                                              "actor_3_facebook_likes"])
    slots = F.array(*[F.struct(F.lit(i).alias("actor_num"), F.col(f"actor_{i}_name").alias("actor_name"),
                               F.col(f"actor_{i}_facebook_likes").alias("actor_likes")) for i in (1, 2, 3)])
    return m.select("movie_id", "movie_title", "title_year", F.inline(slots)).select(
        "movie_id", "actor_num", "movie_title", "title_year", "actor_name", "actor_likes")


MOVIE_PEOPLE_LONG_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT movie_id, {i} AS actor_num, movie_title, title_year, actor_{i}_name AS actor_name, "
    f"actor_{i}_facebook_likes AS actor_likes FROM movies" for i in (1, 2, 3))


# ---------------------------------------------------------------- text

def text_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Clean titles (including no-break spaces), count keyword tags, take apart names and find years in titles."""
    from framewise.functions import strings

    m = read_distinct(spark, base, "movies", ["movie_id", "movie_title", "plot_keywords", "director_name"])
    clean = strings.strip("movie_title")
    kw = F.when(F.col("plot_keywords").isNull() | (F.col("plot_keywords") == ""), F.lit(0)).otherwise(
        F.size(F.split("plot_keywords", "\\|")))
    year_pat = "(?<![0-9])([0-9]{4})(?![0-9])"
    m = m.withColumn("title_clean", clean)
    return m.select("movie_id", "title_clean", F.upper("title_clean").alias("title_upper"),
                    F.char_length("title_clean").alias("title_len"), kw.cast("int").alias("n_keywords"),
                    F.substring_index("director_name", " ", -1).alias("director_last"),
                    strings.extract_first("title_clean", year_pat, 1).alias("year_in_title"))


def title_text_measures(spark: SparkSession, base: str) -> DataFrame:
    """Case forms, measures, character classes, padding and tag picks of each film's text.

    One row per film (repeated rows removed). The title is stripped of white space at both
    ends, no-break spaces included, and then shown in title, swapped and capitalised case;
    its vowels are counted, the first "the" is located (0-based, -1 if absent) and every run
    of digits is listed. Genres give the first and last tag and the tags in descending
    order; the director gives an initial and whether the name is letters only once spaces,
    dots, hyphens and apostrophes are removed. Every step is a native expression over one
    row, so the job is a single scan-and-project stage.
    """
    from framewise.functions import strings

    m = read_distinct(spark, base, "movies", ["movie_id", "movie_title", "genres", "director_name"])
    t = strings.strip("movie_title")
    tags = F.split("genres", "\\|")
    return m.select(
        "movie_id",
        t.alias("title"),
        strings.title(t).alias("title_titled"),
        strings.swapcase(t).alias("title_swapped"),
        strings.capitalize(t).alias("title_capitalized"),
        strings.count_matches(t, "[aeiouAEIOU]").alias("n_vowels"),
        strings.find(F.lower(t), "the").alias("the_at"),
        F.array_join(strings.extract_all(t, "[0-9]+"), ",").alias("digit_runs"),
        strings.is_class(t, "upper").alias("title_is_upper"),
        strings.is_class(t, "title").alias("title_is_title"),
        strings.center(t, 40, ".").alias("title_centered"),
        strings.element(tags, 0).alias("first_genre"),
        strings.element(tags, -1).alias("last_genre"),
        F.array_join(F.sort_array(tags, asc=False), "|").alias("genres_desc"),
        strings.char_at("director_name", 0).alias("director_initial"),
        strings.is_class(strings.delete_chars("director_name", " .-'"), "alpha").alias("director_is_alpha"),
        strings.zfill(F.col("movie_id").cast("string"), 8).alias("id_text"),
    )


# ---------------------------------------------------------------- ranking

TOP_K_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_voted_users DESC, movie_id) AS INTEGER) AS rank_no, movie_id, movie_title,
       num_voted_users FROM (SELECT DISTINCT * FROM movies) WHERE num_voted_users IS NOT NULL QUALIFY rank_no <= 10
"""


def top_k_rows(spark: SparkSession, base: str, n: int = 10, column: str = "num_voted_users", largest: bool = True,
               keep: str = "first") -> DataFrame:
    """The ``n`` largest (or smallest) films by a value; ties by id ('first'/'last') or all tied with the n-th ('all').

    'first' and 'last' are a top-k (each task keeps its own n best before one merge);
    'all' finds the n-th value the same way and filters on it.
    """
    m = read_distinct(spark, base, "movies", ["movie_id", "movie_title", column]).where(F.col(column).isNotNull())
    v = F.col(column).desc() if largest else F.col(column).asc()
    tie = F.col("movie_id").asc() if keep in ("first", "all") else F.col("movie_id").desc()
    top = m.orderBy(v, tie).limit(n)
    if keep == "all":
        nth = top.agg((F.min if largest else F.max)(column).alias("_nth"))
        cond = (F.col(column) >= F.col("_nth")) if largest else (F.col(column) <= F.col("_nth"))
        top = m.crossJoin(F.broadcast(nth)).where(cond).drop("_nth")
    w = Window.orderBy(v, tie)
    # The window runs over the selected rows only.
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "movie_id", "movie_title",
                      F.col(column).alias(column))


GROUP_TOP_K_SQL = """
SELECT title_year, CAST(ROW_NUMBER() OVER (PARTITION BY title_year ORDER BY imdb_score DESC, num_voted_users DESC, movie_id)
       AS INTEGER) AS position, movie_id, imdb_score
FROM (SELECT DISTINCT * FROM movies) WHERE imdb_score IS NOT NULL QUALIFY position <= 3
"""


def group_top_k(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` best-rated films per release year (a per-group limit applied before the shuffle)."""
    m = read_distinct(spark, base, "movies", ["movie_id", "title_year", "imdb_score", "num_voted_users"]) \
        .where(F.col("imdb_score").isNotNull())
    w = Window.partitionBy("title_year").orderBy(F.col("imdb_score").desc(), F.col("num_voted_users").desc(),
                                                 F.col("movie_id").asc())
    return m.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n) \
        .select("title_year", "position", "movie_id", "imdb_score")


UNOBSERVED_CATEGORIES_SQL = (
    "WITH d AS (SELECT * FROM (VALUES " + ", ".join(f"('{r}')" for r in RATING_DOMAIN) + ") t(content_rating)), "
    "c AS (SELECT content_rating, COUNT(*) AS n FROM (SELECT DISTINCT * FROM movies) GROUP BY ALL) "
    "SELECT d.content_rating, COALESCE(c.n, 0) AS n_films FROM d LEFT JOIN c ON c.content_rating = d.content_rating"
)


def unobserved_categories(spark: SparkSession, base: str, domain=tuple(RATING_DOMAIN)) -> DataFrame:
    """Films per declared content rating, including ratings with no films."""
    m = read_distinct(spark, base, "movies", ["content_rating"])
    c = m.groupBy("content_rating").agg(F.count(F.lit(1)).alias("_n"))
    d = spark.createDataFrame([(r,) for r in domain], "content_rating string")
    return d.join(c, "content_rating", "left").select("content_rating",
                                                      F.coalesce("_n", F.lit(0)).cast("long").alias("n_films"))


VALUE_RANKS_SQL = """
SELECT movie_id, title_year, imdb_score,
  CASE WHEN imdb_score IS NULL THEN NULL ELSE
    RANK() OVER (PARTITION BY title_year ORDER BY imdb_score DESC NULLS LAST)
    + (COUNT(*) OVER (PARTITION BY title_year, imdb_score) - 1) / 2.0 END AS rank
FROM (SELECT DISTINCT * FROM movies)
"""


def value_ranks(spark: SparkSession, base: str, method: str = "average", ascending: bool = False,
                pct: bool = False) -> DataFrame:
    """Rank imdb score within release year with a tie rule; null scores get a null rank.

    Ranks come from a small table with one row per (year, score) and its count, a
    map-side combined aggregate: a running count over a year's distinct scores gives the
    lowest rank of each score, and max, average, dense and percentage ranks follow from it.
    No task sorts a whole year. Only the 'first' rule orders rows, within ties (one task
    per (year, score)). The count table is joined back null-safely, as a year may be missing.
    """
    m = read_distinct(spark, base, "movies", ["movie_id", "title_year", "imdb_score"])
    x = F.col("imdb_score")
    o = F.col("imdb_score").asc() if ascending else F.col("imdb_score").desc()
    counts = m.where(x.isNotNull()).groupBy("title_year", "imdb_score").agg(F.count(F.lit(1)).alias("_k"))
    by_year = Window.partitionBy("title_year")
    running = Window.partitionBy("title_year").orderBy(o)
    counts = counts.select(
        F.col("title_year").alias("_y"), F.col("imdb_score").alias("_s"), "_k",
        F.coalesce(F.sum("_k").over(running.rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("_before"),
        F.row_number().over(running).alias("_dense"),
        F.sum("_k").over(by_year).alias("_n"), F.count(F.lit(1)).over(by_year).alias("_nd"))
    j = m.join(counts, m.title_year.eqNullSafe(F.col("_y")) & (x == F.col("_s")), "left")
    before, k = F.col("_before"), F.col("_k")
    if method == "min":
        r = before + 1
    elif method == "max":
        r = before + k
    elif method == "average":
        r = before + (k + 1) / 2.0
    elif method == "dense":
        r = F.col("_dense")
    elif method == "first":
        r = before + F.row_number().over(Window.partitionBy("title_year", "imdb_score").orderBy("movie_id"))
    else:
        raise ValueError(f"unknown method {method!r}")
    r = F.when(x.isNotNull(), r.cast("double"))
    if pct:
        r = r / (F.col("_nd") if method == "dense" else F.col("_n"))
    return j.select("movie_id", "title_year", "imdb_score", r.alias("rank"))


CERTIFICATE_MIX_SQL = """
WITH m AS (SELECT CAST(FLOOR(title_year / 10) * 10 AS INTEGER) AS decade, UPPER(TRIM(content_rating)) AS r
           FROM (SELECT DISTINCT * FROM movies) WHERE title_year IS NOT NULL),
f AS (SELECT decade, CASE r WHEN 'X' THEN 'NC-17' WHEN 'TV-14' THEN 'PG-13' ELSE r END AS certificate FROM m),
s AS (SELECT * FROM (VALUES ('G', 1), ('PG', 2), ('PG-13', 3), ('R', 4), ('NC-17', 5)) t(certificate, level)),
n AS (SELECT d.decade, s.certificate, s.level,
             (SELECT COUNT(*) FROM f WHERE f.decade = d.decade AND f.certificate = s.certificate) AS n_films,
             (SELECT COUNT(*) FROM f WHERE f.decade = d.decade AND COALESCE(f.certificate NOT IN (SELECT certificate FROM s), TRUE)) AS n_off_scale
      FROM (SELECT DISTINCT decade FROM f) d CROSS JOIN s)
SELECT decade, certificate, level, n_films, n_films / NULLIF(SUM(n_films) OVER (PARTITION BY decade), 0) AS share,
       SUM(n_films) OVER (PARTITION BY decade ORDER BY level) / NULLIF(SUM(n_films) OVER (PARTITION BY decade), 0) AS share_up_to, n_off_scale
FROM n
"""

#: Age certificates, mildest first, and old names of some.
CERTIFICATES = ("G", "PG", "PG-13", "R", "NC-17")
RENAMED_CERTIFICATES = {"X": "NC-17", "TV-14": "PG-13"}


def certificate_mix(spark: SparkSession, base: str, renamed: dict[str, str] = RENAMED_CERTIFICATES) -> DataFrame:
    """Per decade, films by age certificate on an ordered scale, with running shares and empty levels shown."""
    m = read_distinct(spark, base, "movies", ["movie_id", "title_year", "content_rating"]).where(F.col("title_year").isNotNull())
    rating = replace_values(F.upper(F.trim("content_rating")), {k.upper(): v for k, v in renamed.items()})
    level = F.coalesce(map_values(rating, {c: i + 1 for i, c in enumerate(CERTIFICATES)}), F.lit(0))
    decade = (F.floor(F.col("title_year") / 10) * 10).cast("int")
    counts = m.groupBy(decade.alias("decade")).agg(*[F.count(F.when(level == i, 1)).alias(f"n{i}") for i in range(len(CERTIFICATES) + 1)])
    n = [F.col(f"n{i}") for i in range(len(CERTIFICATES) + 1)]
    total = F.nullif(sum(n[2:], n[1]), F.lit(0))
    rows = [F.struct(F.lit(c).alias("certificate"), F.lit(i).alias("level"), n[i].alias("n_films"), (n[i] / total).alias("share"),
                     (sum(n[2:i + 1], n[1]) / total).alias("share_up_to")) for i, c in enumerate(CERTIFICATES, 1)]
    return counts.select("decade", n[0].alias("n_off_scale"), F.inline(F.array(*rows))).select(
        "decade", "certificate", "level", "n_films", "share", "share_up_to", "n_off_scale")
