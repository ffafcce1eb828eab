"""Shop session analytics over ``visit_actions`` and ``user_profiles``.

A session is the set of actions sharing a site-supplied ``session_id``.
Exact duplicate action rows are dropped once, by a shuffle on the whole row
(which spreads even a crawler's huge session evenly); every per-session
figure is then a partial-then-final aggregate, so no session is ever gathered
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json_fields import json_int, seller_label
from shopflow.functions.lists import id_array
from shopflow.functions.times import parse_time
from shopflow.operators.ranking import top_n, top_n_per_group
from shopflow.operators.sampling import stratified_quota_sample
from shopflow.operators.sequences import with_neighbour
from shopflow.operators.sizing import broadcast_if_small
from shopflow.session import use_utc, work_dir
from shopflow.sources.tables import read_table

DATE_RANGE = ("2026-03-01", "2026-03-30")
AGE_RANGE = (20, 50)
FLOW = (1, 2, 3, 4, 5, 6, 7)


# ---------------------------------------------------------------- building blocks

def read_actions(spark: SparkSession, root: str, date_range: tuple[str, str] | None = None
                 ) -> DataFrame:
    """Shop actions, optionally restricted to an inclusive range of session days.

    The range filter is on the raw ``date`` column, so it reaches the Parquet scan.
    """
    df = read_table(spark, root, "visit_actions")
    if date_range:
        df = df.where(F.col("date").between(*date_range))
    return df


def clean_keyword(col: Column | str) -> Column:
    """Search keyword trimmed of surrounding white space; null when empty."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def summarise_sessions(actions: DataFrame) -> DataFrame:
    """One row per session: user, start, visit_length, step_length, keywords, click_categories.

    ``visit_length`` is last minus first action time in whole seconds and
    ``step_length`` the number of distinct action rows.
    """
    t = parse_time("action_time")
    return (actions.dropDuplicates()
            .groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min(t).alias("start_time"),
                 F.max(t).alias("_end"),
                 F.count(F.lit(1)).alias("step_length"),
                 F.array_sort(F.collect_set(clean_keyword("search_keywords"))).alias("keywords"),
                 F.array_sort(F.collect_set(F.when(F.col("click_category_id") != -1,
                                                   F.col("click_category_id"))))
                 .alias("click_categories"))
            .withColumn("visit_length",
                        (F.unix_seconds("_end") - F.unix_seconds("start_time")).cast("bigint"))
            .drop("_end"))


def with_profiles(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join of sessions to their user's profile attributes."""
    return sessions.join(profiles.select("user_id", "age", "professional", "sex", "city"),
                         "user_id")


def filter_session_rows(sessions: DataFrame, age: tuple[int, int] | None = AGE_RANGE,
                        professions: Sequence[str] = (), cities: Sequence[str] = (),
                        sex: str | None = None, keywords: Sequence[str] = (),
                        categories: Sequence[int] = ()) -> DataFrame:
    """Sessions meeting every non-empty criterion; list criteria match on any shared element."""
    cond = F.lit(True)
    if age:
        cond = cond & F.col("age").between(*age)
    if professions:
        cond = cond & F.col("professional").isin(list(professions))
    if cities:
        cond = cond & F.col("city").isin(list(cities))
    if sex:
        cond = cond & (F.col("sex") == sex)
    if keywords:
        cond = cond & F.arrays_overlap("keywords", F.array(*[F.lit(k) for k in keywords]))
    if categories:
        cond = cond & F.arrays_overlap(
            "click_categories", F.array(*[F.lit(int(c)).cast("bigint") for c in categories]))
    return sessions.where(F.coalesce(cond, F.lit(False)))


def eligible_users(profiles: DataFrame, age: tuple[int, int] = AGE_RANGE) -> DataFrame:
    return profiles.where(F.col("age").between(*age)).select("user_id")


def eligible_actions(actions: DataFrame, profiles: DataFrame,
                     age: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Distinct action rows of users whose profile age lies in range (a semi-join).

    Repeats go first, spread by whole rows; after the join they would be sought where the
    join has put them, with all rows of a busy user in one task.
    """
    return actions.dropDuplicates().join(eligible_users(profiles, age), "user_id", "left_semi")


def category_counts(actions: DataFrame) -> DataFrame:
    """Click rows, order-list and pay-list occurrences per category; 0 when absent.

    The three kinds are one tagged explode followed by one conditional
    aggregate, so the actions are read and shuffled once.
    """
    clicks = F.when(F.col("click_category_id") != -1,
                    F.array(F.struct(F.col("click_category_id").alias("category_id"),
                                     F.lit("click").alias("kind"))))
    orders = F.transform(id_array("order_category_ids"),
                         lambda c: F.struct(c.alias("category_id"), F.lit("order").alias("kind")))
    pays = F.transform(id_array("pay_category_ids"),
                       lambda c: F.struct(c.alias("category_id"), F.lit("pay").alias("kind")))
    tagged = actions.select(F.explode(F.concat(
        F.coalesce(clicks, F.array().cast("array<struct<category_id:bigint,kind:string>>")),
        F.coalesce(orders, F.array().cast("array<struct<category_id:bigint,kind:string>>")),
        F.coalesce(pays, F.array().cast("array<struct<category_id:bigint,kind:string>>"))))
        .alias("t")).select("t.*")
    return tagged.groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"))


def category_order() -> list[Column]:
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def rank_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n(category_counts(actions), category_order(), n)
    return ranked.select("rank", "category_id", "click_count", "order_count", "pay_count")


def rank_sessions_per_category(actions: DataFrame, categories: DataFrame, n: int = 10
                               ) -> DataFrame:
    """For each listed category, the ``n`` sessions with most click rows on it."""
    top = F.broadcast(categories.select(F.col("category_id").alias("click_category_id")))
    counts = (actions.join(top, "click_category_id", "left_semi")
              .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    return top_n_per_group(counts, ["category_id"],
                           [F.col("click_count").desc(), F.col("session_id").asc()], n
                           ).select("category_id", "rank", "session_id", "click_count")


VISIT_BUCKETS = [("0s", 0, 0), ("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9),
                 ("10s_30s", 10, 30), ("31s_60s", 31, 60), ("1m_3m", 61, 180),
                 ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None)]
STEP_BUCKETS = [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30),
                ("31_60", 31, 60), ("60", 61, None)]


def _bucket_expr(col: str, buckets) -> Column:
    expr = None
    for name, lo, hi in buckets:
        cond = F.col(col) >= lo if hi is None else F.col(col).between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half-up to ``places`` decimals, computed exactly in integers."""
    scale = 10 ** places
    return F.when(den > 0, F.floor((num * (2 * scale) + den) / (den * 2)) / F.lit(float(scale)))


def session_distribution(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Count and share of sessions per visit-length and step-length bucket; every bucket present."""
    counted = sessions.select(
        _bucket_expr("visit_length", VISIT_BUCKETS).alias("visit_bucket"),
        _bucket_expr("step_length", STEP_BUCKETS).alias("step_bucket"))
    long_form = counted.select(F.explode(F.array(
        F.struct(F.lit("visit_length").alias("measure"), F.col("visit_bucket").alias("bucket")),
        F.struct(F.lit("step_length").alias("measure"), F.col("step_bucket").alias("bucket"))
    )).alias("m")).select("m.*")
    counts = long_form.groupBy("measure", "bucket").agg(F.count(F.lit(1)).alias("session_count"))
    all_buckets = spark.createDataFrame(
        [("visit_length", b[0]) for b in VISIT_BUCKETS] + [("step_length", b[0]) for b in STEP_BUCKETS],
        "measure string, bucket string")
    total = sessions.agg(F.count(F.lit(1)).alias("_total")).scalar()
    return (F.broadcast(all_buckets).join(counts, ["measure", "bucket"], "left")
            .withColumn("_total", total)
            .select("measure", "bucket",
                    F.coalesce("session_count", F.lit(0)).cast("bigint").alias("session_count"),
                    half_up_ratio(F.coalesce("session_count", F.lit(0)), F.col("_total"), 2)
                    .alias("ratio")))


def session_starts(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "start_time",
                           F.to_date("start_time").alias("start_day"),
                           F.hour("start_time").alias("start_hour"))


# ---------------------------------------------------------------- queries

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session of a known user, with the user's profile attributes."""
    use_utc(spark)
    sessions = summarise_sessions(read_actions(spark, root))
    return with_profiles(sessions, read_table(spark, root, "user_profiles")).select(
        "session_id", "user_id", "start_time", "visit_length", "step_length", "keywords",
        "click_categories", "age", "professional", "sex", "city")


def filter_sessions(spark: SparkSession, root: str, age=AGE_RANGE, sex: str = "female",
                    categories: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Sessions of 20-50 year old female users that clicked any of categories 1, 2, 3."""
    use_utc(spark)
    sessions = with_profiles(summarise_sessions(read_actions(spark, root)),
                             read_table(spark, root, "user_profiles"))
    return filter_session_rows(sessions, age=age, sex=sex, categories=categories).select(
        "session_id", "user_id", "visit_length", "step_length")


def top_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten categories with most clicks, then orders, then payments, among eligible users."""
    actions = eligible_actions(read_actions(spark, root), read_table(spark, root, "user_profiles"))
    return rank_categories(actions, n)


def top_sessions_per_category(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each of the ten top categories, the ten sessions that clicked it most."""
    actions = eligible_actions(read_actions(spark, root),
                               read_table(spark, root, "user_profiles")).cache()
    return rank_sessions_per_category(actions, rank_categories(actions, 10), n)


def stratified_session_sample(spark: SparkSession, root: str, total: int = 100,
                              seed: int = 7) -> DataFrame:
    """About ``total`` sessions of eligible users, spread over start days and hours by traffic."""
    use_utc(spark)
    actions = read_actions(spark, root).join(
        eligible_users(read_table(spark, root, "user_profiles")), "user_id", "left_semi")
    # a repeated row doesn't change when a session starts, so repeats need not be removed
    starts = session_starts(actions.groupBy("session_id").agg(F.min(parse_time("action_time")).alias("start_time")))
    return stratified_quota_sample(starts, "session_id", "start_day", "start_hour", total, seed
                                   ).select("session_id", "start_day", "start_hour", "start_time")


def session_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions starting in each day and hour, and that day's total, in one pass."""
    use_utc(spark)
    t = parse_time("action_time")
    starts = (read_actions(spark, root).groupBy("session_id").agg(F.min(t).alias("start_time")))
    per_hour = (starts.groupBy(F.to_date("start_time").alias("start_day"),
                               F.hour("start_time").alias("start_hour"))
                .agg(F.count(F.lit(1)).alias("session_count")))
    return per_hour.withColumn("day_count", F.sum("session_count").over(
        Window.partitionBy("start_day")).cast("bigint"))


def session_length_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All sessions in one global order, longest first, with a 1-based ordinal."""
    from shopflow.operators.ranking import global_ordinal
    use_utc(spark)
    sessions = summarise_sessions(read_actions(spark, root)).select(
        "session_id", "visit_length", "step_length")
    ranked = global_ordinal(sessions, [F.col("visit_length").desc(), F.col("step_length").desc(),
                                       F.col("session_id").asc()])
    return ranked.select("ordinal", "session_id", "visit_length", "step_length")


def session_statistics_job(spark: SparkSession, root: str, task_id: str = "session-stats",
                           date_range: tuple[str, str] = DATE_RANGE, age=AGE_RANGE,
                           out: str | None = None) -> DataFrame:
    """The whole batch session job under one run id.

    Summarises sessions of the date range, keeps those of users aged 20-50,
    and writes (each tagged with ``task_id``) the session summaries, the
    length distribution, a stratified sample, the top-10 categories and
    their top-10 sessions.  Returns the distribution.
    """
    use_utc(spark)
    out = out or work_dir(spark, "session-statistics")
    actions = read_actions(spark, root, date_range)
    profiles = read_table(spark, root, "user_profiles")
    sessions = with_profiles(summarise_sessions(actions), profiles)
    passing = filter_session_rows(sessions, age=age).persist()
    tag = F.lit(task_id).alias("task_id")
    passing.select(tag, "*").write.mode("overwrite").parquet(f"{out}/session_summaries")
    dist = session_distribution(spark, passing.select("visit_length", "step_length"))
    dist.select(tag, "*").write.mode("overwrite").parquet(f"{out}/distribution")
    sample = stratified_quota_sample(session_starts(passing), "session_id", "start_day",
                                     "start_hour", 100, 7)
    sample.select(tag, "*").write.mode("overwrite").parquet(f"{out}/sample")
    # repeats go before the join, which would bring all rows of a session into one task
    kept = actions.dropDuplicates().join(passing.select("session_id"), "session_id", "left_semi").persist()
    cats = rank_categories(kept, 10).persist()
    cats.select(tag, "*").write.mode("overwrite").parquet(f"{out}/top_categories")
    rank_sessions_per_category(kept, cats, 10).select(tag, "*").write.mode("overwrite").parquet(
        f"{out}/top_sessions")
    for df in (cats, kept, passing):
        df.unpersist()
    return spark.read.parquet(f"{out}/distribution").select(
        "task_id", "measure", "bucket", "session_count", "ratio")


def page_conversion_rates(actions: DataFrame, flow: Sequence[int] = FLOW) -> DataFrame:
    """Counts of adjacent page pairs along ``flow`` and step-to-step conversion rates.

    The successor of each action inside its session comes from
    :func:`with_neighbour`, partitioned by (session, hour) so a crawler's
    endless session is spread over many tasks.
    """
    spark = actions.sparkSession
    t = parse_time("action_time")
    rows = actions.dropDuplicates().select("session_id", "page_id", t.alias("t"),
                                           F.unix_micros(t).alias("t_us"))
    # a total order inside a session: time, then page, then a row-unique tiebreak
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    paired = with_neighbour(rows, ["session_id"], ["t_us", "page_id", "_tie"], ["page_id"],
                            F.date_trunc("hour", "t"), "next")
    pairs = [(i + 1, f"{p}_{q}", p, q) for i, (p, q) in enumerate(zip(flow, flow[1:]))]
    steps = spark.createDataFrame(pairs, "step int, pair string, page_id bigint, next_page_id bigint")
    counts = (paired.where(F.col("next_page_id").isNotNull())
              .join(F.broadcast(steps.select("page_id", "next_page_id")),
                    ["page_id", "next_page_id"], "left_semi")
              .groupBy("page_id", "next_page_id").agg(F.count(F.lit(1)).alias("pair_count")))
    first_views = rows.where(F.col("page_id") == flow[0]).agg(
        F.count(F.lit(1)).alias("first_page_views")).scalar()
    joined = (F.broadcast(steps).join(counts, ["page_id", "next_page_id"], "left")
              .withColumn("first_page_views", first_views)
              .withColumn("pair_count", F.coalesce("pair_count", F.lit(0)).cast("bigint")))
    prev = F.lag("pair_count").over(Window.orderBy("step"))
    den = F.when(F.col("step") == 1, F.col("first_page_views")).otherwise(prev)
    return joined.select("step", "pair", "pair_count",
                         half_up_ratio(F.col("pair_count"), den, 2).alias("rate"))


def page_conversion(spark: SparkSession, root: str, task_id: str = "page-flow",
                    date_range: tuple[str, str] = DATE_RANGE, flow: Sequence[int] = FLOW,
                    out: str | None = None) -> DataFrame:
    """The page-flow job: pair counts and conversion rates, written tagged with ``task_id``."""
    use_utc(spark)
    out = out or work_dir(spark, "page-conversion")
    result = page_conversion_rates(read_actions(spark, root, date_range), flow)
    result.select(F.lit(task_id).alias("task_id"), "*").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("step", "pair", "pair_count", "rate")


def area_level(area: Column) -> Column:
    return (F.when(area.isin("north", "east"), "A")
            .when(area.isin("central", "south"), "B")
            .when(area.isin("south-west", "north-west"), "C")
            .otherwise("D"))


def product_sellers(products: DataFrame) -> DataFrame:
    status = json_int("extend_info", "$.product_status")
    return products.select("product_id", "product_name", status.alias("product_status"),
                           seller_label(status).alias("seller"))


def area_top_products_frame(actions: DataFrame, cities: DataFrame, products: DataFrame,
                            n: int = 3) -> DataFrame:
    """Most-clicked products per sales area with cities involved, area tier and seller type.

    ``city_areas`` and ``products`` are small dimension tables; each is
    broadcast only after its size is checked.
    """
    clicks = actions.where(F.col("click_product_id") != -1).dropDuplicates()
    areas = broadcast_if_small(cities.select(
        "city_id", "city_name", F.lower(F.trim("area")).alias("area")).where(
        F.col("area").isNotNull()))
    per = (clicks.select("city_id", "click_product_id").join(areas, "city_id")
           .groupBy("area", F.col("click_product_id").alias("product_id"))
           .agg(F.count(F.lit(1)).alias("click_count"),
                F.array_join(F.array_sort(F.collect_set(
                    F.concat_ws(":", F.col("city_id").cast("string"), "city_name"))), ",")
                .alias("city_infos")))
    top = top_n_per_group(per, ["area"], [F.col("click_count").desc(), F.col("product_id").asc()],
                          n)
    sellers = broadcast_if_small(product_sellers(products), 1_000_000)
    return (top.join(sellers, "product_id", "left")
            .select("area", area_level(F.col("area")).alias("area_level"), "product_id",
                    "click_count", "city_infos", "product_name",
                    F.coalesce("seller", F.lit("Third Party")).alias("product_status")))


def area_top_products(spark: SparkSession, root: str, task_id: str = "area-top",
                      date_range: tuple[str, str] = DATE_RANGE, n: int = 3,
                      out: str | None = None) -> DataFrame:
    """The regional job: three most-clicked products per area, written tagged with ``task_id``."""
    out = out or work_dir(spark, "area-top-products")
    result = area_top_products_frame(read_actions(spark, root, date_range),
                                     read_table(spark, root, "city_areas"),
                                     read_table(spark, root, "products"), n)
    result.select(F.lit(task_id).alias("task_id"), "*").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("task_id")


def product_seller_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Product to seller type, parsed from the catalogue's JSON field."""
    return product_sellers(read_table(spark, root, "products")).select(
        "product_id", "product_name", "product_status", "seller")


def normalise_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with trimmed lower-case profession and sex, and an age band."""
    p = read_table(spark, root, "user_profiles")

    def clean(c):
        v = F.lower(F.trim(F.col(c)))
        return F.when(v != "", v)
    band = (F.when(F.col("age").isNull(), "unknown").when(F.col("age") < 20, "under_20")
            .when(F.col("age") <= 50, "20_50").otherwise("over_50"))
    return p.select("user_id", "age", band.alias("age_band"), clean("professional").alias(
        "professional"), clean("sex").alias("sex"), "city")


def actions_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every click row with its user's age, sex and city; unknown users kept with nulls."""
    clicks = read_actions(spark, root).where(F.col("click_product_id") != -1).select(
        "session_id", "user_id", "action_time", "click_product_id")
    prof = read_table(spark, root, "user_profiles").select(
        "user_id", "age", "sex", "city", F.lit(True).alias("has_profile"))
    return clicks.join(prof, "user_id", "left").select(
        "session_id", "user_id", "action_time", "click_product_id", "age", "sex", "city",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"))


def distinct_visitors_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and (user, session) pairs per page and day, with row counts."""
    a = read_actions(spark, root)
    return a.groupBy("date", "page_id").agg(
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("user_id", "session_id").alias("distinct_pairs"),
        F.count(F.lit(1)).alias("action_rows"))


def city_day_grid(spark: SparkSession, root: str, first_day: str = "2026-03-01",
                  last_day: str = "2026-03-30") -> DataFrame:
    """Every city crossed with every day of the range, action counts filled with zero."""
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    grid = read_table(spark, root, "city_areas").select("city_id", "city_name",
                                                        F.explode(days).alias("day"))
    counts = (read_actions(spark, root, (first_day, last_day))
              .groupBy("city_id", F.to_date("date").alias("day"))
              .agg(F.count(F.lit(1)).alias("action_rows")))
    return grid.join(counts, ["city_id", "day"], "left").select(
        "city_id", "city_name", "day", F.coalesce("action_rows", F.lit(0)).alias("action_rows"))


def keyword_counts(actions: DataFrame) -> DataFrame:
    from shopflow.functions.text import space_tokens
    words = actions.select(F.explode(space_tokens("search_keywords")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return counts


def keyword_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word frequencies over all search keywords, most frequent first, exported as text lines."""
    from shopflow.operators.ranking import global_ordinal
    counts = keyword_counts(read_actions(spark, root))
    ranked = global_ordinal(counts, [F.col("word_count").desc(), F.col("word").asc()], "rank")
    out = out or work_dir(spark, "keyword-word-count")
    ranked.select(F.concat_ws(",", "word", F.col("word_count").cast("string"))).write.mode(
        "overwrite").text(out)
    return ranked.select("word", "word_count", F.col("rank").cast("int").alias("rank"))


def sample_sessions_fraction(spark: SparkSession, root: str, fraction: float = 0.4,
                             seed: int = 1) -> DataFrame:
    """A seeded Bernoulli sample of sessions decided by the session id alone."""
    from shopflow.operators.sampling import keyed_bernoulli
    sessions = read_actions(spark, root).select("session_id").distinct()
    return keyed_bernoulli(sessions, "session_id", fraction, seed)


def train_test_split(spark: SparkSession, root: str, weights=(0.8, 0.2), seed: int = 42
                     ) -> DataFrame:
    """Disjoint, exhaustive 80/20 split of users, decided by the user id and the seed."""
    from shopflow.operators.sampling import keyed_split
    users = read_table(spark, root, "user_profiles").select("user_id", "age", "sex")
    return keyed_split(users, "user_id", weights, ("train", "test"), seed).select(
        "user_id", "split", "age", "sex")


def with_file_position(df: DataFrame, col: str = "seq") -> DataFrame:
    """Add each row's 0-based position in file order (files by path, rows by index in file).

    Positions come from the Parquet reader's ``_metadata.row_index`` plus the
    row count of all earlier files; only the per-file counts (one row per
    file) are combined in one place, so no global sort or single task is needed.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    files = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(
        Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_file")
            .withColumn(col, (F.col("_offset") + F.col("_row")).cast("bigint"))
            .drop("_file", "_row", "_offset"))


NORMALISED_ACTIONS_SCHEMA = (
    "seq bigint, user_id bigint, session_id string, page_id bigint, action_time timestamp, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids array<bigint>, order_product_ids array<bigint>, "
    "pay_category_ids array<bigint>, pay_product_ids array<bigint>, city_id bigint, "
    "action_date date")


def normalise_actions(actions: DataFrame) -> DataFrame:
    """Typed shop actions: real timestamps, id lists as arrays, missing markers as nulls."""
    from shopflow.functions.lists import id_array

    def known(c):
        return F.when(F.col(c) != -1, F.col(c))

    def ids(c):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), id_array(c))
    return with_file_position(actions).select(
        "seq", F.to_date("date").alias("action_date"), known("user_id").alias("user_id"),
        "session_id", known("page_id").alias("page_id"),
        parse_time("action_time").alias("action_time"),
        clean_keyword("search_keywords").alias("search_keyword"),
        known("click_category_id").alias("click_category_id"),
        known("click_product_id").alias("click_product_id"),
        ids("order_category_ids").alias("order_category_ids"),
        ids("order_product_ids").alias("order_product_ids"),
        ids("pay_category_ids").alias("pay_category_ids"),
        ids("pay_product_ids").alias("pay_product_ids"), known("city_id").alias("city_id"))


def normalise_visit_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw shop actions ingested into a typed table partitioned by action date."""
    use_utc(spark)
    out = out or work_dir(spark, "visit-actions-typed")
    normalise_actions(read_actions(spark, root)).write.mode("overwrite").partitionBy(
        "action_date").parquet(out)
    return spark.read.schema(NORMALISED_ACTIONS_SCHEMA).parquet(out).select(
        "seq", "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
        "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
        "pay_category_ids", "pay_product_ids", "city_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SESSION_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions),
s AS (
  SELECT session_id, min(user_id) AS user_id,
         min(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
         CAST(epoch(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
              - epoch(min(strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS visit_length,
         count(*) AS step_length,
         coalesce(list_sort(list_distinct(list(regexp_replace(search_keywords, '^\\s+|\\s+$', '', 'g'))
              FILTER (WHERE regexp_replace(search_keywords, '^\\s+|\\s+$', '', 'g') <> ''))), []) AS keywords,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id <> -1))), [])
              AS click_categories
  FROM a GROUP BY session_id)
SELECT s.session_id, s.user_id, s.start_time, s.visit_length, s.step_length, s.keywords,
       s.click_categories, p.age, p.professional, p.sex, p.city
FROM s JOIN user_profiles p ON p.user_id = s.user_id
"""

FILTER_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions),
s AS (
  SELECT session_id, min(user_id) AS user_id,
         CAST(epoch(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
              - epoch(min(strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS visit_length,
         count(*) AS step_length,
         bool_or(click_category_id IN (1, 2, 3)) AS hit
  FROM a GROUP BY session_id)
SELECT s.session_id, s.user_id, s.visit_length, s.step_length
FROM s JOIN user_profiles p ON p.user_id = s.user_id
WHERE p.age BETWEEN 20 AND 50 AND p.sex = 'female' AND s.hit
"""

_CATEGORY_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions
           WHERE user_id IN (SELECT user_id FROM user_profiles WHERE age BETWEEN 20 AND 50)),
ev AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM a WHERE click_category_id <> -1
  UNION ALL
  SELECT TRY_CAST(trim(t) AS BIGINT), 'order' FROM (SELECT unnest(string_split(order_category_ids, ',')) AS t FROM a) WHERE trim(t) <> ''
  UNION ALL
  SELECT TRY_CAST(trim(t) AS BIGINT), 'pay' FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS t FROM a) WHERE trim(t) <> ''),
c AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM ev WHERE category_id IS NOT NULL GROUP BY category_id),
r AS (SELECT *, row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                   category_id) AS rank FROM c)
"""

TOP_CATEGORIES_SQL = _CATEGORY_COUNTS_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, category_id, click_count, order_count, pay_count
FROM r WHERE rank <= 10
"""

TOP_SESSIONS_PER_CATEGORY_SQL = _CATEGORY_COUNTS_SQL + """,
sc AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM a
       WHERE click_category_id IN (SELECT category_id FROM r WHERE rank <= 10)
       GROUP BY 1, 2),
rs AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rk FROM sc)
SELECT category_id, CAST(rk AS INTEGER) AS rank, session_id, click_count FROM rs WHERE rk <= 10
"""

SESSION_HOUR_COUNTS_SQL = """
WITH s AS (SELECT session_id, min(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS st
           FROM visit_actions GROUP BY session_id),
h AS (SELECT CAST(st AS DATE) AS start_day, CAST(hour(st) AS INTEGER) AS start_hour,
             count(*) AS session_count FROM s GROUP BY 1, 2)
SELECT start_day, start_hour, session_count,
       CAST(sum(session_count) OVER (PARTITION BY start_day) AS BIGINT) AS day_count FROM h
"""

SESSION_LENGTH_RANKING_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions),
s AS (SELECT session_id,
             CAST(epoch(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
                  - epoch(min(strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS visit_length,
             count(*) AS step_length FROM a GROUP BY session_id)
SELECT row_number() OVER (ORDER BY visit_length DESC, step_length DESC, session_id) AS ordinal,
       session_id, visit_length, step_length FROM s
"""

SESSION_STATISTICS_JOB_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions WHERE date BETWEEN '2026-03-01' AND '2026-03-30'),
s AS (SELECT session_id, min(user_id) AS user_id,
             CAST(epoch(max(strptime(action_time, '%Y-%m-%d %H:%M:%S')))
                  - epoch(min(strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS vl,
             count(*) AS sl FROM a GROUP BY session_id),
p AS (SELECT s.* FROM s JOIN user_profiles u ON u.user_id = s.user_id WHERE u.age BETWEEN 20 AND 50),
b(measure, bucket, lo, hi) AS (VALUES
  ('visit_length', '0s', 0, 0), ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6),
  ('visit_length', '7s_9s', 7, 9), ('visit_length', '10s_30s', 10, 30),
  ('visit_length', '31s_60s', 31, 60), ('visit_length', '1m_3m', 61, 180),
  ('visit_length', '3m_10m', 181, 600), ('visit_length', '10m_30m', 601, 1800),
  ('visit_length', '30m', 1801, 9223372036854775807),
  ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
  ('step_length', '10_30', 10, 30), ('step_length', '31_60', 31, 60),
  ('step_length', '60', 61, 9223372036854775807)),
c AS (SELECT b.measure, b.bucket,
             (SELECT count(*) FROM p WHERE (CASE WHEN b.measure = 'visit_length' THEN p.vl ELSE p.sl END)
                BETWEEN b.lo AND b.hi) AS session_count FROM b),
t AS (SELECT count(*) AS total FROM p)
SELECT 'session-stats' AS task_id, measure, bucket, session_count,
       CASE WHEN total > 0 THEN floor((session_count * 200 + total) / (total * 2)) / 100.0 END AS ratio
FROM c, t
"""

PAGE_CONVERSION_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions WHERE date BETWEEN '2026-03-01' AND '2026-03-30'),
o AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id
        ORDER BY strptime(action_time, '%Y-%m-%d %H:%M:%S'), page_id) AS nxt FROM a),
steps(step, p, q) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)),
c AS (SELECT steps.step, steps.p, steps.q,
             (SELECT count(*) FROM o WHERE o.page_id = steps.p AND o.nxt = steps.q) AS pair_count
      FROM steps),
v AS (SELECT count(*) AS views FROM a WHERE page_id = 1),
r AS (SELECT c.*, CASE WHEN step = 1 THEN views ELSE lag(pair_count) OVER (ORDER BY step) END AS den
      FROM c, v)
SELECT CAST(step AS INTEGER) AS step, p || '_' || q AS pair, pair_count,
       CASE WHEN den > 0 THEN floor((pair_count * 200 + den) / (den * 2)) / 100.0 END AS rate
FROM r
"""

AREA_TOP_PRODUCTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_actions
           WHERE date BETWEEN '2026-03-01' AND '2026-03-30' AND click_product_id <> -1),
ca AS (SELECT city_id, city_name, lower(trim(area)) AS area FROM city_areas WHERE area IS NOT NULL),
j AS (SELECT ca.area, a.click_product_id AS product_id, a.city_id, ca.city_name FROM a JOIN ca USING (city_id)),
g AS (SELECT area, product_id, count(*) AS click_count,
             array_to_string(list_sort(list_distinct(list(CAST(city_id AS VARCHAR) || ':' || city_name))), ',') AS city_infos
      FROM j GROUP BY area, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rk FROM g),
st AS (SELECT product_id, product_name,
              CASE WHEN regexp_matches(json_extract_string(TRY_CAST(extend_info AS JSON), '$.product_status'), '^\\s*-?[0-9]+\\s*$')
                   THEN TRY_CAST(trim(json_extract_string(TRY_CAST(extend_info AS JSON), '$.product_status')) AS INTEGER) END AS status
       FROM products)
SELECT r.area,
       CASE WHEN r.area IN ('north', 'east') THEN 'A' WHEN r.area IN ('central', 'south') THEN 'B'
            WHEN r.area IN ('south-west', 'north-west') THEN 'C' ELSE 'D' END AS area_level,
       r.product_id, r.click_count, r.city_infos, st.product_name,
       CASE WHEN st.status = 0 THEN 'Self' ELSE 'Third Party' END AS product_status
FROM r LEFT JOIN st USING (product_id) WHERE r.rk <= 3
"""

PRODUCT_SELLER_LOOKUP_SQL = """
WITH st AS (SELECT product_id, product_name,
              CASE WHEN regexp_matches(json_extract_string(TRY_CAST(extend_info AS JSON), '$.product_status'), '^\\s*-?[0-9]+\\s*$')
                   THEN TRY_CAST(trim(json_extract_string(TRY_CAST(extend_info AS JSON), '$.product_status')) AS INTEGER) END AS product_status
       FROM products)
SELECT product_id, product_name, product_status,
       CASE WHEN product_status = 0 THEN 'Self' ELSE 'Third Party' END AS seller FROM st
"""

NORMALISE_PROFILES_SQL = """
SELECT user_id, age,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under_20' WHEN age <= 50 THEN '20_50'
            ELSE 'over_50' END AS age_band,
       nullif(lower(trim(professional)), '') AS professional, nullif(lower(trim(sex)), '') AS sex, city
FROM user_profiles
"""

ACTIONS_WITH_PROFILES_SQL = """
SELECT a.session_id, a.user_id, a.action_time, a.click_product_id, p.age, p.sex, p.city,
       p.user_id IS NOT NULL AS has_profile
FROM visit_actions a LEFT JOIN user_profiles p ON p.user_id = a.user_id
WHERE a.click_product_id <> -1
"""

DISTINCT_VISITORS_PER_PAGE_SQL = """
SELECT date, page_id, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT (user_id, session_id)) AS distinct_pairs, count(*) AS action_rows
FROM visit_actions GROUP BY date, page_id
"""

CITY_DAY_GRID_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(x)),
c AS (SELECT city_id, CAST(date AS DATE) AS day, count(*) AS n FROM visit_actions
      WHERE date BETWEEN '2026-03-01' AND '2026-03-30' GROUP BY 1, 2)
SELECT ca.city_id, ca.city_name, d.day, coalesce(c.n, 0) AS action_rows
FROM city_areas ca CROSS JOIN d LEFT JOIN c ON c.city_id = ca.city_id AND c.day = d.day
"""

KEYWORD_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(search_keywords, ' ')) AS word FROM visit_actions
           WHERE search_keywords IS NOT NULL),
c AS (SELECT word, count(*) AS word_count FROM w WHERE word <> '' GROUP BY word)
SELECT word, word_count, CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank FROM c
"""

NORMALISE_VISIT_ACTIONS_SQL = """
WITH a AS (SELECT row_number() OVER () - 1 AS seq, * FROM visit_actions)
SELECT seq, TRY_CAST(date AS DATE) AS action_date, nullif(user_id, -1) AS user_id, session_id,
       nullif(page_id, -1) AS page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
       nullif(regexp_replace(search_keywords, '^\\s+|\\s+$', '', 'g'), '') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
       CASE WHEN order_category_ids <> '' THEN list_filter(list_transform(list_filter(list_transform(
            string_split(order_category_ids, ','), lambda t: trim(t)), lambda t: t <> ''), lambda t: TRY_CAST(t AS BIGINT)), lambda v: v IS NOT NULL) END AS order_category_ids,
       CASE WHEN order_product_ids <> '' THEN list_filter(list_transform(list_filter(list_transform(
            string_split(order_product_ids, ','), lambda t: trim(t)), lambda t: t <> ''), lambda t: TRY_CAST(t AS BIGINT)), lambda v: v IS NOT NULL) END AS order_product_ids,
       CASE WHEN pay_category_ids <> '' THEN list_filter(list_transform(list_filter(list_transform(
            string_split(pay_category_ids, ','), lambda t: trim(t)), lambda t: t <> ''), lambda t: TRY_CAST(t AS BIGINT)), lambda v: v IS NOT NULL) END AS pay_category_ids,
       CASE WHEN pay_product_ids <> '' THEN list_filter(list_transform(list_filter(list_transform(
            string_split(pay_product_ids, ','), lambda t: trim(t)), lambda t: t <> ''), lambda t: TRY_CAST(t AS BIGINT)), lambda v: v IS NOT NULL) END AS pay_product_ids,
       nullif(city_id, -1) AS city_id
FROM a
"""
