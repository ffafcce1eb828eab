import datetime as dt
from collections import Counter

from shopflow.plans import commerce

from tests.conftest import collect_set

# Made-up shop actions for the test: duplicates, dirty keywords and id lists.
A = "2026-03-01"


def action(user, session, page, t, kw=None, click_cat=-1, click_prod=-1, order_cats=None,
           pay_cats=None, city=1, date=A):
    return (date, user, session, page, t, kw, click_cat, click_prod, order_cats, None, pay_cats,
            None, city)


PROFILES = [(1, "u1", "n1", 30, "Engineer ", "c1", "female"),
            (2, "u2", "n2", None, "teacher", None, None),
            (3, "u3", "n3", 55, "", "c3", "male")]


def test_session_summary_dedupes_and_cleans(spark, tables):
    rows = [
        action(1, "s1", 1, "2026-03-01 10:00:00", kw="  Boots "),
        action(1, "s1", 1, "2026-03-01 10:00:00", kw="  Boots "),  # exact duplicate
        action(1, "s1", 2, "2026-03-01 10:00:05", kw=""),
        action(1, "s1", 3, "2026-03-01 10:01:00", click_cat=7, click_prod=70),
        action(1, "s1", 3, "2026-03-01 10:01:00", click_cat=7, click_prod=71),
        action(9, "s9", 1, "2026-03-01 11:00:00"),  # unknown user drops out
        action(2, "s2", 4, "2026-03-01 23:59:59", kw="größe 42"),
    ]
    root = tables(visit_actions=rows, user_profiles=PROFILES)
    out = {r["session_id"]: r for r in commerce.session_summary(spark, root).collect()}
    assert set(out) == {"s1", "s2"}
    s1 = out["s1"]
    assert s1["visit_length"] == 60 and s1["step_length"] == 4
    assert s1["keywords"] == ["Boots"] and s1["click_categories"] == [7]
    assert s1["start_time"] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert out["s2"]["visit_length"] == 0 and out["s2"]["keywords"] == ["größe 42"]
    assert out["s2"]["age"] is None and out["s2"]["city"] is None


def test_top_categories_counts_dirty_lists(spark, tables):
    rows = [
        action(1, "s1", 1, "2026-03-01 10:00:00", click_cat=5),
        action(1, "s1", 1, "2026-03-01 10:00:01", order_cats="5, 6,,6,"),
        action(1, "s1", 1, "2026-03-01 10:00:02", pay_cats="6"),
        action(1, "s1", 1, "2026-03-01 10:00:03", order_cats=""),
        action(3, "s3", 1, "2026-03-01 10:00:04", click_cat=9),  # age 55: filtered out
    ]
    root = tables(visit_actions=rows, user_profiles=PROFILES)
    got = collect_set(commerce.top_categories(spark, root), "rank", "category_id", "click_count",
                      "order_count", "pay_count")
    assert got == [(1, 5, 1, 1, 0), (2, 6, 0, 2, 1)]


def test_page_conversion_adjacent_pairs_only(spark, tables):
    t = "2026-03-01 10:00:0%d"
    rows = [action(1, "s1", p, t % i) for i, p in enumerate([1, 2, 3, 1, 3, 2])]
    rows.append(action(1, "s2", 1, t % 0))
    root = tables(visit_actions=rows)
    out = {r["step"]: r for r in commerce.page_conversion(spark, root).collect()}
    assert out[1]["pair"] == "1_2" and out[1]["pair_count"] == 1
    assert out[1]["rate"] == 0.33  # one 1->2 pair over three views of page 1
    assert out[2]["pair_count"] == 1 and out[2]["rate"] == 1.0
    assert out[3]["pair_count"] == 0 and out[3]["rate"] == 0.0
    assert out[4]["rate"] is None  # zero denominator


def test_session_distribution_every_bucket(spark, tables):
    rows = [action(1, "a", 1, "2026-03-01 10:00:00"),
            action(1, "b", 1, "2026-03-01 10:00:00"), action(1, "b", 2, "2026-03-01 11:00:00")]
    root = tables(visit_actions=rows, user_profiles=PROFILES)
    out = {(r["measure"], r["bucket"]): (r["session_count"], r["ratio"])
           for r in commerce.session_statistics_job(spark, root, task_id="t1").collect()}
    assert len(out) == 16
    assert out[("visit_length", "0s")] == (1, 0.5)
    assert out[("visit_length", "30m")] == (1, 0.5)
    assert out[("step_length", "1_3")] == (2, 1.0)
    assert out[("step_length", "60")] == (0, 0.0)


def test_stratified_sample_quota(spark, tables):
    rows = []
    for i in range(12):
        hour = 10 if i < 8 else 11
        rows.append(action(1, f"s{i}", 1, f"2026-03-01 {hour}:00:{i:02d}"))
    root = tables(visit_actions=rows, user_profiles=PROFILES)
    a = commerce.stratified_session_sample(spark, root, total=6, seed=3).collect()
    b = commerce.stratified_session_sample(spark, root, total=6, seed=3).collect()
    hours = sorted(r["start_hour"] for r in a)
    # one day: per_day = 6; hour 10 has 8 of 12 -> floor(8*6/12)=4, hour 11 -> 2
    assert hours == [10, 10, 10, 10, 11, 11]
    assert sorted(r["session_id"] for r in a) == sorted(r["session_id"] for r in b)


def test_every_day_of_the_sample_gives_its_number(spark, tables):
    import random
    rng, sizes = random.Random(1), [1, 2, 5, 40, 90]
    rows = [action(1, f"s{d}-{i}", 1, f"2026-03-0{d + 1} {rng.randrange(24):02d}:00:00") for d, n in enumerate(sizes) for i in range(n)]
    root = tables(visit_actions=rows + rows[:20], user_profiles=PROFILES)
    sample = commerce.stratified_session_sample(spark, root, total=24).collect()  # four a day
    found = Counter(r.start_day.day - 1 for r in sample)
    assert [found[d] for d in range(5)] == [1, 2, 4, 4, 4]
    per_hour, chosen = Counter((r[4][:13]) for r in rows), Counter(r.start_time.strftime("%Y-%m-%d %H") for r in sample)
    for hour, n in per_hour.items():
        day = int(hour[8:10]) - 1
        assert abs(chosen[hour] - min(4, sizes[day]) * n / sizes[day]) < 1
    assert len(commerce.stratified_session_sample(spark, root, total=1).collect()) == 5


def test_area_top_products_seller_parsing(spark, tables):
    cities = [(1, "Alpha", " East "), (2, "Beta", None), (3, "Gamma", "north")]
    products = [(10, "p10", '{"product_status": 0}'), (11, "p11", '{"product_status": "0"}'),
                (12, "p12", "not json"), (13, "p13", None)]
    rows = [action(1, "s", 1, "2026-03-01 10:00:00", click_cat=1, click_prod=p, city=c)
            for p, c in [(10, 1), (10, 3), (11, 1), (12, 1), (13, 1), (13, 1), (14, 2)]]
    rows.append(action(1, "s", 1, "2026-03-01 10:00:09", click_cat=1, click_prod=13, city=1))
    root = tables(visit_actions=rows, city_areas=cities, products=products)
    out = commerce.area_top_products(spark, root).collect()
    by = {(r["area"], r["product_id"]): r for r in out}
    assert set(by) == {("east", 13), ("east", 10), ("east", 11), ("north", 10)}
    assert by[("east", 13)]["click_count"] == 2 and by[("east", 13)]["product_status"] == "Third Party"
    assert by[("east", 11)]["product_status"] == "Self"
    assert by[("east", 10)]["area_level"] == "A" and by[("east", 10)]["city_infos"] == "1:Alpha"


def test_keyed_samples_are_stable(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = commerce.sample_sessions_fraction(spark, root).collect()
    b = commerce.sample_sessions_fraction(spark, root).collect()
    assert sorted(a) == sorted(b)
    split = commerce.train_test_split(spark, root)
    assert split.count() == split.select("user_id").distinct().count()
