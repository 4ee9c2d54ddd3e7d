import math

from granary import warehouse as w
from granary.plans.award_forecast import forecast_awards


def test_forecast_is_about_as_good_as_the_overall_share_or_better(spark, data_root):
    rows = w.forecast_awards(spark, f"{data_root}/sf0.1").collect()
    assert all(0 < r.win_probability < 1 for r in rows)
    decided = [r for r in rows if r.winner is not None]
    share = sum(r.winner for r in decided) / len(decided)
    loss = lambda p, won: -math.log(p if won else 1 - p)
    learned = sum(loss(r.win_probability, r.winner) for r in decided)
    assert len(decided) >= 1000
    assert learned <= 1.02 * sum(loss(share, r.winner) for r in decided)


def test_own_outcome_does_not_count_and_one_outcome_gives_a_flat_share(spark, sf001):
    current = w.current_applications(spark, sf001)
    key = current.where("winner").first().hub_grant_request_hk
    of = lambda rows: {r.hub_grant_request_hk: r.win_probability for r in forecast_awards(rows).collect()}
    before = of(current)[key]
    hidden = current.withColumn("winner", w.F.when(w.F.col("hub_grant_request_hk") != key, w.F.col("winner")))
    assert math.isclose(of(hidden)[key], before, rel_tol=1e-9)
    losers = current.where("winner IS NULL OR NOT winner")
    n = losers.where("winner IS NOT NULL").count()
    assert set(of(losers).values()) == {1 / (n + 2)}
    assert of(current.limit(0)) == {}
