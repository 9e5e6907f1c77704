"""Tests that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from practice_marts.dataset import HOLD_OUT, get_cleansed_sessions
from practice_marts.learning import queries
from practice_marts.learning.durations import DurationModel
from practice_marts.learning.forecast import forecast_sessions, score_forecast
from practice_marts.learning.lapse import predict_lapses, score_lapses
from practice_marts.learning.outliers import OutlierBaselines, distortion_by_mantra
from practice_marts.learning.scores import MODEL_SCORES, report_scores
from practice_marts.learning.segments import segment_by_habit
from practice_marts.learning.suggestions import Recommender
from tests.support import frame, lookup, collect_row_counts, session, values

CUTOFF = pd.Timestamp(HOLD_OUT.start)
BEFORE_CUTOFF = f"to_date(recitation_timestamp) < DATE '{HOLD_OUT.start}'"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def read_sessions(data_dir) -> pd.DataFrame:
    """Read cleansed sessions and add ``day``, the offset from the start of the holdout period."""
    raw_pdf = pd.read_parquet(f"{data_dir}/practice_log.parquet")
    sessions = raw_pdf.dropna(subset=["id", "recitation_timestamp"])
    return sessions.assign(day=(sessions.recitation_timestamp - CUTOFF).dt.days)


def test_lapse_model_meets_auc_and_brier_thresholds(spark, large_dir):
    predictions_df = queries.predict_lapse(spark, large_dir)
    result = predictions_df.toPandas()
    sessions = read_sessions(large_dir).dropna(subset="user_id")
    recent_users = set(sessions[sessions.day.between(-28, -1)].user_id)
    retained_users = set(sessions[sessions.day.between(0, 13)].user_id)
    assert sorted(result.user_id) == sorted(recent_users)
    assert set(result[result.lapsed].user_id) == recent_users - retained_users

    probabilities = result.lapse_probability.to_numpy()
    lapsed = result.lapsed.to_numpy()
    auc = (np.sign(probabilities[lapsed, None] - probabilities[~lapsed]).mean() + 1) / 2
    assert auc >= 0.85
    assert ((probabilities - lapsed) ** 2).mean() <= 0.8 * lapsed.var()
    assert score_lapses(predictions_df)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_holdout_data_does_not_leak_into_lapse_predictions(spark, data_root):
    sessions_df = get_cleansed_sessions(spark, str(data_root / "sf0.01"))
    with_holdout, without_holdout = (
        lookup(predict_lapses(df, HOLD_OUT.start), "user_id", "lapse_probability")
        for df in (sessions_df, sessions_df.where(BEFORE_CUTOFF))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_duration_model_beats_median_baseline(spark, large_dir):
    result = queries.impute_duration(spark, large_dir).toPandas()
    sessions = read_sessions(large_dir)
    eligible = sessions[sessions["count"] > 0]
    training = eligible[eligible.duration_minutes.between(1, 1440) & (eligible.day < 0)]
    assert len(result) == len(eligible) - len(training)

    holdout = result[result.held_out]
    model_mae = (holdout.duration_minutes - holdout.predicted_minutes).abs().mean()
    baseline_mae = (
        (holdout.duration_minutes - training.duration_minutes.median()).abs().mean()
    )
    assert model_mae <= 0.65 * baseline_mae


def test_duration_model_handles_cold_start_and_empty_training_data(spark):
    input_df = frame(
        spark,
        [
            session("known", count=40, duration_minutes=999),
            session("new user", count=40, user_id=None),
            session("new mantra", count=40, mantra_name="dusk"),
            session("endless", count=2**31 - 1),
        ],
    )
    model = DurationModel.fit(frame(spark, [session(count=10, duration_minutes=5)] * 3))
    assert lookup(model.predict(input_df), "id", "predicted_minutes") == pytest.approx(
        {"known": 20, "new user": 20, "new mantra": 5, "endless": 1440}
    )
    untrained = DurationModel.fit(frame(spark, []))
    assert all(
        1 <= x <= 1440 for x in values(untrained.predict(input_df), "predicted_minutes")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, data_root, scale):
    data_dir = str(data_root / scale)
    result = (
        queries.segment_users(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    sessions = read_sessions(data_dir)
    features = (
        sessions.assign(early=sessions.recitation_timestamp.dt.hour < 12)
        .groupby("user_id")
        .agg(
            {"id": "size", "day": "nunique", "mantra_name": "nunique", "early": "mean"}
        )
        .to_numpy()
    )
    np.testing.assert_allclose(result.drop(columns="segment"), features)

    points = np.column_stack([np.log(features[:, :3] + [0, 0, 1]), features[:, 3]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 0.3 * (points**2).sum()


def test_identical_users_share_a_segment(spark):
    sessions_df = frame(spark, [session(user_id=user) for user in "abc"])
    assert len(set(values(segment_by_habit(sessions_df), "segment"))) == 1


def group_mantras_by_user(sessions) -> dict[str, set]:
    return (
        sessions.dropna(subset="mantra_name")
        .groupby("user_id")
        .mantra_name.agg(set)
        .to_dict()
    )


def get_validated_suggestions(spark, data_dir):
    """Return each user's validated suggestions and their candidates sorted by popularity."""
    sessions = read_sessions(data_dir)
    history = group_mantras_by_user(sessions[sessions.day < 0])
    user_counts = Counter(name for names in history.values() for name in names)
    popular = sorted(
        (name for name in user_counts if user_counts[name] >= 5),
        key=lambda n: (-user_counts[n], n),
    )
    candidates = {
        user: [n for n in popular if n not in names] for user, names in history.items()
    }

    suggestions = defaultdict(dict)
    for user, rank, name in queries.recommend_mantras(spark, data_dir).collect():
        suggestions[user][rank] = name
    assert suggestions.keys() <= history.keys()
    for user, names in candidates.items():
        assert sorted(suggestions[user]) == list(range(1, min(5, len(names)) + 1))
        assert len(set(suggestions[user].values()) & set(names)) == len(
            suggestions[user]
        )
    return suggestions, candidates


def test_recommender_beats_popularity_baseline(spark, large_dir):
    suggestions, candidates = get_validated_suggestions(spark, large_dir)
    sessions = read_sessions(large_dir)
    holdout = defaultdict(
        set, group_mantras_by_user(sessions[sessions.day.between(0, 13)])
    )
    hits = sum(
        bool(holdout[user] & set(suggestions[user].values())) for user in candidates
    )
    baseline_hits = sum(
        bool(holdout[user] & set(names[:5])) for user, names in candidates.items()
    )
    assert hits >= 1.5 * baseline_hits > 0


@pytest.mark.usefixtures("as_if_large")
def test_recommender_returns_all_candidates_when_fewer_than_limit(spark, awkward_dir):
    _, candidates = get_validated_suggestions(spark, awkward_dir)
    assert min(map(len, candidates.values())) < 5


def test_hit_rate_counts_only_users_who_adopt_a_candidate_mantra(spark):
    history = [session(user_id=user, mantra_name="dawn") for user in "abcdef"]
    history += [session(user_id=user, mantra_name="dusk") for user in "abcde"]
    history += [session(user_id=user, mantra_name="private") for user in "xyz"]
    holdout = [
        ("x", "dawn"),
        ("y", "dusk"),
        ("z", "unheard of"),
        ("a", "dawn"),
        ("new", "dawn"),
    ]
    recommender = Recommender.fit(frame(spark, history))
    holdout_df = frame(
        spark, [session(user_id=user, mantra_name=name) for user, name in holdout]
    )
    assert recommender.score(recommender.suggest(1), holdout_df) == {
        "users": 2,
        "hit_rate": 0.5,
    }


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    sessions = read_sessions(large_dir).dropna(subset="mantra_name")
    counts = Counter(zip(sessions.mantra_name, sessions.day, strict=True))
    recent_mantras = set(sessions[sessions.day.between(-28, -1)].mantra_name)
    forecast = {
        (row.mantra_name, (row.event_date - HOLD_OUT.start).days): row
        for row in queries.forecast_daily_sessions(spark, large_dir).collect()
    }
    assert forecast.keys() == {
        (name, day) for name in recent_mantras for day in range(14)
    }
    assert all(row.actual_sessions == counts[key] for key, row in forecast.items())

    error = sum(
        abs(row.actual_sessions - row.forecast_sessions) for row in forecast.values()
    )
    baseline = sum(
        abs(counts[name, day] - counts[name, day % 7 - 7]) for name, day in forecast
    )
    assert error <= 0.95 * baseline


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    dates = pd.date_range("2024-01-01", HOLD_OUT.end)
    seasonal_rows = [
        session(start=str(date)) for date in dates for _ in range(1 + date.dayofweek)
    ]
    sessions_df = frame(spark, seasonal_rows)
    with_holdout_df = forecast_sessions(sessions_df, HOLD_OUT)
    assert score_forecast(with_holdout_df)["absolute_error"] == 0
    without_holdout_df = forecast_sessions(sessions_df.where(BEFORE_CUTOFF), HOLD_OUT)
    assert collect_row_counts(
        without_holdout_df.drop("actual_sessions")
    ) == collect_row_counts(with_holdout_df.drop("actual_sessions"))


def test_forecast_is_robust_to_single_day_spike(spark):
    steady = [
        session(start=str(date)) for date in pd.date_range("2024-02-01", HOLD_OUT.end)
    ] * 10
    spike = [session(start="2024-03-15 06:00", mantra_name="stuck button")] * 500
    forecast_df = forecast_sessions(frame(spark, steady + spike), HOLD_OUT)
    assert score_forecast(forecast_df)["absolute_error"] == 0


def test_forecast_adapts_to_sustained_level_shift(spark):
    dates = pd.date_range("2024-01-01", HOLD_OUT.end)
    sessions = [
        session(start=str(date)) for date in [*dates, *list(dates[-26:]) * 4]
    ] * 10
    forecast = values(
        forecast_sessions(frame(spark, sessions), HOLD_OUT), "forecast_sessions"
    )
    assert all(30 <= x <= 70 for x in forecast)


def test_forecast_uses_single_day_and_distant_history(spark):
    recent_rows = [session(start="2024-03-17 06:00")] * 10_000
    old_rows = [session(start="2024-01-10 06:00", mantra_name="dusk")] * 10_000
    recent_only, with_history = (
        values(forecast_sessions(frame(spark, rows), HOLD_OUT), "forecast_sessions")
        for rows in (recent_rows, recent_rows + old_rows)
    )
    assert recent_only == [10_000] * 14 and 9_800 < max(with_history) < 10_000


def test_distant_user_history_affects_lapse_probability(spark, data_root):
    rows = [
        session(start="2024-03-12 06:00", user_id=user) for user in ("new", "veteran")
    ]
    rows += [
        session(start=f"2023-12-{day} 06:00", user_id="veteran")
        for day in range(10, 30)
    ]
    df = get_cleansed_sessions(spark, str(data_root / "sf0.01")).union(
        frame(spark, rows)
    )
    probabilities = lookup(
        predict_lapses(df, HOLD_OUT.start), "user_id", "lapse_probability"
    )
    assert probabilities["new"] != pytest.approx(probabilities["veteran"])


@pytest.mark.parametrize("mantra", ["rare", None])
def test_outlier_detection_uses_user_baseline_for_unknown_mantra(spark, mantra):
    normal = [session(count=108)] * 40 + [
        session(user_id="keen", count=5000, mantra_name="x")
    ] * 40
    overrides = {"mantra_name": mantra, "duration_minutes": None}
    rows = [
        session("odd", count=99_999, **overrides),
        session("keen", user_id="keen", count=9999, **overrides),
    ]
    sessions_df = frame(spark, normal + rows)
    flagged_df = OutlierBaselines.fit(sessions_df).judge(sessions_df).where("flagged")
    assert lookup(flagged_df, "id", "reasons") == {"odd": "unusual_count"}


def test_flags_injected_outliers_with_few_false_positives(spark, data_root):
    df = get_cleansed_sessions(spark, str(data_root / "sf0.01"))
    baselines = OutlierBaselines.fit(df.where(BEFORE_CUTOFF))
    holdout_df = df.where(f"NOT {BEFORE_CUTOFF}")
    valid_df = holdout_df.where(
        "count BETWEEN 1 AND 5000 AND duration_minutes BETWEEN 1 AND 200"
    )

    def get_flag_rate(input_df):
        return (
            baselines.judge(input_df)
            .agg(F.avg(F.col("flagged").cast("int")))
            .first()[0]
        )

    assert get_flag_rate(valid_df) < 0.01
    # Inject synthetic outliers: a timer left running, and a count with two extra digits.
    assert get_flag_rate(valid_df.withColumn("duration_minutes", F.lit(900))) > 0.9
    assert get_flag_rate(valid_df.withColumn("count", F.col("count") * 100)) > 0.9


def test_outlier_reasons_depend_on_user_active_hours(spark):
    history = [session(start="2024-01-01 06:00", count=100, duration_minutes=20)] * 100
    history += [
        row | {"user_id": "owl", "recitation_timestamp": CUTOFF} for row in history
    ]
    slow_fields = {"start": "2024-01-02 01:00", "count": 100, "duration_minutes": 75}
    input_rows = [
        session("lark at night", **slow_fields),
        session("owl at night", **slow_fields, user_id="owl"),
        session(
            "nonsense", user_id=None, mantra_name=None, count=-1, duration_minutes=9999
        ),
        session("blank", count=None, duration_minutes=None),
        session("uncounted", count=None, duration_minutes=720),
        session("rare name", mantra_name="dusk", duration_minutes=120),
    ]
    scored_df = OutlierBaselines.fit(frame(spark, history)).judge(
        frame(spark, input_rows)
    )
    assert lookup(scored_df, "id", "reasons") == {
        "lark at night": "unusual_pace,unusual_hour",
        "owl at night": "",
        "nonsense": "impossible_count,impossible_duration",
        "blank": "",
        "uncounted": "unusual_duration",
        "rare name": "",
    }


def test_screened_mantra_metrics_exclude_outliers(spark):
    outliers = [
        session(count=2**31 - 1),
        session(duration_minutes=1105),
        session(mantra_name=None, count=-1, duration_minutes=None),
    ]
    assert set(
        collect_row_counts(
            distortion_by_mantra(frame(spark, [session()] * 20 + outliers))
        )
    ) == {
        ("dawn", 22, 2, 2**31 + 209, 200, 55, 5),
        (None, 1, 1, -1, None, None, None),
    }


@pytest.mark.parametrize(
    "query, condition",
    [
        (queries.predict_lapse, "lapse_probability BETWEEN 0 AND 1"),
        (queries.impute_duration, "predicted_minutes BETWEEN 1 AND 1440"),
        (queries.segment_users, "segment BETWEEN 0 AND 4"),
        (queries.forecast_daily_sessions, "forecast_sessions BETWEEN 0 AND 1000"),
        (
            queries.flag_unusual_sessions,
            "flagged OR count IS NULL OR count BETWEEN 1 AND 108",
        ),
        (queries.outlier_distortion, "flagged_sessions BETWEEN 0 AND sessions"),
    ],
)
def test_predictions_are_in_range_for_edge_cases(spark, awkward_dir, query, condition):
    in_range_df = query(spark, awkward_dir).select(F.expr(condition))
    assert set(collect_row_counts(in_range_df)) == {(True,)}


def test_model_scores_are_persisted(warehouse):
    report_scores(warehouse, "lapse", {"users": 3, "area": None})
    assert lookup(warehouse.read(MODEL_SCORES), "metric", "value") == {
        "users": 3.0,
        "area": None,
    }
