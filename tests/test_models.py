"""Tests for the models using held-out data, synthetic patterns and brute-force baselines."""

import logging
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.ledger.stored import read_ledger
from ledgerloom.models import (
    balance_forecast,
    categories,
    decomposition,
    forecast,
    habits,
    queries,
    segments,
)
from ledgerloom.operators import clustering
from ledgerloom.sql_definitions import sql_definition
from tests.support import make_ledger_entry, make_input_df, collect_sorted_rows, run_sql


def load_spending_rows(data_dir):
    sql = f"""SELECT *, txn_date > (SELECT max(txn_date) - 90 FROM ledger_history) AS recent
              FROM ({sql_definition("spending_rows")})"""
    spending_pdf = run_sql(data_dir, sql).to_pandas()
    spending_pdf["labelled"] = ~spending_pdf.category.isin(["", "None", "Debit_Card"])
    return spending_pdf


def date_range(start, num_days):
    return [date.fromisoformat(start) + timedelta(offset) for offset in range(num_days)]


class TestCategoryPrediction:
    def test_outperforms_payee_lookup_on_held_out_rows(
        self, spark, medium_tables, caplog
    ):
        with caplog.at_level(logging.INFO, "ledgerloom"):
            result = queries.predict_category(spark, medium_tables).toPandas()
        spending_pdf = load_spending_rows(medium_tables)
        train_pdf = spending_pdf[spending_pdf.labelled & ~spending_pdf.recent]
        recent_pdf = spending_pdf[spending_pdf.recent]
        category_by_payee = train_pdf.groupby("payee").category.agg(
            lambda labels: labels.mode()[0]
        )
        holdout_pdf = recent_pdf[recent_pdf.labelled]
        baseline = holdout_pdf.payee.map(category_by_payee).fillna(
            train_pdf.category.mode()[0]
        )
        eval_pdf = result.dropna(subset="known_category")
        accuracy = (eval_pdf.known_category == eval_pdf.predicted_category).mean()

        assert sorted(result.entry_id) == sorted(recent_pdf.entry_id)
        assert dict(zip(eval_pdf.entry_id, eval_pdf.known_category)) == dict(
            zip(holdout_pdf.entry_id, holdout_pdf.category)
        )
        assert set(result.predicted_category) <= set(train_pdf.category)
        assert accuracy > (baseline == holdout_pdf.category).mean()
        assert f"accuracy {accuracy:.4f}" in caplog.text

    def test_recent_labels_do_not_leak_into_predictions(self, spark, small_tables):
        ledger_df = read_ledger(spark, small_tables)
        cutoff = ledger_df.agg(F.max("txn_date")).first()[0] - timedelta(90)
        masked_label = F.when(F.col("txn_date") > cutoff, "Other").otherwise(
            F.col("category")
        )
        before, after = (
            collect_sorted_rows(
                categories.predict_recent_categories(df).drop("known_category")
            )
            for df in (ledger_df, ledger_df.withColumn("category", masked_label))
        )
        assert before == after

    def test_classifies_unseen_payees_by_tokens(self, spark):
        category_by_payee = {
            "Ash Pharmacy": "Health",
            "Elm Pharmacy": "Health",
            "Oak Diner": "Dining",
        }
        rows = [
            make_ledger_entry(
                "2023-01-01", 5, "credit", description=payee, category=category
            )
            for payee, category in category_by_payee.items()
        ]
        rows += [rows[2]] * 5
        test_payees = ["Fir Pharmacy #2", "OAK DINER", "Nothing Known", None]
        rows += [
            make_ledger_entry("2023-12-01", 5, description=payee)
            for payee in test_payees
        ]
        result = categories.predict_recent_categories(
            make_input_df(spark, "ledger_history", rows)
        )
        assert [row[2] for row in collect_sorted_rows(result)] == [
            "Health",
            "Dining",
            "Dining",
            "Dining",
        ]

    def test_predicts_null_without_training_labels(self, spark):
        ledger_df = make_input_df(
            spark,
            "ledger_history",
            [make_ledger_entry("2023-12-01", 5, description="Shop")],
        )
        assert collect_sorted_rows(categories.predict_recent_categories(ledger_df)) == [
            (0, None, None)
        ]

    def test_recall_and_precision(self, spark):
        pairs = [
            ("a", "a"),
            ("a", "a"),
            ("a", "b"),
            ("b", "b"),
            ("c", "a"),
            (None, "a"),
        ]
        predictions_df = spark.createDataFrame(
            pairs, ["known_category", "predicted_category"]
        )
        assert collect_sorted_rows(categories.accuracy_by_category(predictions_df)) == [
            ("a", 3, 3, 2, 2 / 3, 2 / 3),
            ("b", 1, 2, 1, 1.0, 0.5),
            ("c", 1, 0, 0, 0.0, None),
        ]


class TestForecast:
    @staticmethod
    def mean_error(predicted, actual):
        predicted = predicted.astype(float)
        actual = actual.astype(float)
        return ((predicted - actual).abs() / (predicted + actual)).fillna(0).mean()

    @pytest.mark.parametrize("last_day", ["2022-06-15", "2023-02-15", "2023-12-31"])
    def test_outperforms_previous_month_baseline(self, spark, large_tables, last_day):
        ledger_df = read_ledger(spark, large_tables).where(
            F.col("txn_date") <= last_day
        )
        result = forecast.forecast_latest_complete_month(ledger_df).toPandas()
        assert len(result) >= 200
        assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
        baseline_error = self.mean_error(result.previous_spend, result.actual)
        assert self.mean_error(result.forecast, result.actual) < baseline_error

    def test_future_amounts_do_not_leak_into_forecast(self, spark, medium_tables):
        ledger_df = read_ledger(spark, medium_tables)
        before = forecast.forecast_latest_complete_month(ledger_df)
        is_future = F.col("txn_date") >= before.first().target_month
        masked_amount = F.when(is_future, 1).otherwise(F.col("amount"))
        after = forecast.forecast_latest_complete_month(
            ledger_df.withColumn("amount", masked_amount)
        )
        assert collect_sorted_rows(before.drop("actual")) == collect_sorted_rows(
            after.drop("actual")
        )

    def test_includes_holders_with_four_months_even_with_zero_spend(self, spark):
        rows = [
            make_ledger_entry(f"2023-0{month}-01", 100 + month) for month in range(1, 6)
        ]
        rows += [
            make_ledger_entry(f"2023-0{month}-09", 0, "None", holder_id=2)
            for month in range(1, 5)
        ]
        rows += [
            make_ledger_entry(f"2023-0{month}-01", 9, holder_id=3)
            for month in (1, 3, 4, 5)
        ]
        result = collect_sorted_rows(
            forecast.forecast_latest_complete_month(
                make_input_df(spark, "ledger_history", rows)
            )
        )
        assert result == [
            (1, date(2023, 4, 1), 103, 104, pytest.approx(103, abs=1)),
            (2, date(2023, 4, 1), 0, 0, 0.0),
        ]

    def test_learns_seasonality_across_holders(self, spark):
        months = [
            date(year, month, 1)
            for year in (2021, 2022, 2023)
            for month in range(1, 13)
        ]
        rows = [
            make_ledger_entry(
                month, 140 if month.month == 11 else 100, holder_id=holder_id
            )
            for holder_id in range(500)
            for month in months
        ]
        result = forecast.forecast_latest_complete_month(
            make_input_df(spark, "ledger_history", rows)
        )
        assert 125 < result.first().forecast <= 140


class TestBalanceForecast:
    def test_outperforms_last_balance_baseline(self, spark, large_tables):
        result = queries.forecast_account_balances(spark, large_tables).toPandas()
        errors = result[["forecast", "cutoff_balance"]].astype(float)
        errors = errors.sub(result.actual.astype(float), axis=0).abs()
        errors = errors.groupby(result.account_id).sum()
        assert len(errors) >= 500 and np.isfinite(result.forecast).all()
        assert (errors.forecast / errors.sum(axis=1)).fillna(0.5).mean() < 0.45

    def test_learns_recurring_pay_and_rent_without_leakage(self, spark):
        days = date_range("2023-01-01", 240)
        daily_changes = [
            900 * (n % 14 == 4) - 1200 * (day.day == 1) - 10
            for n, day in enumerate(days)
        ]
        daily_changes[50] += 50_000
        true_balances = np.cumsum(daily_changes).tolist()
        rows = [
            (1, day, balance if day < days[-30] else 0)
            for day, balance in zip(days, true_balances)
        ]
        rows += [(2, day, 5) for day in days[-120:]]
        balances_df = spark.createDataFrame(
            rows, "account_id int, balance_date date, balance int"
        )
        result = collect_sorted_rows(balance_forecast.forecast_balances(balances_df))
        assert [row[:2] for row in result] == [(1, day) for day in days[-30:]]
        assert [row[-1] for row in result] == pytest.approx(true_balances[-30:])


class TestSegments:
    @staticmethod
    def least_cost(points, restarts):
        rng, costs = np.random.default_rng(1), []
        for _ in range(restarts):
            centroids = rng.choice(points, 5, replace=False)
            for _ in range(25):
                squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
                labels = squared_distances.argmin(axis=1)
                centroids = np.array(
                    [points[labels == label].mean(axis=0) for label in set(labels)]
                )
            costs.append(squared_distances.min(axis=1).sum())
        return min(costs)

    @pytest.fixture
    def many_holders(self, spark, tmp_path):
        spark.range(80_000).selectExpr(
            "id AS entry_id",
            "id DIV 4 AS holder_id",
            "DATE '2023-01-05' AS txn_date",
            "'Shop' AS description",
            "CAST(1 + pow(pmod(hash(id), 100), 2) AS DECIMAL(18, 2)) AS amount",
            "'credit' AS txn_type",
            "'kind ' || int(sqrt(pmod(hash(id, 1), 49))) AS category",
        ).write.parquet(f"{tmp_path}/ledger_history.parquet")
        return str(tmp_path)

    @pytest.mark.parametrize(
        ("tables", "restarts"),
        [("medium_tables", 200), ("large_tables", 200), ("many_holders", 10)],
    )
    def test_clustering_is_near_optimal(self, spark, request, tables, restarts):
        data_dir = request.getfixturevalue(tables)
        result = (
            queries.holder_segments(spark, data_dir).toPandas().set_index("holder_id")
        )
        result = result.sort_index()
        spending_pdf = load_spending_rows(data_dir).query("labelled")
        totals = (
            spending_pdf.groupby(["holder_id", "category"])
            .spend.sum()
            .astype(float)
            .unstack()
        )
        profiles = totals.div(totals.sum(axis=1), axis=0).fillna(0)
        centroids = profiles.groupby(result.segment).mean()
        distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

        assert list(result.index) == list(profiles.index)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert list(result.top_category) == list(profiles.idxmax(axis=1))
        assert np.allclose(
            result.distance, distances[np.arange(len(result)), result.segment]
        )
        assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
        assert (result.distance**2).sum() <= 1.1 * self.least_cost(
            profiles.values, restarts
        )

    @pytest.mark.parametrize("per_draw", [clustering.CANDIDATES_PER_DRAW, 1])
    @pytest.mark.parametrize("profiles", [1, 3, 5])
    def test_assigns_one_segment_per_profile_up_to_k(
        self, spark, monkeypatch, profiles, per_draw
    ):
        monkeypatch.setattr(clustering, "CANDIDATES_PER_DRAW", per_draw)
        rows = [
            make_ledger_entry(
                "2023-01-01", amount, "credit", holder_id=holder_id, category=category
            )
            for holder_id in range(30)
            for category, amount in [
                ("Pets", 1000),
                ("Fuel", 1000 + holder_id % profiles),
            ]
        ]
        result = segments.holder_segments(
            make_input_df(spark, "ledger_history", rows)
        ).toPandas()
        assert sorted(set(result.segment)) == list(range(profiles))
        assert result.distance.max() < 1e-12

    def test_separates_profiles_differing_only_in_rare_categories(self, spark):
        common_categories = [f"common {i}" for i in range(256)]
        rows = [
            make_ledger_entry(
                "2023-01-01", 1, "credit", holder_id=holder_id, category=category
            )
            for holder_id in range(15)
            for category in [*common_categories, f"rare {holder_id % 5}"]
        ]
        result = segments.holder_segments(
            make_input_df(spark, "ledger_history", rows)
        ).toPandas()
        assert sorted(Counter(result.segment).items()) == [
            (segment, 3) for segment in range(5)
        ]
        assert result.distance.max() < 1e-12

    def test_logs_convergence_failure(self, spark, small_tables, monkeypatch, caplog):
        monkeypatch.setattr(clustering, "MAX_PASSES", 1)
        queries.holder_segments(spark, small_tables)
        assert "has not settled" in caplog.text


class TestHabitScores:
    @pytest.fixture(scope="class")
    @classmethod
    def scores(cls, spark):
        rng = random.Random(3)
        days = date_range("2023-01-01", 365)

        def make_purchase(day, amount, payee, category="Groceries", **ids):
            return make_ledger_entry(
                day, amount, "credit", description=payee, category=category, **ids
            )

        rows = [
            make_purchase(
                day, rng.randint(20, 60), rng.choice(["Ash Foods", "Elm Foods"])
            )
            for day in days
            if day.weekday() < 5
        ]
        rows += [
            make_ledger_entry(day, 1500, description="Rent")
            for day in days
            if day.day == 1
        ]
        rows += [
            make_purchase("2023-06-07", 4000, "Ash Foods", entry_id=-1),
            make_purchase("2023-06-07", 40, "Never Seen Before", entry_id=-2),
            make_purchase("2023-06-07", 40, "Ash Foods", "Travel", entry_id=-3),
            make_purchase("2023-06-11", 40, "Ash Foods", entry_id=-4),
            make_ledger_entry("2023-06-16", 1500, description="Rent", entry_id=-5),
            make_ledger_entry("2023-06-16", 0, "None", entry_id=-6),
            make_ledger_entry("2023-06-16", 9999, holder_id=2, entry_id=-7),
        ]
        result = habits.score_transactions(make_input_df(spark, "ledger_history", rows))
        return result.toPandas().set_index("entry_id")

    def test_injected_anomalies_score_highest(self, scores):
        assert set(scores.nlargest(5, "score").index) == {-1, -2, -3, -4, -5}

    def test_main_reason_identifies_anomaly_type(self, scores):
        reasons = list(scores.main_reason[[-1, -2, -3, -4, -5]])
        assert reasons == ["amount", "payee", "category", "timing", "timing"]

    def test_fillers_are_excluded_and_first_transaction_scores_zero(self, scores):
        assert -6 not in scores.index
        assert scores.score[-7] == 0

    def test_every_transaction_gets_a_finite_score(self, spark, medium_tables):
        result = queries.unusual_transaction_scores(spark, medium_tables).toPandas()
        transactions_sql = (
            "FROM ledger_history WHERE txn_type IN ('withdraw', 'deposits', 'credit')"
        )
        component_scores = result[
            [f"{component}_score" for component in habits.SCORE_COMPONENTS]
        ]
        expected_ids = run_sql(medium_tables, transactions_sql)["entry_id"].to_pylist()
        assert sorted(result.entry_id) == sorted(expected_ids)
        assert (
            np.isfinite(component_scores.values).all()
            and (component_scores.values >= 0).all()
        )
        assert np.allclose(component_scores.sum(axis=1), result.score)

    def test_inflated_amounts_score_high_in_realistic_data(self, spark, medium_tables):
        is_inflated = F.col("entry_id") % 199 == 0
        amount = F.when(is_inflated, F.col("amount") * 30).otherwise(F.col("amount"))
        ledger_df = read_ledger(spark, medium_tables).withColumn("amount", amount)
        result = (
            habits.score_transactions(ledger_df)
            .withColumn("planted", is_inflated)
            .toPandas()
        )
        assert result.score.rank(pct=True)[result.planted].mean() > 0.9


class TestDecomposition:
    @staticmethod
    def planted_parts(day_index, day):
        return {
            "trend": 200 + 0.1 * day_index,
            "weekly": 60.0 if day.weekday() == 5 else -10.0,
            "biweekly": {3: 25.0, 10: -25.0}.get(day_index % 14, 0.0),
            "monthly": 900 * ((day.day == 1) - 12 / 365.25),
            "yearly": 40 * np.sin(2 * np.pi * day_index / 365.25),
        }

    def test_recovers_components_despite_outlier_and_missing_month(self, spark):
        days = date_range("2021-01-01", 1096)
        expected_components = defaultdict(list)
        rows = [make_ledger_entry("2022-05-17", 1_000_000)]
        for day_index, day in enumerate(days):
            components = self.planted_parts(day_index, day)
            for name, value in components.items():
                expected_components[name].append(value)
            if (day.year, day.month) != (2022, 8):
                rows.append(make_ledger_entry(day, f"{sum(components.values()):.2f}"))
        result = decomposition.seasonal_decomposition(
            make_input_df(spark, "ledger_history", rows)
        )
        result = result.toPandas().sort_values("txn_date")

        assert list(result.txn_date) == days
        assert Counter(result.recorded)[False] == 31
        for name, values in expected_components.items():
            assert np.abs(result[f"spend_{name}"].values - values).max() < 3, name
        assert result.spend_remainder.max() == pytest.approx(1_000_000, rel=1e-4)
        assert np.abs(result.filter(like="income").values).max() == 0

    def test_fits_only_components_with_sufficient_history(self, spark):
        rows = [make_ledger_entry("2023-01-01", 5, "deposits")]
        rows += [
            make_ledger_entry(day, day.day, holder_id=2)
            for day in date_range("2023-01-01", 20)
        ]
        ledger_df = make_input_df(spark, "ledger_history", rows)
        result = decomposition.seasonal_decomposition(ledger_df).toPandas()
        assert list(result.query("holder_id == 1").income_trend) == [5]
        assert not result[["spend_monthly", "spend_yearly"]].values.any()
        assert dict(zip(result.holder_id, result.fitted_parts)) == {
            1: "trend",
            2: "trend,weekly",
        }

    def test_components_sum_to_daily_totals(self, spark, small_tables):
        sort_cols = ["holder_id", "txn_date"]
        result = (
            queries.seasonal_decomposition(spark, small_tables)
            .toPandas()
            .sort_values(sort_cols)
        )
        totals = run_sql(
            small_tables, sql_definition("totals_on_every_day")
        ).to_pandas()
        for measure in decomposition.MEASURES:
            expected = totals.sort_values(sort_cols)[measure].astype(float)
            assert np.allclose(result[measure], expected)
            assert np.allclose(
                result.filter(like=f"{measure}_").sum(axis=1), expected, atol=1e-6
            )
