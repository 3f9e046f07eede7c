"""Outlier trimming, train/validation/test splits and the fitted state of the modelling datasets."""

import math

import numpy as np
from pyspark.sql import functions as F

from skillharbor.operators import features, statistics
from skillharbor.operators.features import FeatureSet
from skillharbor.operators.market import ModellingSets, ServingMarket
from skillharbor.operators.outliers import SalaryBounds
from skillharbor.plans import inputs, market
from skillharbor.runtime import create_local_dataframe
from skillharbor.sources.store import Store
from tests.support import assert_same_rows, select_columns, read_table, collect_records

OFFER_SCHEMA = "seniority int, salary_mean double, skills array<string>"


def test_salary_bounds_handle_boundary_values_equal_salaries_and_single_offer_groups(
    spark,
):
    salaries = [
        (1, 1999.0),
        (1, 2000.0),
        (1, 50000.0),
        (1, 50001.0),
        (2, 9000.0),
        (None, 9000.0),
        *[(3, 3333.3)] * 7,
    ]
    offers_df = create_local_dataframe(
        spark, salaries, "seniority int, salary_mean double"
    )
    statuses = [
        row[0]
        for row in offers_df.select(SalaryBounds.fit(offers_df).verdict).collect()
    ]
    assert statuses == [
        "out_of_range",
        "kept",
        "kept",
        "out_of_range",
        "no_bounds",
        "no_bounds",
        *["kept"] * 7,
    ]


def test_constant_and_perfectly_correlated_features_have_null_f_score(spark):
    rows = [
        (5, 3000.1, ["ALL"]),
        (5, 3000.1, ["ALL", "SOME"]),
        (5, 7000.7, ["ALL", "PAYS", "SOME"]),
    ]
    ranked = features.rank_features(create_local_dataframe(spark, rows, OFFER_SCHEMA))
    assert [(row.feature, row.r is None, row.f_score is None) for row in ranked] == [
        ("PAYS", False, True),
        ("SOME", False, False),
        ("ALL", True, True),
        ("seniority", True, True),
    ]


def test_constant_salary_gives_null_correlations_and_one_populated_bin(spark):
    offers_df = create_local_dataframe(
        spark,
        [(level, 3333.3, ["A"] * (level % 2)) for level in range(1, 8)],
        OFFER_SCHEMA,
    ).repartition(3)
    assert {row.r for row in features.rank_features(offers_df)} == {None}
    histogram = statistics.salary_histogram(offers_df, bins=4).orderBy("bin").collect()
    assert [row.n_offers for row in histogram] == [0, 0, 7, 0]
    assert histogram[0].bin_low == 3333.3 - 0.5


def test_fitted_state_has_no_leakage_from_test_split(spark, data):
    offers_df = inputs.split_offers(spark, data)
    modified_df = offers_df.withColumns(
        {
            "salary_mean": F.expr("if(split = 'test', 49000, salary_mean)"),
            "skills": F.expr("if(split = 'test', array('LEAK'), skills)"),
        }
    )
    baseline = ModellingSets.fit(offers_df)
    modified = ModellingSets.fit(modified_df)
    assert (baseline.bounds, baseline.features.names) == (
        modified.bounds,
        modified.features.names,
    )
    assert np.array_equal(baseline.features.means, modified.features.means)


def test_written_splits_match_retained_offers(spark, odd_data, tmp_path):
    overview = collect_records(
        market.prepare_training_data(spark, odd_data, str(tmp_path))
    )
    columns = ("job_id", "split", "skills")
    retained_rows = select_columns((row for row in overview if row["kept"]), *columns)
    split_rows = [
        row
        for name in ("train", "validation", "test")
        for row in read_table(tmp_path, f"{name}_set")
    ]
    assert_same_rows(select_columns(split_rows, *columns), retained_rows)
    assert_same_rows(
        select_columns(read_table(tmp_path, "all_sets"), *columns), retained_rows
    )
    scaled = np.array([row["scaled"] for row in read_table(tmp_path, "train_set")])
    assert np.allclose(scaled.mean(axis=0), 0)
    saved_features = FeatureSet.load(Store(spark, str(tmp_path / "training_state")))
    assert np.allclose(scaled.std(axis=0), saved_features.deviations > 0)


def test_serving_market_save_load_round_trip(spark, odd_data, tmp_path):
    fitted = inputs.serving_market(spark, odd_data)
    store = Store(spark, str(tmp_path))
    fitted.save(store)
    loaded = ServingMarket.load(store)
    assert loaded.features.names == fitted.features.names
    assert np.array_equal(loaded.features.deviations, fitted.features.deviations)
    assert_same_rows(collect_records(loaded.offers), collect_records(fitted.offers))
