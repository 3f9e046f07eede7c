"""Market analysis using only CSV exports as input."""

import pytest
from pyspark.sql import functions as F

from skillharbor.cli import discover_jobs
from skillharbor.plans import inputs, market, market_sql, reports
from skillharbor.sources.csv_files import read_csv, write_csv
from tests import dense
from tests.support import assert_same_rows, read_table, collect_records, run_sql

OUTPUT_TABLES = """
    cleaning_funnel salary_bounds serving_market category_profile category_clusters skill_correlation skill_clusters
""".split()


@pytest.fixture(scope="module")
def exports(spark, odd_data, tmp_path_factory) -> str:
    """Export the star schema to CSV with reversed column order and one extra column, and return the folder."""
    folder = tmp_path_factory.mktemp("exports")
    for name, df in inputs.read_star(spark, odd_data)._asdict().items():
        write_csv(
            df.select(F.lit("x").alias("note"), *reversed(df.columns)),
            f"{folder}/{name}.csv",
        )
    return str(folder)


def test_each_output_table_matches_standalone_job(spark, odd_data, exports, tmp_path):
    reports.analyse_csv_export(spark, exports, str(tmp_path), lowest=9000)
    reports.analyse_csv_export(spark, exports, str(tmp_path))
    for name in OUTPUT_TABLES:
        assert_same_rows(
            read_table(tmp_path, name),
            collect_records(discover_jobs()[name](spark, odd_data)),
        )


def test_report_applies_custom_salary_range(spark, odd_data, exports):
    offers = run_sql(
        odd_data, market_sql.TRIMMED_OFFERS.replace("2000 AND 50000", "9000 AND 21000")
    )
    assert 0 < len(offers) < len(run_sql(odd_data, market_sql.TRIMMED_OFFERS))
    assert_same_rows(
        collect_records(
            market.trimmed_offers(spark, exports, lowest=9000, highest=21_000)
        ),
        offers,
    )
    report = collect_records(
        reports.analyse_csv_export(spark, exports, lowest=9000, highest=21_000)
    )
    assert sorted(row["skill"] for row in report) == sorted(
        {skill for offer in offers for skill in offer["skills"]}
    )
    for row in report:
        skill_offers = [offer for offer in offers if row["skill"] in offer["skills"]]
        expected = (
            len(skill_offers),
            len(skill_offers) / len(offers),
            dense.salaries(skill_offers).mean(),
        )
        assert (row["n_offers"], row["share"], row["avg_salary"]) == pytest.approx(
            expected
        )


def test_read_csv_raises_on_missing_column(spark, exports):
    with pytest.raises(ValueError, match="lacks the columns weight"):
        read_csv(spark, f"{exports}/fact_skills.csv", "job_id string, weight double")
