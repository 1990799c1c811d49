"""Check estimates and samples against their stated bounds, and quantile tables against NumPy."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.plans.demand.effects import approx_assortment_counts
from panelcast.plans.evaluation import distributions
from panelcast.plans.panel.quality import approx_fill_medians
from tests.chain import chain_tables, write_chain
from tests.support import as_pandas, assert_same_rows, expected_rows, select


def assert_rank_within(values, estimate, quantile, rank_error):
    assert estimate in set(values)
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + rank_error) * len(values) + 1


def test_fill_medians_are_within_rank_error(spark, chain_folder):
    panel = select(
        chain_folder, "merged_panel", "FROM merged_panel WHERE NOT is_test"
    ).to_pandas()
    estimates = approx_fill_medians(spark, chain_folder).collect()

    assert len(estimates) == 5
    for name, n, median in estimates:
        assert n == panel[name].count()
        assert_rank_within(panel[name].dropna(), median, 0.5, 0.001)


def test_residual_quantiles_are_within_rank_error(spark, chain_folder):
    pairs = expected_rows(chain_folder, "validation_pairs").to_pandas()
    residuals = pairs.groupby(["model_name", "store_id"]).residual
    quantiles = distributions.approx_residual_quantiles(spark, chain_folder).collect()

    assert len(quantiles) == 5 * residuals.ngroups
    for model, store, pct, n, estimate in quantiles:
        values = residuals.get_group((model, store))
        assert n == len(values)
        assert_rank_within(values, estimate, pct / 100, 0.005)


def test_approx_assortment_counts_are_exact_at_low_cardinality(spark, chain_folder):
    exact_sql = """
        SELECT region, date_trunc('month', date)::DATE AS month_start, count(*) AS n_selling_days,
            count(DISTINCT product_id) AS approx_products,
            count(DISTINCT (store_id, product_id)) AS approx_series
        FROM long_sales JOIN (SELECT DISTINCT * FROM stores) USING (store_id)
        WHERE units_sold > 0 AND region IS NOT NULL
        GROUP BY ALL
    """
    estimates = approx_assortment_counts(spark, chain_folder)
    assert_same_rows(estimates, select(chain_folder, "long_sales", exact_sql))


def test_qq_table_matches_numpy(spark, chain_folder):
    residuals = (
        expected_rows(chain_folder, "validation_pairs")
        .to_pandas()
        .groupby("model_name")
    )
    qq_rows = distributions.residual_qq_table(spark, chain_folder).collect()

    assert len(qq_rows) == 99 * residuals.ngroups
    for model, pct, *quantiles in qq_rows:
        values = residuals.get_group(model).residual
        z_score = NormalDist().inv_cdf(pct / 100)
        fitted = values.mean() + z_score * values.std(ddof=0)
        assert quantiles == pytest.approx([np.percentile(values, pct), z_score, fitted])


def test_scatter_sample_is_deterministic_subset_of_validation_pairs(
    spark, chain_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(distributions, "SAMPLE_SIZE", 100)
    pairs = expected_rows(chain_folder, "validation_pairs").to_pandas()
    reordered_folder = write_chain(tmp_path, only=["train_wide"])
    pq.write_table(
        chain_tables()["model_forecasts"][::-1], tmp_path / "model_forecasts.parquet"
    )

    sample = distributions.validation_scatter_sample(spark, chain_folder)

    sample_pdf = as_pandas(sample)
    expected_counts = pairs.model_name.value_counts().clip(upper=100).to_dict()
    assert sample_pdf.model_name.value_counts().to_dict() == expected_counts
    assert len(sample_pdf.drop_duplicates().merge(pairs)) == len(sample_pdf)
    assert_same_rows(
        distributions.validation_scatter_sample(spark, reordered_folder), sample
    )
