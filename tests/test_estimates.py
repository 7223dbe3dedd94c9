"""Tests that compare sketches, approximate quantiles and samples with exact results."""

import math
import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from martwright import Store, quality, reports
from martwright.reports.billing import PATIENT_SKETCHES
from tests.plain_clinic import charge
from tests.support import database, collect_rows


@pytest.mark.parametrize("folder", ["messy_dir", "large_sample_dir"])
def test_approx_patient_counts_are_within_tolerance_at_every_cube_level(
    spark, request, options, folder
):
    source_dir = request.getfixturevalue(folder)
    cube_sql = """
        SELECT rend_fac_id, year(proc_dttm) AS service_year, prs_id, count(DISTINCT pat_id1)
        FROM charge
        WHERE is_void = 0 AND pat_id1 + rend_fac_id + prs_id + service_year IS NOT NULL
        GROUP BY CUBE (1, 2, 3)"""
    exact_counts = {
        row[:3]: row[3] for row in database(source_dir).sql(cube_sql).fetchall()
    }
    estimates = collect_rows(reports.approx_patient_counts(spark, source_dir, options))
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    errors = [
        (abs(row[3] - exact_counts[row[:3]]), exact_counts[row[:3]])
        for row in estimates
    ]
    assert all(error <= max(5, 0.15 * exact_count) for error, exact_count in errors)
    assert (
        mean(error <= max(2, 0.05 * exact_count) for error, exact_count in errors)
        >= 0.95
    )
    sketches_df = Store(spark, options.store_dir).read(PATIENT_SKETCHES)
    assert sketches_df.where("length(sketch) > 4096").isEmpty()


@pytest.mark.parametrize("folder", ["messy_dir", "large_sample_dir"])
def test_charting_lag_quantiles_have_small_rank_error(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    lags_sql = """
        SELECT year(adm_dttm), list((epoch_us(create_dttm) - epoch_us(adm_dttm)) / 6e7)
        FROM pharm_adm WHERE create_dttm - adm_dttm IS NOT NULL GROUP BY ROLLUP (1)"""
    lags_by_year = dict(database(source_dir).sql(lags_sql).fetchall())
    estimates = collect_rows(quality.approx_charting_lag(spark, source_dir))
    assert {row[:2] for row in estimates} == {
        (year, len(lags)) for year, lags in lags_by_year.items()
    }
    for year, _, *quantiles in estimates:
        lags = np.array(lags_by_year[year])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (lags < quantile).mean() <= probability + 0.005
            assert (lags <= quantile).mean() >= probability - 0.005


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, sample_dir):
    strata_sql = """
        SELECT chg_id, staff_id, year(proc_dttm), count(*) OVER stratum,
               row_number() OVER (stratum ORDER BY chg_id)
        FROM (SELECT DISTINCT * FROM charge)
        WHERE reviewed = 1 AND is_void = 0 AND 1 IN (prof_esi, tech_esi)
          AND staff_id IS NOT NULL AND proc_dttm IS NOT NULL
        WINDOW stratum AS (PARTITION BY staff_id, year(proc_dttm))"""
    ranks = {row[:4]: row[4] for row in database(sample_dir).sql(strata_sql).fetchall()}
    sample = collect_rows(reports.coding_audit_sample(spark, sample_dir))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:4] for row in sample) == {
        key[1:]: min(10, key[3]) for key in ranks
    }
    assert all(
        weight == stratum_size / min(10, stratum_size)
        for *_, stratum_size, weight in sample
    )
    relative_ranks = [(ranks[row[:4]] - 0.5) / row[3] for row in sample if row[3] > 10]
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_audit_sample_depends_on_seed_not_row_order_or_duplicates(spark, delivery):
    charges = [charge(chg_id=n) for n in range(100)]
    shuffled_duplicates = random.Random(1).sample(charges * 2, 200)

    def draw_sample(rows, seed):
        return collect_rows(
            reports.coding_audit_sample(spark, delivery(charge=rows), seed=seed)
        )

    assert (
        draw_sample(charges, 1)
        == draw_sample(shuffled_duplicates, 1)
        != draw_sample(charges, 2)
    )
