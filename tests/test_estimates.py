"""Estimates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from somnus.plans import reports
from somnus.plans.model import ClinicModel


def test_approx_distinct_patients_within_bounds(spark, data_root):
    stg = ClinicModel(spark, f"{data_root}/sf0.1").stg_appointments
    exact = reports.distinct_patients_monthly(stg)
    approx = reports.approx_distinct_patients_monthly(stg)
    keys = [exact["clinic_id"].eqNullSafe(approx["clinic_id"]),
            exact["month_date"].eqNullSafe(approx["month_date"])]
    rows = exact.join(approx, keys, "full").select("patients_seen", "patients_estimate").collect()
    assert all(r[0] is not None and r[1] is not None for r in rows)
    for seen, estimate in rows:
        assert estimate >= 1
        limit = 0.05 if seen <= 1000 else 0.10
        assert abs(estimate - seen) <= limit * seen


def test_repeats_never_raise_the_estimate(spark, data_root):
    stg = ClinicModel(spark, f"{data_root}/sf0.01").stg_appointments
    once = reports.approx_distinct_patients_monthly(stg)
    thrice = reports.approx_distinct_patients_monthly(stg.unionByName(stg).unionByName(stg))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, thrice.collect()), key=str)


def test_ahi_quantiles_rank_within_one_percent(spark, data_root):
    stg = ClinicModel(spark, f"{data_root}/sf0.01").stg_sleep_studies
    got = {(r["clinic_id"], r["quarter_start"]): r for r in reports.ahi_quantiles_by_clinic(stg).collect()}
    base = (stg.where((F.col("status") == "completed") & F.col("ahi_score").isNotNull()
                      & ~F.isnan("ahi_score") & F.col("study_date").isNotNull())
            .withColumn("q", F.trunc("study_date", "quarter")))
    groups = {}
    for r in base.select("clinic_id", "q", "ahi_score").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "ahi_p50"), (0.9, "ahi_p90")):
            value = got[key][col]
            assert value in values
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, v in enumerate(values) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
