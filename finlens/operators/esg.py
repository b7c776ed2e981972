"""ESG: emissions intensity and sector-relative scores.

ESG reports arrive per company, year and source; one report per company-year
is kept, preferring the company's own annual report over a third-party one.
Scores are weighted percent ranks within the sector-year, so each window
holds one sector's companies for one year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.functions import nz, ratio, rnd, rnd_sql
from finlens.operators.companies import company_versions, latest_per_key
from finlens.operators.statements import income_base, with_sector


def esg_reports_by_company(esg: DataFrame, companies: DataFrame) -> DataFrame:
    """One ESG report per company_id and report_year (annual report first, then highest key)."""
    pref = F.when(F.col("data_source") == "ANNUAL_REPORT", 0).when(F.col("data_source") == "THIRD_PARTY", 1).otherwise(2)
    rows = esg.join(company_versions(companies), "company_key")
    return latest_per_key(rows, ["company_id", "report_year"], [pref.asc(), F.col("esg_key").desc()])


def esg_intensity(esg: DataFrame, income: DataFrame, companies: DataFrame) -> DataFrame:
    """Total emissions and carbon and energy intensity per million of revenue per company-year."""
    e = esg_reports_by_company(esg, companies)
    revenue = income_base(income, companies).select(
        "company_id", F.col("fiscal_year").alias("report_year"), "total_revenue")
    total = (nz("scope1_emissions_tco2e") + nz("scope2_emissions_tco2e") + nz("scope3_emissions_tco2e"))
    return e.join(revenue, ["company_id", "report_year"], "left").select(
        "company_id", "report_year", "data_source",
        total.cast("decimal(18,2)").alias("total_emissions"),
        rnd(ratio(total, "total_revenue"), 2).alias("carbon_intensity"),
        rnd(ratio("energy_consumption_gwh", "total_revenue"), 4).alias("energy_intensity"),
    )


# Score components: (metric, weight, higher is better).
ENVIRONMENTAL = [("renewable_energy_pct", 40, True), ("carbon_intensity", 40, False), ("waste_recycled_pct", 20, True)]
SOCIAL = [("female_employees_pct", 25, True), ("female_mgmt_pct", 20, True), ("employee_turnover_pct", 30, False),
          ("training_hours_per_emp", 25, True)]
GOVERNANCE = [("independent_directors_pct", 25, True), ("female_board_pct", 25, True), ("ceo_pay_ratio", 20, False)]
GOVERNANCE_FLAGS = [("has_esg_committee", 15), ("has_climate_targets", 15)]
PILLAR_WEIGHTS = {"environmental_score": 0.40, "social_score": 0.30, "governance_score": 0.30}
# Letter rating by composite score, tested in order; NULL is B.
ESG_RATINGS = [(">=", 85, "AAA"), (">=", 70, "AA"), (">=", 55, "A"), (">=", 40, "BBB"), (">=", 25, "BB")]


def _weighted_ranks_sql(parts, window: str) -> str:
    terms = []
    for metric, weight, higher in parts:
        pr = f"percent_rank() OVER ({window} ORDER BY {metric} ASC NULLS FIRST)"
        terms.append(f"({pr}) * {weight}" if higher else f"(1 - {pr}) * {weight}")
    return " + ".join(terms)


def esg_scores(esg: DataFrame, income: DataFrame, companies: DataFrame) -> DataFrame:
    """E, S and G scores from sector-year percent ranks, a 40/30/30 composite, a rating and ranks.

    A NULL metric ranks lowest (best when lower is better); a NULL flag
    leaves the governance score, and so the composite, NULL. The ten
    percent ranks share one (sector, year) partitioning; the projections
    are SQL text, one call each.
    """
    e = esg_reports_by_company(esg, companies)
    intensity = esg_intensity(esg, income, companies).select("company_id", "report_year", "carbon_intensity")
    x = with_sector(e.join(intensity, ["company_id", "report_year"], "left"), companies)
    metrics = [m for m, _, _ in ENVIRONMENTAL + SOCIAL + GOVERNANCE if m != "carbon_intensity"]
    x = x.selectExpr("company_id", "report_year", "gics_sector_code", "carbon_intensity",
                     *[f"CAST({m} AS DOUBLE) AS {m}" for m in metrics], *[f for f, _ in GOVERNANCE_FLAGS])
    sy = "PARTITION BY gics_sector_code, report_year"
    flags = " + ".join(f"CAST({flag} AS DOUBLE) * {weight}" for flag, weight in GOVERNANCE_FLAGS)
    scored = x.selectExpr(
        "company_id", "report_year", "gics_sector_code",
        f"{rnd_sql(_weighted_ranks_sql(ENVIRONMENTAL, sy), 1)} AS environmental_score",
        f"{rnd_sql(_weighted_ranks_sql(SOCIAL, sy), 1)} AS social_score",
        f"{rnd_sql(_weighted_ranks_sql(GOVERNANCE, sy) + ' + ' + flags, 1)} AS governance_score",
    )
    composite = " + ".join(f"{c} * {w}" for c, w in PILLAR_WEIGHTS.items())
    rating = "CASE " + " ".join(f"WHEN _composite >= {limit} THEN '{label}'" for _, limit, label in ESG_RATINGS) \
        + " ELSE 'B' END"
    return scored.selectExpr("*", f"{composite} AS _composite").selectExpr(
        "company_id", "report_year", "gics_sector_code", "environmental_score", "social_score", "governance_score",
        f"{rnd_sql('_composite', 1)} AS composite_score", f"{rating} AS esg_rating",
        f"rank() OVER ({sy} ORDER BY _composite DESC NULLS LAST) AS sector_rank",
        "rank() OVER (PARTITION BY report_year ORDER BY _composite DESC NULLS LAST) AS overall_rank",
    )
