"""Declared schemas of the raw finance feeds.

Every feed is read with one of these schemas instead of letting Spark infer
it, so a feed that drifts (a column renamed, a decimal widened) fails loudly
at read time rather than producing silently different results downstream.
Types are Spark DDL: money is DECIMAL, keys BIGINT (industries INT), dates
DATE and load times TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_DDL: dict[str, str] = {
    "industries": (
        "industry_key INT, gics_sector_code STRING, gics_sector_name STRING, gics_industry_group_code STRING, "
        "gics_industry_group_name STRING, gics_industry_code STRING, gics_industry_name STRING, "
        "gics_sub_industry_code STRING, gics_sub_industry_name STRING, is_active BOOLEAN "
    ),
    "companies": (
        "company_key BIGINT, company_id STRING, ticker_symbol STRING, company_name STRING, exchange_code "
        "STRING, gics_sector_code STRING, industry_key INT, country_code STRING, reporting_currency STRING, "
        "employee_count INT, fiscal_year_end_month SMALLINT, is_index_member BOOLEAN, market_cap_usd_m "
        "DECIMAL(20,4), scd_start_date DATE, scd_end_date DATE, is_current BOOLEAN, updated_at TIMESTAMP_NTZ "
    ),
    "income_statements": (
        "income_stmt_key BIGINT, company_key BIGINT, date_key INT, period_type STRING, fiscal_year SMALLINT, "
        "fiscal_quarter SMALLINT, total_revenue DECIMAL(20,4), product_revenue DECIMAL(20,4), service_revenue "
        "DECIMAL(20,4), cost_of_revenue DECIMAL(20,4), research_development DECIMAL(20,4), "
        "selling_general_admin DECIMAL(20,4), depreciation_amortization DECIMAL(20,4), "
        "total_operating_expenses DECIMAL(20,4), operating_income DECIMAL(20,4), interest_expense "
        "DECIMAL(20,4), interest_income DECIMAL(20,4), ebt DECIMAL(20,4), income_tax_expense DECIMAL(20,4), "
        "net_income DECIMAL(20,4), eps_basic DECIMAL(12,6), eps_diluted DECIMAL(12,6), shares_basic_m "
        "DECIMAL(16,4), data_source STRING, filing_date DATE, restatement_flag BOOLEAN, created_at "
        "TIMESTAMP_NTZ "
    ),
    "balance_sheets": (
        "balance_sheet_key BIGINT, company_key BIGINT, date_key INT, period_type STRING, fiscal_year "
        "SMALLINT, cash_equivalents DECIMAL(20,4), short_term_investments DECIMAL(20,4), "
        "accounts_receivable_net DECIMAL(20,4), inventories DECIMAL(20,4), prepaid_other_current "
        "DECIMAL(20,4), total_current_assets DECIMAL(20,4), ppe_net DECIMAL(20,4), intangible_assets_net "
        "DECIMAL(20,4), goodwill DECIMAL(20,4), long_term_investments DECIMAL(20,4), total_non_current_assets "
        "DECIMAL(20,4), total_assets DECIMAL(20,4), accounts_payable DECIMAL(20,4), short_term_debt "
        "DECIMAL(20,4), accrued_liabilities DECIMAL(20,4), total_current_liabilities DECIMAL(20,4), "
        "long_term_debt DECIMAL(20,4), total_non_current_liabilities DECIMAL(20,4), total_liabilities "
        "DECIMAL(20,4), total_equity DECIMAL(20,4), total_liabilities_equity DECIMAL(20,4), data_source "
        "STRING, filing_date DATE, created_at TIMESTAMP_NTZ "
    ),
    "cash_flows": (
        "cash_flow_key BIGINT, company_key BIGINT, date_key INT, period_type STRING, fiscal_year SMALLINT, "
        "net_income_cf DECIMAL(20,4), depreciation_amortization_cf DECIMAL(20,4), stock_compensation_cf "
        "DECIMAL(20,4), changes_working_capital DECIMAL(20,4), cash_from_operations DECIMAL(20,4), "
        "capital_expenditures DECIMAL(20,4), acquisitions_net DECIMAL(20,4), cash_from_investing "
        "DECIMAL(20,4), debt_repayment DECIMAL(20,4), common_stock_repurchased DECIMAL(20,4), dividends_paid "
        "DECIMAL(20,4), cash_from_financing DECIMAL(20,4), net_change_in_cash DECIMAL(20,4), cash_beginning "
        "DECIMAL(20,4), cash_ending DECIMAL(20,4), data_source STRING, filing_date DATE, created_at "
        "TIMESTAMP_NTZ "
    ),
    "fx_rates": (
        "fx_rate_key BIGINT, base_currency STRING, quote_currency STRING, date_key INT, spot_rate DECIMAL(18,8), "
        "bid_rate DECIMAL(18,8), ask_rate DECIMAL(18,8), source STRING, created_at TIMESTAMP_NTZ"
    ),
    "economic_indicators": (
        "econ_key BIGINT, country_code STRING, indicator_code STRING, indicator_name STRING, date_key INT, "
        "indicator_value DECIMAL(20,6), unit STRING, frequency STRING, source STRING, created_at TIMESTAMP_NTZ"
    ),
    "portfolio_holdings": (
        "holding_key BIGINT, portfolio_id STRING, company_key BIGINT, date_key INT, shares_held DECIMAL(18,6), "
        "avg_cost_basis DECIMAL(14,4), market_price DECIMAL(14,4), portfolio_weight_pct DECIMAL(8,4), created_at "
        "TIMESTAMP_NTZ"
    ),
    "stock_prices": (
        "stock_price_key BIGINT, company_key BIGINT, date_key INT, open_price DECIMAL(14,4), high_price "
        "DECIMAL(14,4), low_price DECIMAL(14,4), close_price DECIMAL(14,4), adj_close_price DECIMAL(14,4), "
        "volume BIGINT, shares_outstanding_m DECIMAL(16,4), market_cap_m DECIMAL(20,4), dividend_amount "
        "DECIMAL(12,6), data_source STRING, created_at TIMESTAMP_NTZ "
    ),
    "borrowers": (
        "borrower_key BIGINT, borrower_id STRING, borrower_type STRING, borrower_name STRING, "
        "annual_revenue_usd DECIMAL(20,4), ebitda_usd DECIMAL(20,4), internal_rating STRING, credit_score "
        "SMALLINT, is_active BOOLEAN, onboarding_date DATE, created_at TIMESTAMP_NTZ "
    ),
    "loan_facilities": (
        "facility_key BIGINT, facility_id STRING, borrower_key BIGINT, facility_type STRING, commitment_usd "
        "DECIMAL(20,4), outstanding_balance DECIMAL(20,4), interest_rate_pct DECIMAL(8,4), origination_date "
        "DATE, maturity_date DATE, is_secured BOOLEAN, collateral_value_usd DECIMAL(20,4), facility_status "
        "STRING, days_past_due SMALLINT, pd_pct DECIMAL(10,6), lgd_pct DECIMAL(10,6), created_at "
        "TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ "
    ),
    "journal_entries": (
        "transaction_key BIGINT, transaction_id STRING, company_key BIGINT, transaction_date DATE, "
        "posting_date DATE, transaction_type STRING, debit_account STRING, credit_account STRING, amount "
        "DECIMAL(20,4), currency STRING, vendor_id STRING, vendor_name STRING, description STRING, "
        "reference_number STRING, cost_center STRING, created_by STRING, approved_by STRING, approval_date "
        "DATE, is_system_generated BOOLEAN, is_reversed BOOLEAN, reversal_ref STRING, created_at "
        "TIMESTAMP_NTZ "
    ),
    "gl_actuals": (
        "actual_key BIGINT, company_key BIGINT, cost_center_code STRING, account_code STRING, fiscal_year "
        "SMALLINT, fiscal_month SMALLINT, actual_amount DECIMAL(20,4), is_preliminary BOOLEAN, gl_close_date "
        "DATE, created_at TIMESTAMP_NTZ "
    ),
    "budget_plans": (
        "budget_key BIGINT, company_key BIGINT, cost_center_code STRING, account_code STRING, fiscal_year "
        "SMALLINT, budget_version STRING, budget_jan DECIMAL(18,4), budget_feb DECIMAL(18,4), budget_mar "
        "DECIMAL(18,4), budget_apr DECIMAL(18,4), budget_may DECIMAL(18,4), budget_jun DECIMAL(18,4), "
        "budget_jul DECIMAL(18,4), budget_aug DECIMAL(18,4), budget_sep DECIMAL(18,4), budget_oct "
        "DECIMAL(18,4), budget_nov DECIMAL(18,4), budget_dec DECIMAL(18,4), approved_by STRING, created_at "
        "TIMESTAMP_NTZ "
    ),
    "esg_reports": (
        "esg_key BIGINT, company_key BIGINT, report_year SMALLINT, data_source STRING, scope1_emissions_tco2e "
        "DECIMAL(16,2), scope2_emissions_tco2e DECIMAL(16,2), scope3_emissions_tco2e DECIMAL(16,2), "
        "energy_consumption_gwh DECIMAL(14,4), renewable_energy_pct DECIMAL(8,4), waste_recycled_pct "
        "DECIMAL(8,4), total_employees INT, female_employees_pct DECIMAL(8,4), female_mgmt_pct DECIMAL(8,4), "
        "employee_turnover_pct DECIMAL(8,4), training_hours_per_emp DECIMAL(10,2), board_size SMALLINT, "
        "independent_directors_pct DECIMAL(8,4), female_board_pct DECIMAL(8,4), ceo_pay_ratio DECIMAL(10,2), "
        "has_esg_committee BOOLEAN, has_climate_targets BOOLEAN, net_zero_target_year SMALLINT, created_at "
        "TIMESTAMP_NTZ "
    ),
}

FEEDS: tuple[str, ...] = tuple(FEED_DDL)


def feed_schema(name: str) -> StructType:
    """The declared StructType of feed ``name``."""
    return StructType.fromDDL(FEED_DDL[name].strip())
