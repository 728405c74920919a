"""Ready-to-run jobs: each takes a session and a folder of Parquet tables
(``invoice_lines`` and the rule tables) and returns its result table.

Jobs that produce marts or the audited layer write them under the session's
shared checkpoint folder first, because downstream tables are defined over
the written layer.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.operators import facts as FX
from ledgerline.operators import profiling as P
from ledgerline.operators.calendar import missing_countries
from ledgerline.operators.customers import customer_activity, customer_primary_country, customer_tiers
from ledgerline.operators.lines import clean_rows, normalize_lines, quarantined_rows
from ledgerline.operators.ordering import dense_record_ids
from ledgerline.operators.products import canonical_product_names, product_categories
from ledgerline.plans.audit import (
    classified_lines,
    interactive_audit_lines,
    lines_before_names,
    with_duplicate_flags,
)
from ledgerline.operators import reports as RP
from ledgerline.operators.approx import approx_daily_counts
from ledgerline.operators.customers import revenue_tier
from ledgerline.operators.exports import combine_exports, line_types_by_source
from ledgerline.operators.flag_model import flag_features, train_flag_model
from ledgerline.operators.identity import product_identity_components
from ledgerline.operators.purchases import cohort_retention, products_bought_together, returns_traced_to_sales
from ledgerline.operators.quantiles import approx_quantiles
from ledgerline.operators.reissues import invoice_changes
from ledgerline.operators.rule_changes import line_type_changes
from ledgerline.plans.corrections import CorrectedAudit, mart_changes
from ledgerline.plans.incremental import IncrementalAudit, slice_bounds
from ledgerline.plans.run import FACT_NAMES, AuditRun
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import export_bundle, read_back, read_bi_csv, write_bi_csv, write_parquet
from ledgerline.sources.tables import RAW_LINE_SCHEMA, load_inputs, read_if_exists, read_text_export, table_path
from ledgerline.sources.typed_ingest import rejected_lines, typed_lines


def _inputs(spark: SparkSession, root: str):
    return load_inputs(spark, root)


# Line-level stages ---------------------------------------------------------------


def quarantine_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows (``rnd`` true), written as the QA table rnd_filtered_rows."""
    run = AuditRun(spark, root)
    return run.qa("rnd_filtered_rows")


def normalized_lines_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return normalize_lines(clean_rows(inp.lines), inp.rules)


def duplicate_flags_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return with_duplicate_flags(clean_rows(inp.lines)).select(
        R.ORDER_COLUMN, "is_duplicate", "is_business_duplicate"
    )


def line_classification_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    classified = classified_lines(clean_rows(inp.lines), inp.rules)
    return classified.select(
        R.ORDER_COLUMN,
        "is_bad_debt",
        "is_shipping",
        "is_discount",
        "is_commission_fee",
        "is_manual_adjustment",
        "is_gift_voucher",
        "is_test",
        "is_return_candidate",
        "is_anonymous_customer",
        "line_type",
        "is_service_line",
    )


def same_day_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return lines_before_names(inp.lines, inp.rules).select(
        R.ORDER_COLUMN, "line_type", "is_service_line"
    )


def record_ids_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return dense_record_ids(clean_rows(inp.lines).select(R.ORDER_COLUMN))


def audited_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the interim audited layer; return the written table."""
    return AuditRun(spark, root).audited


def interactive_audit_lines_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return interactive_audit_lines(inp.lines, inp.rules)


# Products and customers ------------------------------------------------------------


def canonical_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return canonical_product_names(lines_before_names(inp.lines, inp.rules))


def product_categories_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return product_categories(canonical_product_names(run.audited), run.rules)


def customer_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return customer_tiers(customer_activity(run.audited))


def customer_primary_country_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_primary_country(AuditRun(spark, root).audited)


# Marts -------------------------------------------------------------------------------


def _mart(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return AuditRun(spark, root).mart(name)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build and write the {name} mart over the written audited layer; return it."
    return job


dim_product_job = _mart("dim_product")
dim_customer_job = _mart("dim_customer")
dim_date_job = _mart("dim_date")
dim_country_job = _mart("dim_country")
dim_category_metrics_job = _mart("dim_category_metrics")
fact_sales_lines_job = _mart("fact_sales_lines")
fact_return_lines_job = _mart("fact_return_lines")
fact_service_lines_job = _mart("fact_service_lines")
fact_daily_summary_job = _mart("fact_daily_summary")


def invoice_totals_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return FX.fact_invoice_totals({n: run.fact_lines(n) for n in FACT_NAMES})


def country_region_check_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return missing_countries(run.audited, run.mart("dim_country"))


# QA tables -------------------------------------------------------------------------------


def _qa(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        if name in ("stock_description_issues", "country_normalization", "line_type_summary",
                    "raw_processed_reconciliation"):
            return AuditRun(spark, root).qa(name)
        return AuditRun(spark, root).build_qa(name)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The {name} data-quality table."
    return job


raw_profile_job = _qa("raw_profile")
raw_missingness_job = _qa("raw_missingness")
duplicate_rows_job = _qa("duplicate_rows")
business_duplicate_rows_job = _qa("business_duplicate_rows")
return_candidates_job = _qa("return_candidates")
bad_debt_candidates_job = _qa("bad_debt_candidates")
zero_price_rows_job = _qa("zero_price_rows")
service_code_candidates_job = _qa("service_code_candidates")
stock_description_issues_job = _qa("stock_description_issues")
text_noise_summary_job = _qa("text_noise_summary")
country_normalization_job = _qa("country_normalization")
extreme_rows_job = _qa("extreme_rows")
last_month_summary_job = _qa("last_month_summary")
line_type_summary_job = _qa("line_type_summary")
raw_processed_reconciliation_job = _qa("raw_processed_reconciliation")
anonymous_transactions_job = _qa("anonymous_transactions")
missing_description_rows_job = _qa("missing_description_rows")


def placeholder_descriptions_job(spark: SparkSession, root: str) -> DataFrame:
    return P.placeholder_descriptions(AuditRun(spark, root).audited)


def unmapped_countries_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return P.unmapped_countries(run.audited, run.rules.has_region)


def rule_change_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """What moves between line types if ``S`` becomes a discount code and ``M`` is judged like a product."""
    inp = _inputs(spark, root)
    current = inp.rules.lines
    proposed = replace(current, discount_codes=("D", "S"), manual_adjustment_codes=("ADJUST",))
    distinct = clean_rows(inp.lines).select(*R.RAW_COLUMNS).distinct()
    return line_type_changes(normalize_lines(distinct, inp.rules), current, proposed)


# Audit analyses over the raw export ----------------------------------------------------------


def flag_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return P.flag_distribution(_inputs(spark, root).lines)


def flag_rate_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return P.flag_rate_by_month(_inputs(spark, root).lines)


def flag_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    distinct = inp.lines.groupBy(*R.RAW_COLUMNS).agg(F.count("*").alias("group_rows"))
    return P.flag_crosstab(classified_lines(distinct, inp.rules))


def anomaly_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return P.anomaly_attribution(classified_lines(inp.lines, inp.rules))


def return_signal_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return P.return_signal_agreement(_inputs(spark, root).lines)


def co_missingness_job(spark: SparkSession, root: str) -> DataFrame:
    return P.co_missingness(_inputs(spark, root).lines)


def quarantine_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return P.quarantine_composition(_inputs(spark, root).lines)


def quarantine_only_stock_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return P.quarantine_only_keys(_inputs(spark, root).lines, "stock_code")


def rnd_filtered_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_rows(_inputs(spark, root).lines)


# Whole runs ---------------------------------------------------------------------------------


def audit_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the audited layer, nine marts, eighteen QA tables and the summary; list them."""
    return AuditRun(spark, root).run()


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return AuditRun(spark, root).run_summary()


def qa_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the eighteen QA tables of a run and report their sizes."""
    from ledgerline.plans.run import QA_NAMES

    run = AuditRun(spark, root)
    rows = []
    for name in QA_NAMES:
        t = run.qa(name)
        rows.append((name, t.count(), len(t.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")


def mart_shapes_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine marts, read them back from storage and report their shapes."""
    from ledgerline.plans.run import MART_NAMES
    from ledgerline.sources.sinks import read_back

    run = AuditRun(spark, root)
    for name in MART_NAMES:
        run.mart(name)
    rows = []
    for name in MART_NAMES:
        t = read_back(spark, run.path("processed", name))
        rows.append((name, t.count(), len(t.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")




# Dashboard views ------------------------------------------------------------------------------


def monthly_revenue_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return RP.monthly_revenue_by_region(run.mart("fact_sales_lines"), run.mart("fact_return_lines"))


def category_month_trend_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return RP.category_month_trend(
        run.mart("fact_sales_lines"), run.mart("fact_return_lines"), run.mart("dim_product")
    )


def customer_tier_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return RP.customer_tier_summary(AuditRun(spark, root).mart("dim_customer"))


def top_products_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return RP.top_products_by_month(run.mart("fact_sales_lines"), run.mart("dim_product"))


def cancellation_share_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return RP.cancellation_share_by_country(
        run.mart("fact_sales_lines"), run.mart("fact_service_lines"), run.mart("dim_country")
    )


def anonymous_sales_share_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return RP.anonymous_sales_share_by_month(AuditRun(spark, root).mart("fact_sales_lines"))


def order_value_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return RP.order_value_by_channel(AuditRun(spark, root).mart("fact_sales_lines"))


def customer_return_profile_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    return RP.customer_return_profile(run.mart("fact_sales_lines"), run.mart("fact_return_lines"))


def quality_trend_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    flagged = with_duplicate_flags(clean_rows(run.raw))
    return RP.quality_trend_by_month(run.raw, flagged, run.audited)


# Graph, approximate and learned views ---------------------------------------------------------------


def product_identity_components_job(spark: SparkSession, root: str) -> DataFrame:
    return product_identity_components(AuditRun(spark, root).audited)


def approx_customer_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer tiers from approximate quartiles (rank error at most 0.1% of customers)."""
    run = AuditRun(spark, root)
    identified = customer_activity(run.audited).filter(F.col("customer_id") != R.ANONYMOUS)
    q25, q75 = approx_quantiles(identified, "total_revenue", (0.25, 0.75), relative_rank_error=0.001)
    return identified.select(
        "customer_id",
        "total_revenue",
        q25.alias("q25"),
        q75.alias("q75"),
        revenue_tier(F.col("total_revenue"), q25, q75).alias("customer_tier"),
    )


def approx_daily_distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    run = AuditRun(spark, root)
    facts = [run.mart(n) for n in FACT_NAMES]
    return approx_daily_counts(facts, run.mart("dim_product"))


def approx_raw_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return P.raw_profile(_inputs(spark, root).lines, approximate=True)


def rnd_flag_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the flag model on known flags and score every raw line; without a known flag there is no score."""
    inp = _inputs(spark, root)
    staged = f"{new_run_dir(spark, 'rnd_flag_model')}/features"
    features = read_back(spark, write_parquet(flag_features(classified_lines(inp.lines, inp.rules)), staged))
    if features.filter("rnd IS NOT NULL").isEmpty():
        none = {"rnd_probability": "double", "rnd_predicted": "boolean", "holdout_auc": "double"}
        return features.select(R.ORDER_COLUMN, "rnd", *(F.lit(None).cast(kind).alias(name) for name, kind in none.items()))
    model = train_flag_model(features)
    return model.score(features).withColumn("holdout_auc", F.lit(model.holdout_auc))


# Ingest and export ---------------------------------------------------------------------------------


def typed_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Type the text export; write the typed table and the reject table; return the typed rows."""
    text = read_text_export(spark, table_path(root, "invoice_export_text"))
    out = new_run_dir(spark, "typed_ingest")
    write_parquet(rejected_lines(text), f"{out}/rejects")
    return read_back(spark, write_parquet(typed_lines(text), f"{out}/typed"))


def combined_export_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit the main export and the typed text export as one source; line types per source."""
    inp = _inputs(spark, root)
    text = read_text_export(spark, table_path(root, "invoice_export_text"))
    combined = combine_exports(inp.lines, typed_lines(text))
    run = AuditRun(spark, replace(inp, lines=combined))
    write_parquet(rejected_lines(text), run.path("qa", "typed_ingest_rejects"))
    return line_types_by_source(run.audited, inp.lines)


def daily_summary_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day and measure, the written daily summary against the written line facts."""
    run = AuditRun(spark, root)
    facts = {n: run.mart(n) for n in FACT_NAMES}
    return RP.daily_summary_reconciliation(run.mart("fact_daily_summary"), facts)


def bi_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write dim_customer as BI CSV and return its data lines read back as text."""
    run = AuditRun(spark, root)
    dim = run.mart("dim_customer")
    path = write_bi_csv(dim, run.path("csv", "dim_customer"))
    return read_bi_csv(spark, path, dim.columns)


def export_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine marts as Parquet with BI CSV copies; one row per table and format."""
    from ledgerline.plans.run import MART_NAMES

    run = AuditRun(spark, root)
    tables = {name: run.mart(name) for name in MART_NAMES}
    return export_bundle(spark, tables, run.path("export", "bundle"), csv_copies=True)


# Streaming -------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def stream_quarantine_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export through the quarantine; return the quarantined table once all has arrived."""
    from ledgerline.streaming import lines as S

    out = _stream_dirs(spark, "stream_quarantine_split")
    q = S.start_quarantine_split(
        S.line_stream(spark, table_path(root, "invoice_lines")), f"{out}/rnd_filtered_rows", f"{out}/clean",
        f"{out}/_checkpoint",
    )
    q.awaitTermination()
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(f"{out}/rnd_filtered_rows").select(RAW_LINE_SCHEMA.names)


def stream_deduplicated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export, dropping repeats of earlier clean lines; return the kept lines."""
    from ledgerline.streaming import lines as S

    out = _stream_dirs(spark, "stream_deduplicated_lines")
    q = S.start_deduplicated_lines(
        S.line_stream(spark, table_path(root, "invoice_lines")), f"{out}/lines", f"{out}/_checkpoint"
    )
    q.awaitTermination()
    found = read_if_exists(spark, f"{out}/lines")
    return _inputs(spark, root).lines.limit(0) if found is None else found.drop(S.BATCH_COLUMN)


def stream_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily summary current while the export streams in; return it at the end."""
    from ledgerline.streaming import lines as S

    inp = _inputs(spark, root)
    out = _stream_dirs(spark, "stream_daily_summary")
    S.start_daily_summary(S.line_stream(spark, table_path(root, "invoice_lines")), inp, out, f"{out}/_checkpoint").awaitTermination()
    summary = S.read_summary(spark, out)
    # Without a line no batch runs; the batch job then gives the empty table.
    return AuditRun(spark, inp).mart("fact_daily_summary") if summary is None else summary


# Incremental upkeep ----------------------------------------------------------------------------

INCREMENTAL_SLICES = 4


def _incremental(spark: SparkSession, root: str, customers: bool = False) -> IncrementalAudit:
    inp = _inputs(spark, root)
    inc = IncrementalAudit(spark, inp.rules, new_run_dir(spark, "incremental"))
    inc.run(inp.lines, slice_bounds(inp.lines, INCREMENTAL_SLICES), customers)
    return inc


def incremental_audit_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the export in consecutive slices to an audited table; return the final table."""
    return _incremental(spark, root).audited().select(
        R.ORDER_COLUMN, "raw_record_id", "stock_code_norm", "description_norm", "country_norm", "channel_norm",
        "customer_id_norm", "line_amount", "is_business_duplicate", "line_type", "is_service_line",
        "product_name_canonical",
    )


def customer_dim_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the customer table slice by slice; return the final table."""
    return _incremental(spark, root, customers=True).customers()


# Purchases and repeated exports ------------------------------------------------------------------


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(AuditRun(spark, root).mart("fact_sales_lines"))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(AuditRun(spark, root).mart("fact_sales_lines"))


def returns_traced_to_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return returns_traced_to_sales(AuditRun(spark, root).audited)


def reissue_invoice_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """What the second export of a month changes, invoice by invoice."""
    return invoice_changes(_inputs(spark, root).lines, spark.read.parquet(table_path(root, "invoice_month_reissue")))


def _reissue(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "invoice_month_reissue")).withColumnRenamed("reissue_order", R.ORDER_COLUMN)


def reissued_month_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The audited layer after a month was exported again with changed, withdrawn and added lines."""
    layer = CorrectedAudit(spark, _inputs(spark, root), new_run_dir(spark, "reissued_month"))
    layer.correct(_reissue(spark, root))
    return layer.lines().select(
        "export", "line_order", "invoice", "invoice_date", "quantity", "price", "stock_code_norm", "description_norm",
        "country_norm", "channel_norm", "customer_id_norm", "line_amount", "is_business_duplicate", "line_type",
        "is_service_line", "product_name_canonical",
    )


def corrected_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each mart changes when a month is exported again; both states of all marts are written."""
    layer = CorrectedAudit(spark, _inputs(spark, root), new_run_dir(spark, "corrected_marts"))
    before = layer.marts()
    layer.correct(_reissue(spark, root))
    return mart_changes(before, layer.marts())
