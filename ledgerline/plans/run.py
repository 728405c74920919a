"""A full audit run: the audited layer, nine BI marts, eighteen QA tables, the summary.

The audited layer is written once and read back; every mart and most QA
tables are built from that written copy, so the expensive chain (record ids,
duplicate flags, pairing, names) runs once however many tables fan out of
it, and lineage is cut at a table in the shared folder. Marts that feed other
marts (dimensions into facts, facts into rollups) are likewise read back
from their written copies. Each table is written whole with overwrite, so a
rerun replaces it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import facts as FX
from ledgerline.operators import profiling as P
from ledgerline.operators.calendar import check_countries, country_dimension, date_dimension
from ledgerline.operators.customers import customer_dimension
from ledgerline.operators.lines import quarantined_rows
from ledgerline.operators.products import product_dimension
from ledgerline.plans.audit import audited_lines
from ledgerline.rules import RuleSet
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import read_back, read_bi_csv, write_bi_csv, write_parquet, write_summary_json
from ledgerline.sources.tables import Inputs, load_inputs

MART_NAMES = (
    "dim_product",
    "dim_customer",
    "dim_date",
    "dim_country",
    "dim_category_metrics",
    "fact_sales_lines",
    "fact_return_lines",
    "fact_service_lines",
    "fact_daily_summary",
)
FACT_NAMES = ("fact_sales_lines", "fact_return_lines", "fact_service_lines")
QA_NAMES = (
    "raw_profile",
    "raw_missingness",
    "duplicate_rows",
    "business_duplicate_rows",
    "return_candidates",
    "bad_debt_candidates",
    "zero_price_rows",
    "service_code_candidates",
    "stock_description_issues",
    "text_noise_summary",
    "country_normalization",
    "extreme_rows",
    "last_month_summary",
    "line_type_summary",
    "raw_processed_reconciliation",
    "anonymous_transactions",
    "missing_description_rows",
    "rnd_filtered_rows",
)


class AuditRun:
    """Builds the tables of one audit over one input snapshot, writing under ``output_root``."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs | str,
        output_root: str | None = None,
        country_dimension: DataFrame | None = None,
        csv_copies: bool = False,
    ) -> None:
        """``country_dimension`` replaces the one derived from the lines; a country it lacks stops the run before any
        mart is written. ``csv_copies`` writes every mart and QA table as BI CSV too."""
        self.spark = spark
        self.own_countries = country_dimension
        self.csv_copies = csv_copies
        self.source = inputs if isinstance(inputs, str) else None
        self.inputs = load_inputs(spark, inputs) if isinstance(inputs, str) else inputs
        self.output_root = (output_root or new_run_dir(spark, "audit")).rstrip("/")
        self._written: dict[str, DataFrame] = {}

    # Locations ---------------------------------------------------------------

    def path(self, layer: str, name: str) -> str:
        return f"{self.output_root}/{layer}/{name}"

    def materialize(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` whole as ``layer/name`` and return the written copy (once per run)."""
        key = f"{layer}/{name}"
        if key not in self._written:
            self._written[key] = read_back(self.spark, write_parquet(df, self.path(layer, name)))
        return self._written[key]

    # Inputs ------------------------------------------------------------------

    @property
    def raw(self) -> DataFrame:
        return self.inputs.lines

    @property
    def rules(self) -> RuleSet:
        return self.inputs.rules

    # Interim layer ------------------------------------------------------------

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize an intermediate table of the chain under this run's folder."""
        return self.materialize("staging", name, df)

    def build_audited(self) -> DataFrame:
        return audited_lines(self.raw, self.rules, stage=self.stage)

    @cached_property
    def audited(self) -> DataFrame:
        """The written audited layer, read back."""
        return self.materialize("interim", "audited_lines", self.build_audited())

    # Marts (lazy plans over written inputs) ----------------------------------------------

    def build_dim_product(self) -> DataFrame:
        return product_dimension(self.audited, self.rules)

    def build_dim_customer(self) -> DataFrame:
        return customer_dimension(self.audited, self.rules.lines)

    def build_dim_date(self) -> DataFrame:
        return date_dimension(self.audited)

    def build_dim_country(self) -> DataFrame:
        if self.own_countries is not None:
            return self.own_countries.select("country_name", "region", "is_uk")
        return country_dimension(self.audited, self.rules)

    def fact_lines(self, name: str) -> DataFrame:
        """Fact rows before invoice totals, using the written country dimension."""
        return FX.fact_lines(self.audited, self.mart("dim_country"), FX.FACT_TYPES[name])

    def build_fact(self, name: str) -> DataFrame:
        self.check_countries()
        return FX.fact_table(self.audited, self.mart("dim_country"), name)

    def build_fact_daily_summary(self) -> DataFrame:
        self.check_countries()
        facts = [self.mart(n) for n in FACT_NAMES]
        cols = ["invoice_date", "country_name", "channel", "stock_code_norm", "invoice_id", "customer_id",
                "quantity", "line_amount", "line_type"]
        lines = facts[0].select(*cols).unionByName(facts[1].select(*cols)).unionByName(facts[2].select(*cols))
        return FX.daily_summary(lines, self.mart("dim_product"), self.mart("dim_country"))

    def build_dim_category_metrics(self) -> DataFrame:
        return FX.category_metrics(
            self.mart("fact_sales_lines"), self.mart("fact_return_lines"), self.mart("dim_product")
        )

    def build_mart(self, name: str) -> DataFrame:
        if name in FACT_NAMES:
            return self.build_fact(name)
        return getattr(self, f"build_{name}")()

    def mart(self, name: str) -> DataFrame:
        """The written mart ``name`` (built and written on first use)."""
        return self.materialize("processed", name, self.build_mart(name))

    _countries_checked = False

    def check_countries(self) -> None:
        """Fail before any fact is written if a line's country is missing from dim_country."""
        if not self._countries_checked:
            check_countries(self.audited, self.build_dim_country())
            self._countries_checked = True

    # QA tables ---------------------------------------------------------------

    def build_qa(self, name: str) -> DataFrame:
        raw = self.raw
        if name == "rnd_filtered_rows":
            return quarantined_rows(raw)
        if name in ("stock_description_issues", "country_normalization", "line_type_summary"):
            return getattr(P, name)(self.audited)
        if name == "raw_processed_reconciliation":
            return P.reconciliation(raw, self.audited, {n: self.mart(n) for n in FACT_NAMES})
        if name in ("business_duplicate_rows", "service_code_candidates"):
            return getattr(P, name)(raw, self.rules.lines)
        return getattr(P, name)(raw)

    def qa(self, name: str) -> DataFrame:
        if name == "duplicate_rows":
            # Copies of a whole row also agree in its business key.
            return self.materialize("qa", name, P.duplicate_rows(self.qa("business_duplicate_rows")))
        return self.materialize("qa", name, self.build_qa(name))

    # Report ------------------------------------------------------------------

    def build_run_summary(self) -> DataFrame:
        """One row: raw, quarantined and audited counts, line type and fact counts, cancelled lines."""
        counts = self.audited.groupBy("line_type").agg(F.count(F.lit(1)).alias("n"))
        line_type_counts = counts.select(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("line_type", "n"))))
        ).scalar()
        facts = {n: self.mart(n).select(F.count(F.lit(1))).scalar() for n in FACT_NAMES}
        fact_map = F.create_map(*[x for n in FACT_NAMES for x in (F.lit(n), facts[n])])
        return self.raw.agg(
            F.count(F.lit(1)).alias("raw_row_count"),
            F.count_if(F.coalesce(F.col("rnd"), F.lit(False))).alias("rnd_filtered_count"),
        ).select(
            "raw_row_count",
            "rnd_filtered_count",
            self.audited.select(F.count(F.lit(1))).scalar().alias("deduped_row_count"),
            line_type_counts.alias("line_type_counts"),
            fact_map.alias("fact_row_counts"),
            self.audited.select(F.count_if(F.col("line_type") == "cancelled_sale")).scalar().alias(
                "cancelled_sale_rows"
            ),
        )

    def run_summary(self) -> DataFrame:
        summary = self.materialize("reports", "run_summary", self.build_run_summary())
        record = summary.select(
            "*",
            F.lit(self.source).alias("source"),
            F.lit(self.output_root).alias("output_root"),
            F.lit(",".join(t for t in self._written if not t.startswith("staging/"))).alias("tables"),
        )
        write_summary_json(record, self.path("reports", "run_summary_json"))
        return summary

    # Whole run ----------------------------------------------------------------

    def run(self) -> DataFrame:
        """Write every table of the run; return (table_name, layer, row_count, column_count)."""
        written: list[tuple[str, str, DataFrame]] = [("audited_lines", "interim", self.audited)]
        self.check_countries()
        for m in MART_NAMES:
            written.append((m, "processed", self.mart(m)))
        for q in QA_NAMES:
            written.append((q, "qa", self.qa(q)))
        written.append(("run_summary", "reports", self.run_summary()))
        rows = [(name, layer, df.count(), len(df.columns), self.csv_rows(layer, name, df)) for name, layer, df in written]
        columns = "table_name string, layer string, row_count bigint, column_count bigint, csv_row_count bigint"
        report = self.spark.createDataFrame(rows, columns)
        return report if self.csv_copies else report.drop("csv_row_count")

    def csv_rows(self, layer: str, name: str, table: DataFrame) -> int | None:
        """Write the CSV copy of a mart or QA table and count its data rows as a reader finds them."""
        if not self.csv_copies or layer not in ("processed", "qa"):
            return None
        path = write_bi_csv(table, self.path("csv", f"{layer}/{name}"))
        return read_bi_csv(self.spark, path, table.columns).count()
