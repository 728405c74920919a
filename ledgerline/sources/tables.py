"""Reading the raw export and the rule tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.rules import LineRules, RuleSet

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_order", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("rnd", T.BooleanType()),
    ]
)

TEXT_EXPORT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(f.name, T.StringType()) for f in RAW_LINE_SCHEMA.fields[1:]]
)

RULE_SCHEMAS = {
    "country_aliases": "alias string, country_name string",
    "country_regions": "country_name string, region string",
    "category_keywords": "keyword string, category string, priority int",
    "operator_notes": "note string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw export as typed lines, values unchanged (NaN is treated as NULL downstream)."""
    return read_parquet(spark, path, RAW_LINE_SCHEMA)


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TEXT_EXPORT_SCHEMA)


@dataclass
class Inputs:
    """The raw export and the rule tables of one audit."""

    lines: DataFrame
    country_aliases: DataFrame
    country_regions: DataFrame
    category_keywords: DataFrame
    operator_notes: DataFrame
    line_rules: LineRules = LineRules()
    _rules: RuleSet | None = field(default=None, init=False)

    @property
    def rules(self) -> RuleSet:
        if self._rules is None:
            self._rules = RuleSet.from_tables(
                self.country_aliases, self.country_regions, self.category_keywords, self.operator_notes, self.line_rules
            )
        return self._rules


def load_inputs(spark: SparkSession, root: str, lines_table: str = "invoice_lines") -> Inputs:
    """Read ``invoice_lines`` and the four rule tables from a folder of Parquet tables."""
    rules = {
        name: read_parquet(spark, table_path(root, name), schema) for name, schema in RULE_SCHEMAS.items()
    }
    return Inputs(lines=read_invoice_lines(spark, table_path(root, lines_table)), **rules)
