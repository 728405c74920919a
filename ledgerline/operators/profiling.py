"""Data-quality tables over the raw export and the audited layer.

Row filters return the raw columns unchanged. Profiles are one aggregation
each, turned into metric rows with ``unpivot`` on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import round_half_even, sum_exact
from ledgerline.functions.text import has_ws_run, strip_ws
from ledgerline.operators.keys import rows_in_repeated_groups
from ledgerline.operators.lines import value

RAW_WITH_ORDER = (R.ORDER_COLUMN,) + R.RAW_COLUMNS


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _metric_rows(one_row: DataFrame, metrics: list[str], value_type: str) -> DataFrame:
    return one_row.select(*[F.col(m).cast(value_type).alias(m) for m in metrics]).unpivot(
        [], metrics, "metric", "value"
    )


# Raw profiles ------------------------------------------------------------------


def _int_text(c: Column) -> Column:
    return c.cast("long").cast("string")


def raw_profile(raw: DataFrame, approximate: bool = False, rsd: float = 0.004) -> DataFrame:
    """Size, distinct keys and time range of the raw export as (metric, value) text pairs.

    With ``approximate`` the four distinct counts are HyperLogLog++ estimates
    with relative standard deviation ``rsd``.
    """

    def distinct(c: Column) -> Column:
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    ts = F.col("invoice_date")
    one = raw.agg(
        _int_text(F.count(F.lit(1))).alias("row_count"),
        F.lit(str(len(R.RAW_COLUMNS))).alias("column_count"),
        _int_text(distinct(F.col("invoice"))).alias("invoice_unique"),
        _int_text(distinct(value("customer_id"))).alias("customer_unique_non_null"),
        _int_text(distinct(F.col("country"))).alias("country_unique"),
        F.date_format(F.min(ts), "yyyy-MM-dd HH:mm:ss").alias("date_min"),
        F.date_format(F.max(ts), "yyyy-MM-dd HH:mm:ss").alias("date_max"),
        _int_text(distinct(F.date_format(ts, "HH:mm:ss.SSSSSS"))).alias("invoice_time_unique"),
    )
    metrics = [
        "row_count",
        "column_count",
        "invoice_unique",
        "customer_unique_non_null",
        "country_unique",
        "date_min",
        "date_max",
        "invoice_time_unique",
    ]
    return _metric_rows(one, metrics, "string")


def raw_missingness(raw: DataFrame) -> DataFrame:
    """NULL count and fraction (six places) per raw column, most-missing first."""
    n = F.count(F.lit(1))
    one = raw.agg(n.alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in R.RAW_COLUMNS])
    rows = one.unpivot(["__n"], list(R.RAW_COLUMNS), "column_name", "missing_count")
    return rows.select(
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.coalesce(
            round_half_even(F.try_divide(F.col("missing_count").cast("double"), F.col("__n").cast("double")), 6),
            F.lit(0.0),
        ).alias("missing_pct"),
    ).orderBy(F.desc("missing_count"), F.asc("column_name"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Every member of a group equal on all ten raw columns, the first included."""
    return rows_in_repeated_groups(raw, R.RAW_COLUMNS).select(*RAW_WITH_ORDER)


def business_duplicate_rows(raw: DataFrame, rules: R.LineRules = R.LineRules()) -> DataFrame:
    """Every member of a group equal on the nine-column business key."""
    return rows_in_repeated_groups(raw, rules.business_key).select(*RAW_WITH_ORDER)


def _raw_invoice_upper() -> Column:
    return F.upper(F.col("invoice"))


def return_candidates(raw: DataFrame) -> DataFrame:
    """Negative quantity, or invoice (upper-cased, not trimmed) starting with C."""
    cond = _true(F.col("quantity") < 0) | _true(_raw_invoice_upper().startswith("C"))
    return raw.filter(cond).select(*RAW_WITH_ORDER)


def bad_debt_candidates(raw: DataFrame) -> DataFrame:
    """A invoice (untrimmed), negative price, or trimmed upper-cased code B."""
    cond = (
        _true(_raw_invoice_upper().startswith("A"))
        | _true(value("price") < 0)
        | _true(F.upper(strip_ws(F.col("stock_code"))) == R.BAD_DEBT_CODE)
    )
    return raw.filter(cond).select(*RAW_WITH_ORDER)


def zero_price_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(_true(F.col("price") == 0)).select(*RAW_WITH_ORDER)


def service_code_candidates(raw: DataFrame, rules: R.LineRules = R.LineRules()) -> DataFrame:
    """Trimmed, upper-cased code (inner spaces kept) in a service rule."""
    c = F.upper(strip_ws(F.col("stock_code")))
    cond = _true(c.isin(*rules.service_codes) | c.startswith(rules.gift_voucher_prefix))
    return raw.filter(cond).select(*RAW_WITH_ORDER)


def anonymous_transactions(raw: DataFrame) -> DataFrame:
    return raw.filter(value("customer_id").isNull()).select(*RAW_WITH_ORDER)


def missing_description_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("description").isNull()).select(*RAW_WITH_ORDER)


def text_noise_summary(raw: DataFrame) -> DataFrame:
    """Padded descriptions, descriptions with white-space runs, codes not in upper case."""
    d = F.col("description")
    s = F.col("stock_code")
    one = raw.agg(
        F.count_if(_true(d != strip_ws(d))).alias("description_trim_changed"),
        F.count_if(_true(has_ws_run(d))).alias("description_multiple_spaces"),
        F.count_if(_true(s != F.upper(s))).alias("stock_code_not_upper"),
    )
    return _metric_rows(
        one, ["description_trim_changed", "description_multiple_spaces", "stock_code_not_upper"], "long"
    )


def extreme_rows(raw: DataFrame, top_n: int = 20) -> DataFrame:
    """Top ``top_n`` rows by |quantity|, then by |price|; earlier rows win ties."""
    cols = ["invoice", "stock_code", "description", "quantity", "price", "customer_id", "country", "channel"]

    def top(metric: str, c: Column) -> DataFrame:
        return (
            raw.filter(c.isNotNull())
            .orderBy(F.abs(c).desc(), F.col(R.ORDER_COLUMN).asc())
            .limit(top_n)
            .select(F.lit(metric).alias("extreme_metric"), *cols)
        )

    return top("quantity", F.col("quantity")).unionByName(top("price", value("price")))


def last_month_summary(raw: DataFrame) -> DataFrame:
    """Latest date, its month's first and last day, and whether the data reach that last day."""
    d = F.to_date(F.max("invoice_date"))
    one = raw.agg(d.alias("max_invoice_date"))
    return one.select(
        "max_invoice_date",
        F.trunc("max_invoice_date", "month").alias("last_month_start"),
        F.last_day("max_invoice_date").alias("calendar_month_end"),
        (F.col("max_invoice_date") == F.last_day("max_invoice_date")).alias("is_last_month_complete"),
    )


# Audited-layer profiles -----------------------------------------------------------


def stock_description_issues(audited: DataFrame) -> DataFrame:
    """Codes with several descriptions and descriptions with several codes."""
    pairs = audited.select("stock_code_norm", "description_norm").distinct()
    codes = pairs.groupBy(F.col("stock_code_norm").alias("entity")).agg(
        F.count("description_norm").alias("variant_count")
    ).withColumn("issue_type", F.lit("stock_code_to_many_descriptions"))
    descs = pairs.groupBy(F.col("description_norm").alias("entity")).agg(
        F.count("stock_code_norm").alias("variant_count")
    ).withColumn("issue_type", F.lit("description_to_many_stock_codes"))
    return (
        codes.unionByName(descs)
        .filter(F.col("variant_count") > 1)
        .select("issue_type", "entity", "variant_count")
        .orderBy(F.asc("issue_type"), F.desc("variant_count"), F.asc_nulls_last("entity"))
    )


def country_normalization(audited: DataFrame) -> DataFrame:
    """Distinct (raw spelling, normalized name) pairs, by normalized then raw name."""
    return (
        audited.select(F.col("country").alias("country_raw"), "country_norm")
        .distinct()
        .orderBy(F.asc_nulls_last("country_norm"), F.asc_nulls_last("country_raw"))
    )


def line_type_summary(audited: DataFrame) -> DataFrame:
    """Lines, unrounded signed amount and units per line type, most lines first."""
    return (
        audited.groupBy("line_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sum_exact(F.col("line_amount")).alias("line_amount_sum"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity_sum"),
        )
        .orderBy(F.desc("row_count"), F.asc("line_type"))
    )


def placeholder_descriptions(audited: DataFrame) -> DataFrame:
    """Operator notes (and NULL / empty descriptions) standing in for product names."""
    return audited.filter(F.col("is_description_placeholder")).groupBy("description_norm").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("stock_code_norm").alias("stock_code_count"),
        F.count_if(_true(F.col("price") == 0)).alias("zero_price_lines"),
    )


def unmapped_countries(audited: DataFrame, has_region) -> DataFrame:
    """Normalized countries no region entry knows, with line counts, spellings and date span."""
    lines = audited.filter(F.col("country_norm").isNotNull() & ~has_region(F.col("country_norm")))
    return lines.groupBy(F.col("country_norm").alias("country_name")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("country").alias("raw_spelling_count"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
    )


def reconciliation(raw: DataFrame, audited: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Row counts per stage, raw export to the three line facts, in stage order."""
    names = ["fact_sales_lines", "fact_return_lines", "fact_service_lines"]
    counts = {n: facts[n].select(F.count(F.lit(1))).scalar() for n in names}
    one = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(_true(F.col("rnd"))).alias("__rnd")).select(
        "raw_rows",
        (F.col("raw_rows") - F.col("__rnd")).alias("after_rnd_filter"),
        audited.select(F.count(F.lit(1))).scalar().alias("deduped_rows"),
        *[counts[n].alias(n) for n in names],
        sum((counts[n] for n in names), F.lit(0)).alias("processed_total"),
    )
    stages = ["raw_rows", "after_rnd_filter", "deduped_rows", *names, "processed_total"]
    order = F.create_map(*[x for i, s in enumerate(stages) for x in (F.lit(s), F.lit(i))])
    rows = one.select(*[F.col(s).cast("long") for s in stages]).unpivot([], stages, "stage", "row_count")
    return rows.orderBy(order[F.col("stage")]).select("stage", "row_count")


# Audit analyses over the raw export --------------------------------------------------------


def flag_distribution(raw: DataFrame, flag: str = "rnd") -> DataFrame:
    """Rows and share per flag value ('true', 'false', 'null')."""
    v = F.when(F.col(flag).isNull(), F.lit("null")).otherwise(F.lower(F.col(flag).cast("string")))
    counts = raw.groupBy(v.alias("rnd_value")).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("rnd_value", "row_count", (F.col("row_count") / total).alias("share"))


def flag_rate_by_month(raw: DataFrame, flag: str = "rnd") -> DataFrame:
    """Percent of rows with the flag true per month, of those with a flag value; one decimal."""
    ym = F.date_format("invoice_date", "yyyy-MM")
    return raw.groupBy(ym.alias("year_month")).agg(
        round_half_even(
            F.try_divide(F.count_if(_true(F.col(flag))) * F.lit(100.0), F.count(F.col(flag)).cast("double")), 1
        ).alias("pct_rnd_true")
    )


def _bool_text(c: Column) -> Column:
    return F.when(_true(c), F.lit("true")).otherwise(F.lit("false"))


def flag_crosstab(distinct_lines: DataFrame, flag: str = "rnd") -> DataFrame:
    """Counts of flag value against six conditions, with 'All' margins.

    ``distinct_lines`` has each distinct raw line once, with its ``line_type`` and
    ``group_rows``, how often it occurs. Lines are first counted per combination of all
    conditions; the margins come from these few counts.
    """
    conditions = {
        "exact_duplicate": _bool_text(F.col("group_rows") > 1),
        "negative_price": _bool_text(value("price") < 0),
        "zero_price": _bool_text(value("price") == 0),
        "missing_description": _bool_text(F.col("description").isNull()),
        "missing_customer": _bool_text(value("customer_id").isNull()),
        "line_type": F.col("line_type"),
    }
    known = distinct_lines.filter(F.col(flag).isNotNull())
    combinations = known.groupBy(
        F.lower(F.col(flag).cast("string")).alias("rnd_value"), *(c.alias(f"is_{name}") for name, c in conditions.items())
    ).agg(F.sum("group_rows").alias("lines"))
    both = lambda c: F.array(c, F.lit("All"))
    pairs = F.array(*(F.struct(F.lit(name).alias("condition"), F.col(f"is_{name}").alias("value")) for name in conditions))
    long = combinations.select("rnd_value", "lines", F.inline(pairs)).withColumn("rnd_value", F.explode(both(F.col("rnd_value"))))
    long = long.select("condition", "rnd_value", "lines", F.explode(both(F.col("value"))).alias("condition_value"))
    return long.groupBy("condition", "rnd_value", "condition_value").agg(F.sum("lines").alias("row_count"))


def anomaly_attribution(lines: DataFrame, flag: str = "rnd") -> DataFrame:
    """Per anomaly, matching rows, those flagged, and the flagged percent of rows with a flag value.

    ``lines`` are raw lines with their ``line_type``.
    """
    anomalies = {
        "zero_price": _true(value("price") == 0),
        "missing_description": F.col("description").isNull(),
        "negative_price": _true(value("price") < 0),
        "unknown_line_type": F.col("line_type") == "unknown",
        "all_rows": F.lit(True),
    }
    flagged = _true(F.col(flag))
    known = F.col(flag).isNotNull()
    aggs = []
    for name, cond in anomalies.items():
        aggs += [
            F.count_if(cond).alias(f"{name}__t"),
            F.count_if(cond & flagged).alias(f"{name}__r"),
            F.count_if(cond & known).alias(f"{name}__k"),
        ]
    one = lines.agg(*aggs)
    structs = F.array(
        *[
            F.struct(
                F.lit(name).alias("anomaly"),
                F.col(f"{name}__t").alias("total"),
                F.col(f"{name}__r").alias("rnd_true"),
                F.try_divide(F.col(f"{name}__r") * F.lit(100.0), F.col(f"{name}__k").cast("double")).alias("pct_rnd"),
            )
            for name in anomalies
        ]
    )
    return one.select(F.inline(structs))


def return_signal_agreement(raw: DataFrame) -> DataFrame:
    c = _true(_raw_invoice_upper().startswith("C"))
    neg = _true(F.col("quantity") < 0)
    pos = _true(F.col("quantity") > 0)
    return raw.agg(
        F.count_if(c).alias("invoice_c"),
        F.count_if(neg).alias("quantity_negative"),
        F.count_if(neg & ~c).alias("negative_not_c"),
        F.count_if(c & pos).alias("c_positive_quantity"),
    )


def co_missingness(raw: DataFrame, a: str = "channel", b: str = "customer_id") -> DataFrame:
    ma = F.col(a).isNull()
    mb = value(b).isNull()
    return raw.agg(
        F.count_if(ma & mb).alias("both_missing"),
        F.count_if(ma & ~mb).alias("channel_missing_only"),
        F.count_if(mb & ~ma).alias("customer_missing_only"),
    )


def quarantine_composition(raw: DataFrame, flag: str = "rnd") -> DataFrame:
    q = raw.filter(_true(F.col(flag)))
    return q.agg(
        F.count(F.lit(1)).alias("rnd_true_rows"),
        F.count_if(_true(value("price") == 0)).alias("zero_price"),
        F.count_if(F.col("description").isNull()).alias("missing_description"),
        F.count_if(_true(value("price") < 0)).alias("negative_price"),
        F.count_if(value("customer_id").isNull()).alias("missing_customer"),
    )


def quarantine_only_keys(raw: DataFrame, key: str = "stock_code", flag: str = "rnd") -> DataFrame:
    """Distinct non-NULL raw keys seen in flagged rows and in no other row."""
    flagged = _true(F.col(flag))
    return (
        raw.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(flagged.cast("int")).alias("__q"), F.max((~flagged).cast("int")).alias("__c"))
        .filter((F.col("__q") == 1) & (F.col("__c") == 0))
        .select(key)
    )
