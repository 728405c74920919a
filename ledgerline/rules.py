"""The audit's business rules: code lists and labels plus the four rule tables.

Code lists and labels below are the defaults of :class:`LineRules`; an audit may
be given others. Country aliases, regions, category keywords and operator
notes are data: they are read from rule tables and compiled once into column
expressions (map literals, ``isin`` lists and one regex per category), so the
line-level plans stay inside whole-stage code generation with no join.
Rule tables are configuration, not data that grows with the export; loading
refuses a table above ``MAX_RULE_ROWS`` rows rather than pull it into the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import whole_word_pattern

# The ten raw columns of an export line, in export order.
RAW_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "channel",
    "rnd",
)
# The business key: the raw columns without the source flag.
BUSINESS_KEY = RAW_COLUMNS[:-1]
ORDER_COLUMN = "source_order"

# Service and non-product stock codes by rule (upper case, after normalization).
SHIPPING_CODES = ("POST", "DOT")
DISCOUNT_CODES = ("D",)
COMMISSION_CODES = ("AMAZONFEE", "CRUK", "BANK CHARGES")
MANUAL_ADJUSTMENT_CODES = ("M", "ADJUST", "S")
GIFT_VOUCHER_CODES = ("GIFT",)
GIFT_VOUCHER_PREFIX = "GIFT_"
TEST_CODES = ("TEST001", "TEST002")
BAD_DEBT_CODE = "B"

# Labels written into the marts.
ANONYMOUS = "ANONYMOUS"
UNKNOWN_CHANNEL = "unknown"
UNKNOWN_COUNTRY = "UNKNOWN"
UNKNOWN_PRODUCT = "UNKNOWN PRODUCT"
OTHER = "Other"
SERVICE_CATEGORY = "Service / Non-product"
ANONYMOUS_TIER = "Anonymous"
HOME_COUNTRY = "United Kingdom"

# Line types: the ten rule outcomes, plus cancelled_sale from cancellation pairing.
LINE_TYPES = (
    "bad_debt",
    "shipping",
    "discount",
    "commission_fee",
    "manual_adjustment",
    "gift_voucher",
    "test",
    "return",
    "sale",
    "unknown",
    "cancelled_sale",
)
PRODUCT_LINE_TYPES = ("sale", "return")

MAX_RULE_ROWS = 100_000


@dataclass(frozen=True)
class LineRules:
    """By which codes lines are typed, how missing values are labelled, and which columns make a business repeat.

    Codes are compared with normalized stock codes, in upper case with single spaces.
    A code in several lists counts for the first one, in the order of the line types.
    """

    shipping_codes: tuple[str, ...] = SHIPPING_CODES
    discount_codes: tuple[str, ...] = DISCOUNT_CODES
    commission_codes: tuple[str, ...] = COMMISSION_CODES
    manual_adjustment_codes: tuple[str, ...] = MANUAL_ADJUSTMENT_CODES
    gift_voucher_codes: tuple[str, ...] = GIFT_VOUCHER_CODES
    gift_voucher_prefix: str = GIFT_VOUCHER_PREFIX
    test_codes: tuple[str, ...] = TEST_CODES
    bad_debt_code: str = BAD_DEBT_CODE
    anonymous_customer: str = ANONYMOUS
    unknown_channel: str = UNKNOWN_CHANNEL
    business_key: tuple[str, ...] = BUSINESS_KEY

    @property
    def service_codes(self) -> tuple[str, ...]:
        return (
            *self.shipping_codes, *self.discount_codes, *self.manual_adjustment_codes, *self.commission_codes,
            self.bad_debt_code, *self.gift_voucher_codes, *self.test_codes,
        )


def _collect_bounded(df: DataFrame, name: str) -> list:
    rows = df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"rule table {name} exceeds {MAX_RULE_ROWS} rows")
    return rows


def _map_literal(pairs: dict[str, str]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    items: list[Column] = []
    for key in sorted(pairs):
        items += [F.lit(key), F.lit(pairs[key])]
    return F.create_map(*items)


@dataclass(frozen=True)
class RuleSet:
    """Compiled rule tables. Build with :meth:`from_tables`."""

    country_aliases: dict[str, str] = field(default_factory=dict)
    country_regions: dict[str, str] = field(default_factory=dict)
    # (category, priority, keywords) in priority order.
    categories: tuple[tuple[str, int, tuple[str, ...]], ...] = ()
    operator_notes: tuple[str, ...] = ()
    lines: LineRules = LineRules()

    @classmethod
    def from_tables(
        cls,
        country_aliases: DataFrame | None = None,
        country_regions: DataFrame | None = None,
        category_keywords: DataFrame | None = None,
        operator_notes: DataFrame | None = None,
        lines: LineRules = LineRules(),
    ) -> "RuleSet":
        aliases: dict[str, str] = {}
        if country_aliases is not None:
            for r in _collect_bounded(country_aliases.select("alias", "country_name"), "country_aliases"):
                aliases[r["alias"]] = r["country_name"]
        regions: dict[str, str] = {}
        if country_regions is not None:
            for r in _collect_bounded(country_regions.select("country_name", "region"), "country_regions"):
                regions[r["country_name"]] = r["region"]
        categories: tuple = ()
        if category_keywords is not None:
            by_cat: dict[str, tuple[int, set[str]]] = {}
            rows = _collect_bounded(
                category_keywords.select("category", "keyword", "priority").distinct(), "category_keywords"
            )
            for r in rows:
                prio, words = by_cat.get(r["category"], (r["priority"], set()))
                words.add(r["keyword"].upper())
                by_cat[r["category"]] = (min(prio, r["priority"]), words)
            categories = tuple(
                (cat, prio, tuple(sorted(words)))
                for cat, (prio, words) in sorted(by_cat.items(), key=lambda kv: (kv[1][0], kv[0]))
            )
        notes: tuple = ()
        if operator_notes is not None:
            notes = tuple(sorted({r["note"] for r in _collect_bounded(operator_notes.select("note"), "operator_notes")}))
        return cls(aliases, regions, categories, notes, lines)

    # Column expressions -------------------------------------------------

    def alias_lookup(self, key: Column) -> Column:
        """Canonical country for an upper-cased alias, NULL when it is no alias."""
        return F.try_element_at(_map_literal(self.country_aliases), key)

    def region_of(self, country: Column) -> Column:
        """Region of a canonical country name (case-sensitive); 'Other' otherwise."""
        return F.coalesce(F.try_element_at(_map_literal(self.country_regions), country), F.lit(OTHER))

    def has_region(self, country: Column) -> Column:
        return F.coalesce(F.array_contains(F.map_keys(_map_literal(self.country_regions)), country), F.lit(False))

    def is_operator_note(self, text: Column) -> Column:
        if not self.operator_notes:
            return F.lit(False)
        return text.isin(*self.operator_notes)

    def category_of(self, name: Column) -> Column:
        """First category, by priority, with a whole-word keyword hit in upper(name)."""
        upper = F.upper(name)
        expr = None
        for category, _prio, words in self.categories:
            cond = upper.rlike(whole_word_pattern(list(words)))
            expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
        if expr is None:
            return F.lit(OTHER)
        return F.coalesce(expr.otherwise(F.lit(OTHER)), F.lit(OTHER))


def is_service_code(code: Column, rules: LineRules = LineRules()) -> Column:
    """The normalized code belongs to a service rule; a NULL code is not one."""
    return F.coalesce(
        code.isin(*rules.service_codes) | code.startswith(rules.gift_voucher_prefix),
        F.lit(False),
    )
