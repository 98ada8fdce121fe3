"""Reading rule parameters from the business rules sheet.

The sheet has one row per rule with a free-text parameter. The quality
summary can take its fill text, high-discount threshold, money tolerance
and completed status from it instead of the built-in defaults. The sheet
is a fixed handful of rows, so it is read to the driver in full.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.schemas import (
    BUSINESS_RULES_SCHEMA,
    COMPLETED_STATUS,
    FILL_TEXT,
    HIGH_DISCOUNT_THRESHOLD,
    MONEY_TOLERANCE,
    TEXT_COLUMNS,
)
from ordersieve.functions.dates import DATE_LAYOUTS, read_layout
from ordersieve.sources.orders import read_table

# The rules whose parameters the jobs use; rule numbers are unique.
USED_RULES = (1, 2, 6, 9, 10, 11)


class RuleSheetError(ValueError):
    """A rule the job needs is missing or its parameter cannot be read."""


@dataclass(frozen=True)
class RuleParameters:
    """Parameters of the cleaning rules.

    ``date_layouts`` is None for the built-in layouts. ``further_fills`` holds
    (column, fill text) of text columns whose nulls are filled and flagged.
    """

    region_fill: str = FILL_TEXT
    ship_mode_fill: str = FILL_TEXT
    high_discount_threshold: float = HIGH_DISCOUNT_THRESHOLD
    sales_tolerance: float = MONEY_TOLERANCE
    profit_tolerance: float = MONEY_TOLERANCE
    completed_status: str = COMPLETED_STATUS
    discount_fill: float = 0.0
    lowest_discount: float = 0.0
    date_layouts: tuple[str, ...] | None = None
    further_fills: tuple[tuple[str, str], ...] = ()

    def for_cleaning(self) -> dict:
        """The arguments of ``clean_rows``."""
        return {f.name: getattr(self, f.name) for f in fields(self)} | {"further_fills": dict(self.further_fills)}

    def further_flags(self) -> list[str]:
        """The flags that rows have besides the usual ones."""
        return [f"missing_{column}" for column, _ in self.further_fills]


def read_business_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the rules sheet with its declared schema."""
    return read_table(spark, path, BUSINESS_RULES_SCHEMA, "business_rules")


def _text(params: dict[int, str | None], rule_no: int) -> str:
    if rule_no not in params:
        raise RuleSheetError(f"rule {rule_no} is missing from the rules sheet")
    value = params[rule_no]
    if value is None or not value.strip():
        raise RuleSheetError(f"rule {rule_no} has no parameter")
    return value.strip()


def _number(params: dict[int, str | None], rule_no: int) -> float:
    text = _text(params, rule_no)
    try:
        value = float(text)
    except ValueError as exc:
        raise RuleSheetError(f"rule {rule_no} parameter {text!r} is not a number") from exc
    if value != value or value in (float("inf"), float("-inf")):
        raise RuleSheetError(f"rule {rule_no} parameter {text!r} is not a finite number")
    return value


def rule_parameters(rules: DataFrame) -> RuleParameters:
    """Extract the parameters the quality summary needs from the rules sheet.

    The fill texts of region and ship mode come from rules 1 and 2, the
    high-discount threshold from rule 6, the tolerances for sales and profit
    from rules 9 and 10 and the completed status from rule 11. Raises RuleSheetError when one is missing or unreadable.
    """
    used = rules.where(F.col("rule_no").isin(*USED_RULES))
    rows = used.groupBy("rule_no").agg(F.count("*").alias("n"), F.first("parameter").alias("parameter")).collect()
    params: dict[int, str | None] = {}
    for row in rows:
        if row.n > 1:
            raise RuleSheetError(f"rule {row.rule_no} appears twice")
        params[row.rule_no] = row.parameter
    return RuleParameters(
        region_fill=_text(params, 1),
        ship_mode_fill=_text(params, 2),
        high_discount_threshold=_number(params, 6),
        sales_tolerance=_number(params, 9),
        profit_tolerance=_number(params, 10),
        completed_status=_text(params, 11),
    )


def _layouts(params: dict[int, str | None], rule_no: int) -> tuple[str, ...] | None:
    layouts = tuple(_text(params, rule_no).split("|"))
    readers = [read_layout(layout) for layout in layouts]
    if None in readers:
        raise RuleSheetError(f"rule {rule_no} has an unreadable date layout")
    return None if readers == [(shape, pattern) for _, shape, pattern in DATE_LAYOUTS] else layouts


# What each numbered rule of the sheet sets, and how its parameter is read. The rules not listed have no parameter
# that cleaning uses: 3 and 8 state fixed readings, 12 and 13 concern reports and duplicates.
SETTINGS: dict[int, tuple[str, Callable]] = {
    1: ("region_fill", _text),
    2: ("ship_mode_fill", _text),
    4: ("discount_fill", _number),
    5: ("lowest_discount", _number),
    6: ("high_discount_threshold", _number),
    7: ("date_layouts", _layouts),
    9: ("sales_tolerance", _number),
    10: ("profit_tolerance", _number),
    11: ("completed_status", _text),
}
BUILT_IN_RULES = 13


def compile_rules(rules: DataFrame) -> RuleParameters:
    """All cleaning parameters of a rules sheet, in whatever order its rows come.

    A built-in rule that is absent or whose parameter is null or unreadable
    keeps its default. Rules beyond the built-in ones may fill and flag
    missing values of a text column; other ones raise RuleSheetError, since a
    rule that silently does nothing would look as if it were in force.
    """
    rows = {r.rule_no: r for r in rules.orderBy("rule_no").collect()}
    if len(rows) != rules.count():
        raise RuleSheetError("a rule number appears twice")
    parameters = {n: r.parameter for n, r in rows.items()}
    found = {}
    for number, (name, read) in SETTINGS.items():
        try:
            found[name] = read(parameters, number)
        except RuleSheetError:
            continue
    fills = []
    for number, rule in rows.items():
        if number > BUILT_IN_RULES:
            if rule.action != "fill_and_flag" or rule.field not in TEXT_COLUMNS or rule.field in ("region", "ship_mode"):
                raise RuleSheetError(f"rule {number} ({rule.action} on {rule.field}) is of no known kind")
            fills.append((rule.field, FILL_TEXT if parameters[number] is None else _text(parameters, number)))
    return RuleParameters(**found, further_fills=tuple(fills))
