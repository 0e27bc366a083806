"""Parse salary text into annual man-yen (10,000 yen) and format salaries in platform notation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.text import extract_all_matches, extract_first_match

# Pay types: annual salary, monthly pay with a bonus, and monthly pay only.
ANNUAL_PAY = "年俸制"
MONTHLY_PAY_WITH_BONUS = "月給+賞与制"
MONTHLY_PAY = "月給制"
PAY_TYPES = (ANNUAL_PAY, MONTHLY_PAY_WITH_BONUS, MONTHLY_PAY)

# Format string for each pay type. Arguments 1 and 2 are the annual range; 3 and 4 are the monthly range.
PAY_FORMATS = {
    ANNUAL_PAY: "年収%1$d万〜%2$d万円（年俸制）",
    MONTHLY_PAY_WITH_BONUS: "月給%3$d万〜%4$d万円+賞与年2回（予定年収%1$d万〜%2$d万円）",
    MONTHLY_PAY: "月給%3$d万円（賞与なし）",
}

# Only permanent employment is in scope, where annual salaries below the floor are implausible.
PERMANENT_EMPLOYMENT = "正社員"
SALARY_FLOOR = 300

PER_YEAR = "年収"
PER_MONTH = "月給"
MAN_PER_YEN = Decimal("0.0001")

_AMOUNT_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?(?:万円|万|円)"
_WAVE_DASH = "〜"
_RANGE_SEPARATOR = "~"


def prefilter_salary_text(raw_text: Column) -> Column:
    """Null out raw text that cannot contain an annual quote. No other character normalizes to the 収 in 年収."""
    return F.when(raw_text.contains(PER_YEAR[-1]), raw_text)


def normalize_salary_text(text: Column | str) -> Column:
    """Prepare cleaned text for quote extraction: remove spaces and commas and standardize the range separator."""
    return F.replace(
        F.replace(F.replace(text, F.lit(" ")), F.lit(",")),
        F.lit(_WAVE_DASH),
        F.lit(_RANGE_SEPARATOR),
    )


def extract_first_quote(text: Column, period: str) -> Column:
    """Extract the first `PER_YEAR` or `PER_MONTH` amount or range, such as 400万~600万円.

    Expects the output of `normalize_salary_text`.
    """
    return F.get(
        extract_all_matches(
            text, f"{period}({_AMOUNT_PATTERN}(?:{_RANGE_SEPARATOR}{_AMOUNT_PATTERN})?)"
        ),
        0,
    )


def parse_plain_yen_quote(text: Column) -> Column:
    """Convert digits-only text to a quote in yen, returning null for any other input."""
    return F.when(text.rlike(r"^[0-9]{1,9}\z"), F.concat(text, F.lit("円")))


def to_annual_man_yen(quote: Column, position: int, is_monthly: Column) -> Column:
    """Convert a quote's first or second amount to integer annual man-yen, using decimals and half-even rounding."""
    amount = F.split_part(quote, F.lit(_RANGE_SEPARATOR), F.lit(position))
    number = F.rtrim(amount, F.lit("万円")).cast("decimal(28,18)")
    unit_factor = F.when(amount.contains("万"), F.lit(Decimal(1))).otherwise(
        F.lit(MAN_PER_YEN)
    )
    periods_per_year = F.when(is_monthly, 12).otherwise(1).cast("decimal(2,0)")
    return F.when(
        amount != "", F.bround(number * unit_factor * periods_per_year).cast("long")
    )


def classify_pay_type(text: Column) -> Column:
    """Classify cleaned text as one of `PAY_TYPES`, or null if none applies."""
    return (
        F.when(text.contains(ANNUAL_PAY), ANNUAL_PAY)
        .when(text.contains(PER_MONTH) & text.contains("+賞与"), MONTHLY_PAY_WITH_BONUS)
        .when(text.contains(PER_MONTH), MONTHLY_PAY)
    )


def overtime_hours(text: Column) -> Column:
    """Extract the fixed or deemed overtime hours included in the salary."""
    return extract_first_match(
        text, "(?:固定残業|みなし残業)([0-9]{1,3})(?:h|時間)"
    ).cast("int")


def bonus_months(text: Column) -> Column:
    """Extract the bonus amount in months of pay."""
    return F.when(
        text.contains("賞与"),
        extract_first_match(text, r"([0-9]+(?:\.[0-9]+)?)[ヶか]月").cast("double"),
    )


def format_salary(
    salary_type: Column, salary_min: Column, salary_max: Column
) -> Column:
    """Format an annual range for `salary_type`, returning an empty string if the type is not in `PAY_TYPES`."""
    amounts = [
        salary_min,
        salary_max,
        *(F.bround(annual / 12).cast("long") for annual in (salary_min, salary_max)),
    ]
    cases = (
        F.when(salary_type == pay_type, F.format_string(template, *amounts))
        for pay_type, template in PAY_FORMATS.items()
    )
    return F.coalesce(*cases, F.lit(""))
