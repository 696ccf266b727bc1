"""Parsers for manually entered text fields. Each returns null for invalid input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, ltrim, struct, substring_index, when

from tallybook.functions.money import get_amount_scale

# Accepted formats. Digits must be ASCII and input is not trimmed. '.0' is allowed because spreadsheets append it.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
NUMBER_PATTERN = r"\A[0-9]{1,18}(\.0)?\z"
CODE_PATTERN = r"\A[0-9]{3}\z"
ANY_CODE_PATTERN = r"\A[0-9]+\z"

# Maximum number of integer digits in a line amount and in a stored total.
AMOUNT_DIGITS = 12
TOTAL_DIGITS = 15
# Above a scale of six, Spark rounds when subtracting one large sum from another.
MAX_DECIMALS = 6


@dataclass(frozen=True)
class Notation:
    """Format of amounts and account codes. Defaults to integer amounts and three-digit codes."""

    # Maximum number of decimal places. If nonzero, amounts are exact decimals with this scale.
    decimals: int = 0
    # Allow codes of one or more digits. They are still compared as strings, so 007 and 7 are different accounts.
    any_codes: bool = False

    def __post_init__(self):
        if not 0 <= self.decimals <= MAX_DECIMALS:
            raise ValueError(f"decimals must be from 0 to {MAX_DECIMALS}")

    @property
    def sum_type(self) -> str:
        """The Spark SQL type for stored amounts, wide enough to hold any sum of them."""
        return f"decimal(32,{self.decimals})" if self.decimals else "bigint"

    def require_room_for(self, postings: DataFrame) -> None:
        """Raise ValueError if storing the postings as ``sum_type`` would lose decimal places."""
        if get_amount_scale(postings) > self.decimals:
            raise ValueError(
                "the opening postings have more decimals than the rules allow"
            )

    def is_code(self, text: Column) -> Column:
        return text.rlike(ANY_CODE_PATTERN if self.any_codes else CODE_PATTERN)

    def code_order(self, code: Column) -> Column:
        """Return a sort key that orders codes numerically, regardless of their length."""
        digits = ltrim(code, lit("0"))
        return struct(length(digits), digits, code) if self.any_codes else code

    def is_money(self, text: Column, max_digits: int = AMOUNT_DIGITS) -> Column:
        """Check whether the text can be parsed as an amount without rounding."""
        fraction_pattern = f"[0-9]{{1,{self.decimals}}}" if self.decimals else "0"
        return text.rlike(rf"\A-?[0-9]{{1,{max_digits}}}(\.{fraction_pattern})?\z")

    def money(self, text: Column, max_digits: int = AMOUNT_DIGITS) -> Column:
        """Cast text that passes ``is_money`` to its exact numeric value."""
        if self.decimals:
            return text.try_cast(
                f"decimal({max_digits + self.decimals},{self.decimals})"
            )
        return parse_integer(text)


DEFAULT_NUMBER_FORMAT = Notation()


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_integer(text: Column) -> Column:
    """Cast already validated integer text, with an optional '.0' suffix, to an exact bigint."""
    return substring_index(text, ".", 1).try_cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Zero-padding of the month and day is optional."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_posting_number(text: Column) -> Column:
    """Parse a posting number without casting through a float, so all 18 digits are preserved."""
    return when(text.rlike(NUMBER_PATTERN), parse_integer(text))


def parse_amount(
    text: Column,
    number_format: Notation = DEFAULT_NUMBER_FORMAT,
    max_digits: int = AMOUNT_DIGITS,
) -> Column:
    """Parse the signed amount of a journal line."""
    return when(
        number_format.is_money(text, max_digits), number_format.money(text, max_digits)
    )


def parse_total(
    text: Column, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> Column:
    """Parse a total from a saved balance sheet. Totals sum many lines, so they allow more digits than amounts."""
    return parse_amount(text, number_format, TOTAL_DIGITS)
