"""String expressions for names, email addresses and phone numbers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Join the first and last names with a space. Nulls are treated as empty strings, and the space is kept."""
    return F.concat_ws("", first, F.lit(" "), last)


def normalise_name(name: Column | str) -> Column:
    """Trim and uppercase a name, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def email_domain(email: Column | str) -> Column:
    """Extract the second '@'-delimited field. Return an empty string if there is no '@', or null for null input."""
    return F.split_part(email, F.lit("@"), F.lit(2))


def normalise_email(email: Column | str) -> Column:
    """Normalise an email address for matching, returning null if it contains no '@'."""
    normalised = trim_and_lower_ascii(email)
    return F.when(normalised.contains("@"), normalised)


def normalise_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if it is too short to identify a person."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def display_length(value: Column) -> Column:
    """Return the value's string length in code points, or 0 for null."""
    return F.coalesce(F.length(value.cast("string")), F.lit(0))
