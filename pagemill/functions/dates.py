"""Date parsing and UTC time bucketing that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    create_map,
    date_from_unix_date,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
)

from pagemill.functions.binding import let

# The first three letters of the Russian month names.
MONTHS = {
    "янв": 1,
    "фев": 2,
    "мар": 3,
    "апр": 4,
    "май": 5,
    "мая": 5,
    "июн": 6,
    "июл": 7,
    "авг": 8,
    "сен": 9,
    "окт": 10,
    "ноя": 11,
    "дек": 12,
}

_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TEXT_DATE_PATTERN = rf"(?iu)(?<![0-9])([0-9]{{1,2}}) +({'|'.join(MONTHS)})\p{{L}}* +([0-9]{{4}})(?![0-9])"


def strip_iso_time(text: Column) -> Column:
    """Strip the time part from an ISO timestamp string, without time zone conversion."""
    return regexp_replace(text, f"(?s)^({_ISO_DATE_PATTERN})T.*", "$1")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format; null for anything else."""
    return regexp_extract(text, rf"^(?!0000){_ISO_DATE_PATTERN}\z", 0).try_cast("date")


def stated_day(text: Column) -> Column:
    """The day that an ISO date or time, or a text like ``14:05, 12 апреля 2022``, states.

    Impossible days, bare times, and relative or yearless dates give null.
    """
    month_numbers = create_map(
        *(
            lit(part)
            for prefix, number in MONTHS.items()
            for part in (prefix, f"{number:02}")
        )
    )

    def parse_date(value: Column) -> Column:
        day, month, year = (
            regexp_extract(value, _TEXT_DATE_PATTERN, group) for group in (1, 2, 3)
        )
        iso_text = concat_ws("-", year, month_numbers[lower(month)], lpad(day, 2, "0"))
        return coalesce(parse_iso_date(value), parse_iso_date(iso_text))

    return let(strip_iso_time(text), parse_date)


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.replace(tzinfo=moment.tzinfo or UTC).astimezone(UTC)


def to_microseconds(period: timedelta) -> int:
    """Convert ``period`` to microseconds, the unit of ``unix_micros``."""
    return period // timedelta(microseconds=1)


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(period))
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)))


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_index(timestamp, timedelta(hours=1)) * 3600)
