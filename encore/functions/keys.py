"""Key and type-conformance column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_text


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def user_id_long(user_id) -> Column:
    """Decimal user id text as a long; ``''`` or any non-number gives NULL."""
    return _col(user_id).try_cast("bigint")


def blank_to_null(c) -> Column:
    """``''`` becomes NULL; other values pass through unchanged."""
    return F.nullif(_col(c), F.lit(""))


def strict_cast(c, type_name: str) -> Column:
    """Cast text to a number after mapping ``''`` to NULL.

    Under ANSI mode a value that cannot convert raises, which fails the whole
    load, as a warehouse ``COPY`` into a typed column does.
    """
    return blank_to_null(_col(c).cast("string")).cast(type_name)


def whole_number(c) -> Column:
    """A double rounded to a whole number, half away from zero, as ``decimal(18,0)``."""
    return F.round(_col(c), 0).cast("decimal(18,0)")


def play_hash_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id text followed by the start second.

    ``start_time`` is a whole-second zone-less timestamp rendered as
    ``yyyy-MM-dd HH:mm:ss``; a NULL in either part gives NULL (no separator,
    and ``concat`` rather than ``concat_ws`` so NULLs are not skipped).
    """
    return F.md5(F.concat(_col(session_id).cast("string"), _col(start_time).cast("string")))


def play_hash_key_from_ms(session_id, ts_ms) -> Column:
    """As :func:`play_hash_key`, from epoch milliseconds."""
    return F.md5(F.concat(_col(session_id).cast("string"), epoch_ms_to_text(ts_ms)))
