"""Identifiers and splits based on standard hash functions, so other systems can reproduce them."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, sha1, shiftleft, when

from playledger.functions import ColumnOrName, as_column

CONTROL = "control"
TREATMENT = "treatment"


def salted_md5(salt: str | int, text: ColumnOrName) -> Column:
    """Return the MD5 hex digest of ``<salt>|<text>``."""
    return md5(concat(lit(f"{salt}|"), text))


def session_id(user_id: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the first eight bytes of the SHA-1 of ``<user_id>|<yyyy-MM-dd>``, with the sign bit cleared."""
    digest = sha1(concat(user_id, lit("|"), as_column(day).cast("string")))
    # Sixteen hex digits can overflow a signed long, so convert each 32-bit half separately.
    high, low = (conv(digest.substr(start, 8), 16, 10).cast("long") for start in (1, 9))
    return shiftleft(high.bitwiseAND(0x7FFFFFFF), 32).bitwiseOR(low)


def variant(experiment: str, user_id: ColumnOrName) -> Column:
    """Assign a player to a 50/50 A/B test variant, based only on the experiment name and user id."""
    return when(salted_md5(experiment, user_id) < "8", CONTROL).otherwise(TREATMENT)


def is_held_out(user_id: ColumnOrName) -> Column:
    """Check whether a player is in the fixed 25% holdout set excluded from model training."""
    return md5(user_id) < "4"
