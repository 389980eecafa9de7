"""Change detection for merges into the player dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from playledger.vocabulary import NON_PAYER, USER

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_known_buyers(players: DataFrame) -> DataFrame:
    """Return the users with a purchase or a payer segment from the purchase feed."""
    return players.filter(col("is_payer") | (col("payer_segment") != NON_PAYER)).select(
        USER
    )


def detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` players that are inserted or updated, with the change type in ``action``.

    A country-only change is not an update, since any of a player's countries is valid.
    """

    def pack_row(players: DataFrame, alias: str) -> DataFrame:
        return players.select(
            USER,
            struct(
                *(column for column in incoming.columns if column != "country")
            ).alias(alias),
        )

    action = when(col("before").isNull(), INSERTED).when(
        col("before") != col("fresh"), UPDATED
    )
    return (
        pack_row(incoming, "fresh")
        .join(pack_row(existing, "before"), USER, "left")
        .select(USER, action.alias("action"))
        .dropna()
    )
