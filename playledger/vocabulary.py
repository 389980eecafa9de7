"""Column names and labels shared across the warehouse."""

USER = "user_pseudo_id"
DAY = "event_date"
TIME_US = "event_timestamp_us"

FACT = "fct_revenue_daily"
PLAYERS_TABLE = "dim_players"
COHORTS_TABLE = "fct_retention_cohorts"

WHALE = "whale"
DOLPHIN = "dolphin"
MINNOW = "minnow"
NON_PAYER = "non_payer"
PAYER_SEGMENTS = (WHALE, DOLPHIN, MINNOW)
PLAYER_SEGMENTS = (*PAYER_SEGMENTS, NON_PAYER)

INSTALL = "first_open"
UNINSTALL = "app_remove"
AD_REQUEST = "ad_request"
AD_IMPRESSION = "ad_impression"
AD_REVENUE = "ad_revenue"
PURCHASE = "iap_purchase"

# The marts use a different placeholder for missing values than the ad and purchase feeds.
UNKNOWN = "unknown"
UNKNOWN_FEED_COUNTRY = "ZZ"
