"""Fixed schemas for the raw feeds and lookup tables."""

GAME_EVENTS = "game_events"
AD_EVENTS = "ad_events"
IAP_EVENTS = "iap_events"
IAP_REFUNDS = "iap_refunds"
ATTRIBUTION_UPDATES = "attribution_updates"
INSTALL_COSTS = "install_costs"
COUNTRY_TIERS = "country_tiers"
AD_RATE_CARD = "ad_rate_card"
PRICE_LADDER = "price_ladder"

EVENT_FEEDS = (GAME_EVENTS, AD_EVENTS, IAP_EVENTS)
DELIVERED_FEEDS = (*EVENT_FEEDS, IAP_REFUNDS, ATTRIBUTION_UPDATES)

# The date a row was loaded into the warehouse.
LOAD_DATE = "load_date"

SCHEMAS = {
    GAME_EVENTS: """
        shard_suffix string, event_timestamp bigint, event_name string, user_pseudo_id string,
        platform string, geo struct<country: string>,
        device struct<category: string, operating_system: string>,
        traffic_source struct<name: string, medium: string, source: string>,
        event_params array<struct<
            key: string, value: struct<string_value: string, int_value: bigint, double_value: double>
        >>,
        load_date date
    """,
    AD_EVENTS: """
        event_timestamp_us bigint, event_date string, user_pseudo_id string, ga_session_id bigint,
        event_name string, placement string, ad_unit string, country string, ad_network string,
        ecpm_usd double, revenue_usd double, is_synthetic boolean, load_date date
    """,
    IAP_EVENTS: """
        event_timestamp_us bigint, event_date string, user_pseudo_id string, ga_session_id bigint,
        event_name string, product_id string, product_category string, price_usd double,
        country string, payer_segment string, is_synthetic boolean, load_date date
    """,
    IAP_REFUNDS: """
        refund_id bigint, revision int, user_pseudo_id string, purchase_timestamp_us bigint,
        kind string, status string, amount_usd double, reason string, load_date date
    """,
    ATTRIBUTION_UPDATES: """
        update_id bigint, user_pseudo_id string, decided_at_us bigint, traffic_source_name string,
        traffic_source_medium string, traffic_source_source string, load_date date
    """,
    INSTALL_COSTS: "cost_date date, traffic_source_name string, cpi_usd double",
    COUNTRY_TIERS: "country string, tier int",
    AD_RATE_CARD: "ad_unit string, placement string, tier int, ecpm_usd double, fill_rate double",
    PRICE_LADDER: "product_id string, product_category string, price_usd double",
}
