"""Builders for small raw test feeds. All users, purchases and data quality issues are synthetic."""

import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.functions.dates import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    epoch_micros,
    format_shard_name,
)
from playledger.sources.schemas import DELIVERED_FEEDS, SCHEMAS

START = date(2018, 8, 1)
START_US = epoch_micros(datetime(2018, 8, 1, tzinfo=UTC))

PRICES = {
    "coins_small": 0.99,
    "coins_medium": 2.99,
    "coins_xl_pack": 9.99,
    "starter_bundle": 19.99,
    "mega_pack": 49.99,
}
LOOKUPS = {
    "country_tiers": [
        {"country": "Japan", "tier": 1},
        {"country": "Brazil", "tier": 2},
    ],
    "price_ladder": [
        {"product_id": p, "product_category": p[:5], "price_usd": usd}
        for p, usd in PRICES.items()
    ],
    "ad_rate_card": [
        {
            "ad_unit": f"{slot}_{tier}",
            "placement": slot,
            "tier": tier,
            "ecpm_usd": 9.0 / tier,
            "fill_rate": 0.9,
        }
        for slot in ("rewarded", "interstitial", "banner")
        for tier in (1, 2, 3)
    ],
    "install_costs": [
        {
            "cost_date": START + timedelta(n),
            "traffic_source_name": name,
            "cpi_usd": [1.25, 0.4, None, 0.0][n % 4],
        }
        for name in ("spring", "Spring", "été")
        for n in range(0, 60)
        if n % 7
    ],
}


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after the start of the reporting range."""
    return START + timedelta(day_offset)


def event_time_micros(day_offset: int, seconds: float = 0) -> int:
    """Return the timestamp ``seconds`` into the given day, in epoch microseconds."""
    return START_US + day_offset * DAY_US + round(seconds * SECOND_US)


def param(key: str | None, **value) -> dict:
    """Build an ``event_params`` entry."""
    return {"key": key, "value": value or None}


def game_event(
    user: str | None,
    on: int,
    name: str = "session_start",
    at: float = 0,
    country=None,
    **columns,
) -> dict:
    """Build a gameplay event. ``on`` is the day offset and ``at`` is seconds since midnight UTC."""
    return {
        "shard_suffix": format_shard_name(day(on)),
        "event_timestamp": event_time_micros(on, at),
        "event_name": name,
        "user_pseudo_id": user,
        "geo": {"country": country},
        "load_date": day(on),
    } | columns


def ad(
    user: str | None, on: int, name: str = "ad_request", at: float = 0, **columns
) -> dict:
    """Build an ad event."""
    return {
        "event_timestamp_us": event_time_micros(on, at),
        "event_date": day(on).isoformat(),
        "user_pseudo_id": user,
        "event_name": name,
        "placement": "banner",
        "is_synthetic": True,
        "load_date": day(on),
    } | columns


def purchase_event(
    user: str | None, on: int, product: str = "coins_small", at: float = 0, **columns
) -> dict:
    """Build a purchase event at list price."""
    return (
        ad(user, on, "iap_purchase", at, product_id=product, price_usd=PRICES[product])
        | columns
    )


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_feeds(folder: Path | str, **feeds: Iterable[dict]) -> str:
    """Append one Parquet file to each given feed. The first call also creates the lookup tables and other feeds."""
    for name in SCHEMAS:
        table_dir = Path(folder, f"{name}.parquet")
        if name in feeds or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = feeds.get(name, LOOKUPS.get(name, []))
            pq.write_table(arrow_table(name, rows), table_dir / "_incoming")
            (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def split_feeds(
    feeds: Mapping[str, list[dict]], num_batches: int
) -> list[dict[str, list[dict]]]:
    """Split the feeds round-robin so that every batch has old, new and duplicate rows."""
    return [
        {name: rows[i::num_batches] for name, rows in feeds.items()}
        for i in range(num_batches)
    ]


class _MessyFeedGenerator:
    """Generate two months of game data in which all documented data quality issues and boundary values are common."""

    USERS = ["", "ann", "ANN", " ann", "玩家", "🙂", *(f"u{i}" for i in range(110))]
    COUNTRIES = [
        "Japan",
        "Japan",
        "Brazil",
        "India",
        "japan",
        "",
        None,
        "unknown",
        "Éire",
        "～",
        "\U0001f30d",
    ]
    BAD_DATES = [
        None,
        "",
        "2018-09-31",
        "2018-8-2",
        "02.08.2018",
        " 2018-08-02",
        "2018-08-02\n",
        "2018-08-02 10:00",
    ]
    BAD_SHARDS = [
        "20180731",
        "20180832",
        "20180900",
        "intraday_20181004",
        "2018081",
        "201808015",
        "20190101",
    ]
    SEGMENTS = ["whale"] * 5 + [
        "dolphin",
        "minnow",
        "minnow",
        None,
        None,
        "",
        "Whale",
        "non_payer",
    ]
    EVENTS = ["session_start", "level_start", "level_complete", "level_fail"] * 3 + [
        "first_open",
        "app_remove",
    ]
    STORE_EVENTS = [
        "store_open",
        "bundle_view",
        "iap_attempt",
        "iap_purchase",
        "Level_Start",
    ]
    QUIET_DAYS = (20, 21)

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.feeds = {name: [] for name in DELIVERED_FEEDS}

    def sometimes(self, probability: float, value, default):
        return value if self.random.random() < probability else default

    def emit(self, feed: str, row: dict) -> None:
        for _ in range(self.sometimes(0.06, 2, 1)):
            delay_days = self.sometimes(0.2, self.random.randrange(50), 0)
            self.feeds[feed].append(
                row | {"load_date": row["load_date"] + timedelta(delay_days)}
            )

    def spoil(self, row: dict, *nullable: str) -> dict:
        nulls = {name: None for name in nullable if self.random.random() < 0.04}
        return (
            row
            | {
                "event_date": self.sometimes(
                    0.06, self.pick(self.BAD_DATES), row["event_date"]
                )
            }
            | nulls
        )

    def source(self) -> dict:
        names = ["spring", "Spring", "été", "unpaid", None]
        return {
            "name": self.pick(names),
            "medium": self.pick(["cpi", None]),
            "source": self.pick(["net", None]),
        }

    def gameplay(self, user: str, on: int, name: str, at: float, product: str) -> None:
        level = self.random.randrange(1, 7)
        params = [
            param("level", int_value=level),
            param("level", double_value=level + 0.75),
            param("product_id", string_value=product),
            param("engagement_time_msec", int_value=2**33 + level),
            *self.sometimes(
                0.2,
                [None, param(None), param("level"), param("product_id", int_value=1)],
                [],
            ),
        ]
        row = game_event(
            self.sometimes(0.02, None, user), on, name, at, self.pick(self.COUNTRIES)
        )
        row["event_params"] = self.sometimes(
            0.1, self.pick([None, []]), self.random.sample(params, len(params))
        )
        row["shard_suffix"] = self.sometimes(
            0.03, self.pick(self.BAD_SHARDS), row["shard_suffix"]
        )
        row["event_timestamp"] = self.sometimes(
            0.02, self.pick([-1500, event_time_micros(70)]), row["event_timestamp"]
        )
        row["geo"] = self.sometimes(0.8, None, row["geo"])
        row["device"] = self.sometimes(
            0.7, None, {"operating_system": self.pick(["ANDROID", "IOS", None])}
        )
        row["traffic_source"] = self.sometimes(0.5, None, self.source())
        self.emit("game_events", row)

    def advert(self, user: str, on: int, at: float) -> None:
        impression_at = at + self.pick([0.049999, 0.05, 0.2, 0.5, 0.500001])
        revenue_at = impression_at + self.pick([0.099999, 0.1, 0.6, 1, 1.000001])
        ecpm = self.random.randrange(-500, 9000) / 1000
        common = {
            "placement": self.pick(["banner", "rewarded", "Banner"]),
            "country": self.pick(self.COUNTRIES),
        }
        revenue = {
            "ecpm_usd": ecpm,
            "revenue_usd": ecpm / 1000,
            "ad_network": self.pick(["a", "b"]),
        }
        steps = [
            ("ad_request", at, {}),
            ("ad_impression", impression_at, revenue),
            ("ad_revenue", revenue_at, revenue),
        ]
        nullable = [
            "user_pseudo_id",
            "event_timestamp_us",
            "placement",
            "ecpm_usd",
            "revenue_usd",
            "is_synthetic",
        ]
        for name, time, columns in self.random.sample(
            steps, self.pick([1, 2, 3, 3, 3])
        ):
            row = ad(
                user,
                on,
                name,
                time,
                is_synthetic=self.sometimes(0.02, False, True),
                **common,
                **columns,
            )
            self.emit("ad_events", self.spoil(row, *nullable))

    def purchase(
        self, user: str, on: int, at: float, product: str, segment: str | None
    ) -> None:
        row = purchase_event(
            user, on, product, at, country=self.pick(self.COUNTRIES[:7])
        )
        row["payer_segment"] = self.sometimes(0.05, self.pick(self.SEGMENTS), segment)
        row["price_usd"] = self.sometimes(
            0.12, self.pick([0.0, -9.99, 9.99, 1.005, -0.125, 0.994]), row["price_usd"]
        )
        self.emit(
            "iap_events",
            self.spoil(
                row, "user_pseudo_id", "event_timestamp_us", "product_id", "price_usd"
            ),
        )
        for _ in range(self.pick([0, 0, 1, 2])):
            refund = {
                "refund_id": self.random.getrandbits(40),
                "user_pseudo_id": self.sometimes(0.1, None, user),
            }
            for revision in range(self.pick([1, 2, 3])):
                status = self.pick(["approved", "approved", "pending", None])
                amount = self.pick([0.5, 30.0, -1.0, None])
                update = {
                    "revision": revision,
                    "status": status,
                    "amount_usd": amount,
                    "load_date": day(on),
                }
                self.emit(
                    "iap_refunds",
                    refund
                    | update
                    | {"purchase_timestamp_us": row["event_timestamp_us"]},
                )

    def verdict(self, user: str | None, on: int) -> None:
        source = {
            f"traffic_source_{field}": value for field, value in self.source().items()
        }
        update = {
            "update_id": self.random.getrandbits(40),
            "decided_at_us": self.pick([1, 2]),
            "load_date": day(on),
        }
        self.emit("attribution_updates", {"user_pseudo_id": user} | update | source)

    def life(
        self,
        user: str,
        active_days: Iterable[int],
        plays: bool,
        pays: bool,
        visits: int = 1,
    ) -> None:
        segment = self.pick(self.SEGMENTS)
        for on in sorted(active_days) * visits:
            at = self.pick([0, 599.9, HOUR_US / SECOND_US - 1, DAY_US / SECOND_US - 20])
            product = self.pick(list(PRICES)[1:])
            if plays and on < 62 and on not in self.QUIET_DAYS:
                for _ in range(self.random.randrange(1, 7)):
                    self.gameplay(
                        user,
                        on,
                        self.pick(self.EVENTS),
                        at + self.random.randrange(3),
                        product,
                    )
                for delay, name in enumerate(self.STORE_EVENTS):
                    if self.random.random() < (0.8 if pays else 0.15):
                        self.gameplay(
                            user, on, name, at + self.pick([delay, delay, 2]), product
                        )
            for _ in range(self.random.randrange(3)):
                self.advert(user, on, at + self.pick([0, 0.3]))
            for _ in range(
                self.random.randrange(3) if pays and not 26 <= on < 33 else 0
            ):
                self.purchase(
                    user,
                    on,
                    at + 2 + self.pick([0, 0.000001, 30, 60, 60.000001]),
                    product,
                    segment,
                )

    def run(self) -> dict[str, list[dict]]:
        for i, user in enumerate(self.USERS):
            first_day = 1 if i % 2 else self.random.randrange(64)
            day_offsets = {
                0,
                *self.random.sample(
                    [1, 1, 2, 6, 7, 7, 8, 14, 30, 31, 58], self.random.randrange(6)
                ),
            }
            self.life(
                user,
                (first_day + n for n in day_offsets if first_day + n < 66),
                i % 11 != 7,
                i % 3 == 0,
            )
            for _ in range(self.random.randrange(3)):
                self.verdict(self.sometimes(0.1, None, user), first_day)
        self.life("0" * 32, range(66), plays=True, pays=True, visits=3)
        self.feeds["ad_events"] += [ad(None, 5, country=None)] * 1000
        for rows in self.feeds.values():
            self.random.shuffle(rows)
        return self.feeds


def generate_messy_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all five feeds with nulls, duplicates, ties, late-arriving rows, malformed text and one hot user key."""
    return _MessyFeedGenerator(seed).run()
