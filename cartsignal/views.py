"""Feature view definitions: each entity's features and their time to live (TTL)."""

from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Literal

from cartsignal import schemas


@dataclass(frozen=True)
class FeatureView:
    """A group of features that share an entity key and a history table.

    Every history row has an ``event_timestamp``, the time at which its values were valid. ``revision`` names
    the tie-breaker column for rows with the same entity and timestamp. ``online_order`` lists the sort columns
    used to select an entity's latest row. Jobs take a view whose table paths are set with :meth:`stored_at`.
    """

    name: str
    entity: str
    features: tuple[str, ...]
    ttl: timedelta
    revision: str
    online_order: tuple[str, ...]
    schema: str
    history: str | None = None
    online: str | None = None

    def stored_at(
        self, history: str | None = None, online: str | None = None
    ) -> "FeatureView":
        """Return a copy of this view with the given offline history and online table paths."""
        return replace(self, history=history, online=online)

    def location(self, table: Literal["history", "online"]) -> str:
        if (path := getattr(self, table)) is None:
            raise ValueError(f"the view {self.name} has no {table} location")
        return path


USER_VIEW = FeatureView(
    name="user",
    entity="user_id",
    features=(
        "lifetime_purchase_count",
        "avg_order_value_90d",
        "days_since_last_purchase",
        "preferred_product_category",
    ),
    ttl=timedelta(days=90),
    revision="created_timestamp",
    online_order=("event_timestamp", "created_timestamp"),
    schema=schemas.USER_FEATURE_LOG_SCHEMA,
)

SESSION_VIEW = FeatureView(
    name="session",
    entity="session_id",
    features=(
        "session_duration_seconds",
        "distinct_products_viewed_count",
        "add_to_cart_count",
    ),
    ttl=timedelta(days=2),
    revision="batch_id",
    online_order=("batch_id",),
    schema=schemas.SESSION_FEATURE_LOG_SCHEMA,
)

VIEWS = {view.name: view for view in (USER_VIEW, SESSION_VIEW)}
