"""Test data builder for small synthetic order histories."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.support import write_tables


class OrderDataBuilder:
    """Builds single-item orders and the customers, sellers and products they reference."""

    def __init__(self, folder):
        self.folder = folder
        self.tables = defaultdict(set)

    def sell(
        self,
        purchased_at,
        *,
        person="u",
        state="SP",
        seller="s",
        product="p",
        price=10,
        days=None,
    ):
        """Add an order due in ten days and delivered after `days` days, and return its id."""
        order_id = f"o{len(self.tables['market_orders']):04}"
        delivered_at = days and purchased_at + timedelta(days)
        timestamps = (
            purchased_at,
            None,
            None,
            delivered_at,
            purchased_at and purchased_at + timedelta(10),
        )
        self.tables["market_orders"].add((order_id, order_id, "any", *timestamps))
        self.tables["order_customers"].add((order_id, person, "00000", "rio", state))
        self.tables["order_items"].add(
            (order_id, 1, product, seller, None, *[Decimal(price)] * 2)
        )
        self.tables["sellers"].add((seller, "00000", "rio", "RJ"))
        self.tables["products"].add((product, product, *[None] * 7))
        return order_id

    def write(self) -> str:
        return write_tables(self.folder, self.tables)
